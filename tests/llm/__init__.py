"""Tests for the LLM training corpus preparation operators."""
