"""Test suite for planloom."""
