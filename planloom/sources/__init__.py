"""Readers and writers for input tables, API responses, staged JSON and warehouse tables."""
