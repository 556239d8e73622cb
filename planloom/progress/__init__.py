"""Approval and annotation shares for every dashboard slice."""
