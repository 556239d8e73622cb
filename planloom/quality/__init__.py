"""Data quality reports and work lists of items to refetch."""
