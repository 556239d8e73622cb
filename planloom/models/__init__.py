"""Models trained on warehouse data: approval probability, approval trends and plan suggestions."""
