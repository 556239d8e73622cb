"""Data marts, built only from the detail layer, and the dashboard charts."""
