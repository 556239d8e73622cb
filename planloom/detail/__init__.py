"""The detail layer: typed dimension, fact and bridge tables, normalized from staging."""
