"""Load responses from the landing layer into the staging layer, with one module per table."""
