"""Jobs that orchestrate multiple loads or layers, run nightly by a scheduler."""
