"""CLI entry point. Run ``python -m planloom`` or pass this file to ``spark-submit``."""

from planloom.cli import main

main()
