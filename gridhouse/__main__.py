"""CLI entry point: ``python -m gridhouse`` or ``spark-submit gridhouse/__main__.py``."""

from gridhouse.cli import main

main()
