"""CLI entry point for ``python -m starwright`` and ``spark-submit``."""

from starwright.cli import main

main()
