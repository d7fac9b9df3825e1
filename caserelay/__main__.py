"""CLI entry point for ``python -m caserelay`` and ``spark-submit``."""

from caserelay.cli import main

main()
