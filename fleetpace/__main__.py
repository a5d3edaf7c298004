"""CLI entry point for ``python -m fleetpace`` and ``spark-submit``."""

from fleetpace.cli import main

main()
