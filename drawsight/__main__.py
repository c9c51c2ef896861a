"""Entry point for ``python -m drawsight`` and ``spark-submit``."""

from drawsight.cli import main

main()
