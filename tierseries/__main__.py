"""Entry point for ``python -m tierseries`` and ``spark-submit``."""

from tierseries.cli import main

main()
