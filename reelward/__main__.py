"""Entry point for ``python -m reelward`` and for ``spark-submit``."""

from reelward.cli import main

main()
