"""Entry point for ``python -m snowloom``. This file can also be passed to ``spark-submit``."""

from snowloom.cli import main

main()
