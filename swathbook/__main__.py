"""CLI entry point: run ``python -m swathbook`` or pass this file to ``spark-submit``."""

import sys

from swathbook.cli import main

if __name__ == "__main__":
    sys.exit(main())
