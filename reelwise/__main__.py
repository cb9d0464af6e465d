"""CLI entry point for ``python -m reelwise`` and ``spark-submit``."""

import sys

from reelwise.cli import main

if __name__ == "__main__":
    sys.exit(main())
