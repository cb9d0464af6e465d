"""Corpus CLI entry point for ``python -m reelwise.llm`` and ``spark-submit``."""

import sys

from reelwise.cli import main
from reelwise.llm.commands import PROGRAM

if __name__ == "__main__":
    sys.exit(main(program=PROGRAM, name="reelwise.llm"))
