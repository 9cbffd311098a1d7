"""CLI entry point for ``python -m reviewtide.llm`` and spark-submit."""

import sys

from reviewtide.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
