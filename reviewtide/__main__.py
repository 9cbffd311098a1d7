"""CLI entry point for ``python -m reviewtide`` and spark-submit."""

import sys

from reviewtide.cli import main

if __name__ == "__main__":
    sys.exit(main())
