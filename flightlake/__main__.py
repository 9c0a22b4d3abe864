"""CLI entry point for ``python -m flightlake`` and ``spark-submit``."""

import sys

from flightlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
