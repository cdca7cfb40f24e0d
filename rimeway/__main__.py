"""Entry point for ``python -m rimeway`` and ``spark-submit``."""

import sys

from rimeway.cli import main

if __name__ == "__main__":
    sys.exit(main())
