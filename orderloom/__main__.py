"""Run with ``python -m orderloom``, or pass this file to ``spark-submit``."""

import sys

from orderloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
