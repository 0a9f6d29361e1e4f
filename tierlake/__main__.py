"""Run the CLI with ``python -m tierlake``, or pass this file to ``spark-submit``."""

import sys

from tierlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
