"""Entry point for ``python -m trailflow`` and ``spark-submit``."""

import sys

from trailflow.cli import main

if __name__ == "__main__":
    sys.exit(main())
