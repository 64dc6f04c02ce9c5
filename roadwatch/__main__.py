"""Entry point for ``python -m roadwatch`` and ``spark-submit``."""

import sys

from roadwatch.cli import main

if __name__ == "__main__":
    sys.exit(main())
