"""Entry point for ``python -m turnsmith`` and ``spark-submit``."""

import sys

from turnsmith.cli import main

if __name__ == "__main__":
    sys.exit(main())
