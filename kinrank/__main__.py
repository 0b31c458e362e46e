"""Entry point for ``python -m kinrank`` and ``spark-submit``."""

import sys

from kinrank.cli import main

if __name__ == "__main__":
    sys.exit(main())
