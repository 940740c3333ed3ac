"""Entry point for ``python -m rinkstats`` and ``spark-submit``."""

import sys

from rinkstats.cli import main

if __name__ == "__main__":
    sys.exit(main())
