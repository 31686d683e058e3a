"""CLI entry point for ``python -m bytetally`` and ``spark-submit bytetally/__main__.py``."""

import sys

from bytetally.cli import main

if __name__ == "__main__":
    sys.exit(main())
