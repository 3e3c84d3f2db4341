"""CLI entry point for ``python -m bestiary`` and ``spark-submit``."""

import sys

from bestiary.cli import main

if __name__ == "__main__":
    sys.exit(main())
