"""Entry point for ``python -m muletrace``."""

import sys

from muletrace.cli import main

if __name__ == "__main__":
    sys.exit(main())
