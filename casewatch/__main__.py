"""CLI entry point for `python -m casewatch`."""

import sys

from casewatch.cli import main

if __name__ == "__main__":
    sys.exit(main())
