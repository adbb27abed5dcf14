"""Entry point for `python -m tastelink` and `spark-submit`."""

import sys

from tastelink.cli import main

if __name__ == "__main__":
    sys.exit(main())
