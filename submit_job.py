"""Entry point for ``spark-submit``. Accepts the same arguments as ``python -m tierlake``."""

import sys

from tierlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
