"""Entry point for ``python -m tierlake``."""

import sys

from tierlake.cli import main

sys.exit(main())
