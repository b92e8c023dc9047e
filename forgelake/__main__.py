"""Entry point for `python -m forgelake` and spark-submit."""

import sys

from forgelake.cli import main

sys.exit(main())
