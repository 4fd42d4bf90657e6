"""CLI entry point. Run with ``python -m adhorizon`` or pass this file to ``spark-submit``."""

import sys

from adhorizon.cli import main

sys.exit(main())
