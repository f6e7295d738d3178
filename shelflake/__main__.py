"""CLI entry point. Run ``python -m shelflake`` or pass this file to ``spark-submit``."""

import sys

from shelflake.cli import main

sys.exit(main())
