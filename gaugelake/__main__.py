"""CLI entry point. Run ``python -m gaugelake COMMAND`` or pass this file to ``spark-submit``."""

import sys

from gaugelake.cli import main

sys.exit(main())
