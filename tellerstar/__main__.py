"""Entry point for ``python -m tellerstar`` and for ``spark-submit``."""

import sys

from tellerstar.cli import main

sys.exit(main())
