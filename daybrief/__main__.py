"""Entry point for ``python -m daybrief`` and ``spark-submit``."""

import sys

from daybrief.cli import main

sys.exit(main())
