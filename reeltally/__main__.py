"""Entry point for ``python -m reeltally`` and for ``spark-submit``."""

import sys

from reeltally.cli import main

sys.exit(main())
