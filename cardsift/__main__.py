"""Entry point for ``python -m cardsift`` and ``spark-submit``."""

import sys

from cardsift.cli import main

sys.exit(main())
