"""Entry point for ``python -m balcao`` and ``spark-submit``."""

import sys

from balcao.cli import main

sys.exit(main())
