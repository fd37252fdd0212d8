"""Entry point for ``python -m tillworks`` and ``spark-submit``."""

import sys

from tillworks.cli import main

sys.exit(main())
