"""Entry point for ``python -m erario`` and ``spark-submit``."""

import sys

from erario.cli import main

sys.exit(main())
