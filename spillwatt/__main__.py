"""Entry point for ``python -m spillwatt`` and ``spark-submit``."""

import sys

from spillwatt.cli import main

if __name__ == "__main__":
    sys.exit(main())
