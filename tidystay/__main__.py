"""Entry point for ``python -m tidystay`` and for ``spark-submit``."""

import sys

from tidystay.cli import main

if __name__ == "__main__":
    sys.exit(main())
