"""Entry point for ``python -m pricelake`` and ``spark-submit``."""

import sys

from pricelake.cli import main

if __name__ == "__main__":
    sys.exit(main())
