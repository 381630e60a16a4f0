"""Entry point for ``python -m wardlens.llm`` and ``spark-submit``."""

import sys

from wardlens.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
