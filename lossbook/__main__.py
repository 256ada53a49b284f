"""CLI entry point for ``python -m lossbook`` and ``spark-submit``."""

from lossbook.cli import main

if __name__ == "__main__":
    main()
