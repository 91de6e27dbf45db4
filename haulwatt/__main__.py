"""CLI entry point for ``python -m haulwatt`` and ``spark-submit``."""

from haulwatt.cli import main

if __name__ == "__main__":
    main()
