"""CLI entry point for ``python -m samplelake`` and ``spark-submit``."""

from samplelake.cli import main

if __name__ == "__main__":
    main()
