"""Entry point for ``python -m rigsight`` and ``spark-submit``."""

from rigsight.cli import main

if __name__ == "__main__":
    main()
