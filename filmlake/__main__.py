"""Entry point for ``python -m filmlake`` and ``spark-submit``."""

from filmlake.cli import main

if __name__ == "__main__":
    main()
