"""Entry point for ``python -m macroseries`` and ``spark-submit``."""

from macroseries.cli import main

if __name__ == "__main__":
    main()
