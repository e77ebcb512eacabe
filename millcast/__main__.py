"""Entry point for ``python -m millcast`` and ``spark-submit``."""

from millcast.cli import main

if __name__ == "__main__":
    main()
