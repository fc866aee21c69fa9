"""Entry point for ``python -m lodgelens`` and ``spark-submit``."""

from lodgelens.cli import main

if __name__ == "__main__":
    main()
