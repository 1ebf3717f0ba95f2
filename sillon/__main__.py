"""Entry point for ``python -m sillon`` and ``spark-submit``."""

from sillon.cli import main

if __name__ == "__main__":
    main()
