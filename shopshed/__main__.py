"""Entry point for ``python -m shopshed`` and for ``spark-submit``."""

from shopshed.cli import main

if __name__ == "__main__":
    main()
