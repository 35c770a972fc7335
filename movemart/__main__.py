"""Entry point for ``python -m movemart`` and ``spark-submit``."""

from movemart.cli import main

if __name__ == "__main__":
    main()
