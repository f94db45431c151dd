"""Entry point for ``python -m weekboard`` and ``spark-submit``."""

from weekboard.cli import main

if __name__ == "__main__":
    main()
