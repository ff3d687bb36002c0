"""Entry point for ``python -m sunledger`` and ``spark-submit``."""

from sunledger.cli import main

if __name__ == "__main__":
    main()
