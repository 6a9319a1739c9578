"""CLI entry point for ``python -m saldo`` and ``spark-submit``."""

from saldo.cli import main

if __name__ == "__main__":
    main()
