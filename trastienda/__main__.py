"""CLI entry point for ``python -m trastienda`` and ``spark-submit``."""

from trastienda.cli import main

if __name__ == "__main__":
    main()
