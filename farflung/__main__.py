"""CLI entry point: ``python -m farflung`` or ``spark-submit farflung/__main__.py``."""

from farflung.cli import main

if __name__ == "__main__":
    main()
