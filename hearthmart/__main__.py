"""CLI entry point: ``python -m hearthmart`` or ``spark-submit hearthmart/__main__.py``."""

from hearthmart.cli import main

if __name__ == "__main__":
    main()
