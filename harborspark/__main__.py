"""CLI entry point for ``python -m harborspark``."""

from harborspark.cli import main

if __name__ == "__main__":
    main()
