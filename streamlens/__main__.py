"""CLI entry point for ``python -m streamlens`` and ``spark-submit``."""

from streamlens.cli import main

if __name__ == "__main__":
    main()
