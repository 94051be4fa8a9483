"""Entry point for ``python -m reviewmill`` and ``spark-submit``."""

from reviewmill.cli import main

if __name__ == "__main__":
    main()
