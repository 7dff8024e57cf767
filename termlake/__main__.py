"""Entry point for ``python -m termlake`` and ``spark-submit``."""

from termlake.cli import main

if __name__ == "__main__":
    main()
