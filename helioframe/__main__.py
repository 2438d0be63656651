"""Entry point for ``python -m helioframe`` and ``spark-submit``."""

from helioframe.cli import main

if __name__ == "__main__":
    main()
