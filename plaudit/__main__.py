"""Entry point for ``spark-submit`` and ``python -m plaudit``."""

from plaudit.cli import main

if __name__ == "__main__":
    main()
