"""Entry point for ``spark-submit`` and ``python -m caretally``."""

from caretally.cli import main

if __name__ == "__main__":
    main()
