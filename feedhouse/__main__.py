"""Entry point for `python -m feedhouse` and spark-submit."""

from feedhouse.cli import main

if __name__ == "__main__":
    main()
