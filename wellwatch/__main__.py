"""CLI entry point for `python -m wellwatch` and `spark-submit`."""

from wellwatch.cli import main

if __name__ == "__main__":
    main()
