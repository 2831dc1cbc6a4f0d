"""CLI entry point for `python -m wellwatch.llm`."""

from wellwatch.llm.cli import main

if __name__ == "__main__":
    main()
