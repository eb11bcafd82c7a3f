"""Command-line entry point. See ``python -m fitloom.llm --help``."""

from fitloom.llm.cli import main

if __name__ == "__main__":
    main()
