"""Entry point for the corpus CLI, e.g. `python -m lakeload.llm --help`."""

from lakeload.llm.cli import main

if __name__ == "__main__":
    main()
