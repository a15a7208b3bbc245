"""Entry point for `spark-submit` and `python -m lakeload`."""

from lakeload.cli import main

if __name__ == "__main__":
    main()
