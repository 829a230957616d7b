"""The command line of the corpus queries: `python -m cardsift.llm QUERY INPUT_DIR [--output-dir DIR]`."""

from cardsift.catalog import discover_jobs
from cardsift.cli import main
from cardsift.llm import queries

if __name__ == "__main__":
    main(jobs=discover_jobs(queries))
