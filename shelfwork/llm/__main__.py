"""Run a corpus job: `python -m shelfwork.llm --help`."""

from shelfwork.cli import main
from shelfwork.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
