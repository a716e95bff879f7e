"""Run a corpus job: ``python -m shelfcast.llm JOB --data-dir IN --output-dir OUT``."""

from shelfcast.cli import main
from shelfcast.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
