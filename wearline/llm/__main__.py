"""Command-line entry point for the corpus jobs. See ``python -m wearline.llm --help``."""

from wearline.cli import available_jobs, main
from wearline.llm import jobs

if __name__ == "__main__":
    main(jobs=available_jobs([jobs]))
