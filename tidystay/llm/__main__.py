"""Command-line entry point for the corpus jobs: ``python -m tidystay.llm <job> --data-dir ...``."""

import sys

from tidystay.cli import main
from tidystay.llm.queries import JOBS

if __name__ == "__main__":
    sys.exit(main(jobs={job.__name__: job for job in JOBS}))
