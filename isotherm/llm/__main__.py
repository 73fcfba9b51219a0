"""CLI entry point for the corpus jobs: ``python -m isotherm.llm JOB --input DIR --output DIR``."""

from isotherm import cli
from isotherm.llm import jobs

if __name__ == "__main__":
    cli.main(jobs=cli.discover_jobs([jobs]))
