"""Command-line interface for the corpus jobs."""

from tabwright.__main__ import main
from tabwright.catalog import discover_jobs
from tabwright.llm import jobs

if __name__ == "__main__":
    main(catalog=discover_jobs(jobs))
