"""CLI entry point: ``python -m demandcast.llm <job> --input <folder> [options]``."""

from demandcast.cli import main
from demandcast.jobs import discover_jobs
from demandcast.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
