"""CLI entry point for the corpus jobs: ``python -m haulwatt.llm JOB DATA_DIR``."""

from haulwatt.catalog import get_module_jobs
from haulwatt.cli import main
from haulwatt.llm import jobs

if __name__ == "__main__":
    main(offered=get_module_jobs(jobs))
