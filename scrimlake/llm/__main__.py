"""CLI entry point for the reports in `queries`: python -m scrimlake.llm --help"""

from scrimlake.cli import main
from scrimlake.jobs import get_module_jobs
from scrimlake.llm import queries

if __name__ == "__main__":
    main(jobs=get_module_jobs(queries))
