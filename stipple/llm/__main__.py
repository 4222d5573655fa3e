"""Run one corpus query from the command line: ``python -m stipple.llm JOB DATA_DIR``."""

from stipple.__main__ import main
from stipple.jobs import discover_jobs
from stipple.llm import queries

if __name__ == "__main__":
    main(jobs=discover_jobs(queries))
