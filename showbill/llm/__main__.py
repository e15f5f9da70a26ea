"""Command-line entry point: `python -m showbill.llm JOB SOURCE [options]`."""

from showbill.cli import main
from showbill.llm.jobs import JOBS

main(catalog={job.__name__: job for job in JOBS})
