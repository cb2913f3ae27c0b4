"""Run a corpus job on a directory of tables and save its result: `python -m roadpulse.llm JOB CORPUS OUTPUT`."""

import argparse
import inspect

from roadpulse.llm import queries
from roadpulse.scratch import scratch_scope
from roadpulse.session import build_session

JOBS = {
    name: job
    for name, job in vars(queries).items()
    if inspect.getmodule(job) is queries and name[0] != "_"
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m roadpulse.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        job_parser.add_argument(
            "corpus",
            help="the folder that holds documents.parquet, labels.parquet or pages.parquet",
        )
        job_parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = build_session()
    with scratch_scope(spark):
        JOBS[args.job](spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
