"""Run a built-in job: ``python -m rillet JOB DATA_DIR``, or pass this file to ``spark-submit``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from rillet.jobs.catalog import JOBS
from rillet.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("rillet").setLevel(logging.INFO)
    spark = build_session(args.master)
    result = JOBS[args.job](spark, args.data_dir, args.work_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    summaries = (
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="rillet",
        description="Run a job over a folder of Parquet tables.",
        epilog="jobs:\n" + "\n".join(summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="folder that holds the input tables"
    )
    parser.add_argument(
        "--work-dir", help="folder for the job's state; give it again to resume"
    )
    parser.add_argument("--output", help="write the result to this new Parquet folder")
    parser.add_argument(
        "--rows", type=int, default=20, help="rows to show without --output"
    )
    parser.add_argument("--master", help="Spark master, if not set by spark-submit")
    return parser


if __name__ == "__main__":
    main()
