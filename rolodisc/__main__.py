"""Command line: ``python -m rolodisc JOB DATA_DIR [--output-dir DIR] [--option NAME=VALUE]``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence

from rolodisc.jobs import Job, all_jobs
from rolodisc.session import build_session


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    jobs = jobs or all_jobs()
    summaries = (
        f"  {name:32s}{job.__doc__.splitlines()[0]}"
        for name, job in sorted(jobs.items())
    )
    parser = argparse.ArgumentParser(
        prog="rolodisc",
        description="Run one job on a folder of Parquet tables.",
        epilog="\n".join(["jobs:", *summaries]).replace("%", "%%"),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="folder of <table>.parquet inputs"
    )
    parser.add_argument(
        "--output-dir", help="where a job that writes tables keeps them"
    )
    parser.add_argument(
        "--result-dir", help="write the result here as Parquet, not to the screen"
    )
    parser.add_argument(
        "--option",
        action="append",
        default=[],
        type=_parse_option,
        metavar="NAME=TEXT|NAME:=JSON",
        help="an argument of the job, such as phone=555 or seconds:=300",
    )
    args = parser.parse_args(argv)

    job, options = jobs[args.job], dict(args.option)
    writes_tables = "output_dir" in inspect.signature(job).parameters
    if writes_tables != bool(args.output_dir):
        parser.error(
            f"{args.job} {'needs' if writes_tables else 'takes no'} --output-dir"
        )
    if writes_tables:
        options["output_dir"] = args.output_dir

    logging.basicConfig(format="%(message)s")
    logging.getLogger("rolodisc").setLevel(logging.INFO)
    spark = build_session(f"rolodisc {args.job}")
    result = job(spark, args.data_dir, **options)
    if args.result_dir:
        result.write.parquet(args.result_dir)
    else:
        result.show(truncate=40)


def _parse_option(text: str) -> tuple[str, object]:
    name, value = text.split("=", 1)
    return (name[:-1], json.loads(value)) if name.endswith(":") else (name, value)


if __name__ == "__main__":
    main()
