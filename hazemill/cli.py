"""Command-line interface: list the jobs, run a job, or compact a fact table."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence

from hazemill.operators.merge import compact
from hazemill.operators.quality import ERROR
from hazemill.plans.catalogue import CHECKING_JOBS, SUBJECTS, all_jobs, jobs_of
from hazemill.plans.inputs import FACT_SETTING
from hazemill.session import build_session, checkpoint
from hazemill.sources.markers import list_names
from hazemill.sources.tables import FACT
from hazemill.sources.warehouse import Warehouse


def _parse_option(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not of the form NAME=JSON"
        ) from None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hazemill", description="Air-pollution jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show every job and what it does")
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument(
        "job", choices=all_jobs(), metavar="JOB", help="a name from `hazemill list`"
    )
    run_parser.add_argument(
        "source", help="the folder of the source tables, or catalog:DATABASE"
    )
    run_parser.add_argument(
        "--warehouse",
        metavar="FOLDER",
        help="where the job keeps its tables (default: a new folder)",
    )
    run_parser.add_argument(
        "--namespace", default="hazemill", help="the catalog database of that warehouse"
    )
    run_parser.add_argument(
        "--fact",
        metavar="FOLDER",
        help="read the fact table of this warehouse instead of staging",
    )
    run_parser.add_argument(
        "--set",
        type=_parse_option,
        action="append",
        default=[],
        metavar="NAME=JSON",
        help="a job parameter",
    )
    run_parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="write the result to this new folder instead of showing it",
    )
    compact_parser = subparsers.add_parser(
        "compact",
        help="rewrite the days of a fact table that merges left in small files",
    )
    compact_parser.add_argument(
        "warehouse", metavar="FOLDER", help="the warehouse of that table"
    )
    compact_parser.add_argument(
        "--namespace", default="hazemill", help="the catalog database of that warehouse"
    )
    compact_parser.add_argument(
        "--max-writes",
        type=int,
        default=1,
        help="leave days of at most so many writes (default: 1)",
    )
    return parser


def _print_jobs() -> None:
    for subject in SUBJECTS:
        print(f"{subject}:")
        for name, job in jobs_of(subject).items():
            print(f"  {name:<28}{inspect.getdoc(job).splitlines()[0]}")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (default: `sys.argv[1:]`) and run the requested command.

    If a job reports a failed check of severity "error", output its report and then exit with status 1.
    """
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _print_jobs()
        return
    if args.command == "compact":
        spark = build_session()
        if FACT.name not in list_names(spark, args.warehouse):
            parser.error(f"{args.warehouse} holds no fact table")
        fact_table = Warehouse(spark, args.namespace, args.warehouse).table(FACT)
        print(f"days rewritten: {len(compact(fact_table, args.max_writes))}")
        return

    job = all_jobs()[args.job]
    options = dict(args.set)
    provided_params = [*options, "warehouse"] if args.warehouse else list(options)
    unknown_params = [
        name
        for name in provided_params
        if name not in list(inspect.signature(job).parameters)[2:]
    ]
    if unknown_params:
        parser.error(f"{args.job} takes no {' or '.join(unknown_params)}")

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("hazemill").setLevel(logging.INFO)
    spark = build_session()
    if args.warehouse:
        options["warehouse"] = Warehouse(spark, args.namespace, args.warehouse)
    if args.fact:
        spark.conf.set(
            FACT_SETTING, Warehouse(spark, args.namespace, args.fact).table(FACT).name
        )
    result_df = job(spark, args.source, **options)
    is_check_job = args.job in CHECKING_JOBS
    if is_check_job:
        result_df = checkpoint(result_df)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)
    if is_check_job and (
        error_count := result_df.filter(result_df["status"] == ERROR).count()
    ):
        parser.exit(1, f"{args.job} reports {error_count} failed of severity {ERROR}\n")
