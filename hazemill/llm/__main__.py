"""The command line of the corpus jobs: `python -m hazemill.llm JOB SOURCE OUTPUT`."""

import argparse
import inspect
from collections.abc import Sequence

from hazemill.llm import jobs
from hazemill.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        jobs.page_texts,
        jobs.languages,
        jobs.document_licences,
        jobs.host_quality,
        jobs.near_duplicates,
        jobs.repeated_passages,
        jobs.benchmark_overlap,
        jobs.personal_data_spans,
        jobs.secret_spans,
        jobs.bpe_tokens,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (default: `sys.argv[1:]`) and run the requested job."""
    jobs_help = "\n".join(
        f"  {name:<22}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="hazemill.llm",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "source", help="the folder of the tables documents, pages and benchmark"
    )
    parser.add_argument("output", help="a new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(), args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
