"""Command-line interface for listing jobs, running a job and importing CSV files."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence

from tabwright.catalog import Job, get_all_jobs
from tabwright.session import build_session
from tabwright.sources.csv import read_lines


def main(
    argv: Sequence[str] | None = None, catalog: Mapping[str, Job] | None = None
) -> None:
    """Parse ``argv`` (``sys.argv[1:]`` by default) and run the requested command."""
    parser = _build_parser()
    catalog = catalog or get_all_jobs()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tabwright").setLevel(logging.INFO)
    if options.command == "list":
        for name, job in sorted(catalog.items()):
            print(f"{name:36}{inspect.getdoc(job).splitlines()[0]}")
    elif options.command == "import":
        read_lines(build_session(options.master), options.files).write.parquet(
            options.table
        )
    else:
        _run_job(parser, options, catalog.get(options.job))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tabwright", description="Tabular classification on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    run_parser = subparsers.add_parser("run", help="run a job")
    run_parser.add_argument("job", help="a name from the list")
    run_parser.add_argument(
        "data_dir", help="the folder that holds the tables as <table>.parquet"
    )
    run_parser.add_argument(
        "--output-dir", help="where the job delivers its tables, models and progress"
    )
    run_parser.add_argument(
        "--result", help="a new path to write the result to, instead of showing it"
    )

    import_parser = subparsers.add_parser(
        "import", help="turn CSV files into a line table for the jobs"
    )
    import_parser.add_argument(
        "files", help="a CSV file, a folder of them or a pattern"
    )
    import_parser.add_argument(
        "table", help="a new path, such as <data_dir>/census_csv.parquet"
    )

    for subparser in (run_parser, import_parser):
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit supplies it"
        )
    return parser


def _run_job(
    parser: argparse.ArgumentParser, options: argparse.Namespace, job: Job | None
) -> None:
    if job is None:
        parser.error(f"there is no job {options.job!r}; see 'tabwright list'")
    if options.output_dir and "output_dir" not in inspect.signature(job).parameters:
        parser.error(f"{options.job} delivers nothing but its result; use --result")
    job_kwargs = {"output_dir": options.output_dir} if options.output_dir else {}
    result_df = job(build_session(options.master), options.data_dir, **job_kwargs)
    if options.result:
        result_df.write.parquet(options.result)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
