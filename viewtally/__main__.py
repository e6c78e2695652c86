"""Command-line interface: python -m viewtally {list,job,report}."""

import argparse
import inspect
from datetime import date

from viewtally.catalogue import discover_reports
from viewtally.plans.built_in import JOBS
from viewtally.plans.config import Config, ConfigError
from viewtally.plans.jobs import complete_jobs, find_job
from viewtally.session import create_session


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="viewtally",
        description="Audience measurement for set-top-box viewing logs.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show the jobs and reports")

    job_parser = subparsers.add_parser("job", help="run configured jobs side by side")
    job_parser.add_argument(
        "names",
        nargs="+",
        metavar="NAME",
        help="a built-in job, or your own as package.module:attribute",
    )
    job_parser.add_argument(
        "--config", required=True, help="a TOML file with datasets and settings"
    )

    report_parser = subparsers.add_parser(
        "report", help="compute one report over a data folder"
    )
    report_parser.add_argument("name", choices=discover_reports(), metavar="NAME")
    report_parser.add_argument(
        "--data", required=True, help="the folder that holds the tables"
    )
    report_parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; else the first rows are shown",
    )
    report_parser.add_argument(
        "--day",
        type=date.fromisoformat,
        help="for a predicting model, the first day it does not see",
    )
    return parser


def _print_catalogue() -> None:
    print("Jobs, with what they read and write and their default settings:")
    for name, job in JOBS.items():
        settings = "".join(f"  {key}={value}" for key, value in job.defaults.items())
        print(f"  {name:28}{inspect.getdoc(job.start)}{settings}")
    print("Reports:")
    for name, report in discover_reports().items():
        print(f"  {name:28}{inspect.getdoc(report).splitlines()[0]}")


def _start_jobs(args: argparse.Namespace) -> None:
    config = Config.from_file(args.config)
    for name in args.names:
        find_job(name)
    complete_jobs(
        create_session("+".join(args.names), config.spark), args.names, config
    )


def _compute_report(args: argparse.Namespace) -> None:
    report = discover_reports()[args.name]
    report_kwargs = {"day": args.day} if args.day else {}
    if report_kwargs.keys() - inspect.signature(report).parameters.keys():
        raise ConfigError(f"{args.name} covers all days and takes no --day")
    result_df = report(create_session(args.name), args.data, **report_kwargs)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


def main(argv: list[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        if args.command == "job":
            _start_jobs(args)
        elif args.command == "report":
            _compute_report(args)
        else:
            _print_catalogue()
    except ConfigError as error:
        parser.error(str(error))


if __name__ == "__main__":
    main()
