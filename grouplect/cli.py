"""Command line: run the main report, import raw files, or run any ready-made query."""

import argparse
import inspect
import sys
from collections.abc import Sequence
from dataclasses import fields

from grouplect.jobs.importing import import_raw_files
from grouplect.jobs.report import ReportSettings, format_report, run_report
from grouplect.plans.catalog import QUERIES
from grouplect.session import build_session
from grouplect.sources.capture import Capture
from grouplect.sources.lookups import load_membership, load_targets


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if getattr(args, "location", None) and not _requires_location(args.name):
        parser.error(f"{args.name} stores nothing, so it takes no --location")
    args.run(args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="grouplect", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    report_parser = subparsers.add_parser(
        "report", help="analyse the files that a manifest lists"
    )
    report_parser.add_argument(
        "--manifest", required=True, help="text file with one path per line"
    )
    report_parser.add_argument(
        "--membership", required=True, help="table of user_id and group_id"
    )
    report_parser.add_argument(
        "--targets", required=True, help="table of target_name and keyword"
    )
    report_parser.add_argument(
        "--output", required=True, help="new folder for the report as Parquet"
    )
    for setting in fields(ReportSettings):
        option = "--" + setting.name.replace("_", "-")
        report_parser.add_argument(
            option, type=int, default=setting.default, help="default: %(default)s"
        )
    report_parser.add_argument(
        "--globs", action="store_true", help="expand wildcards in the manifest"
    )
    report_parser.set_defaults(run=_run_report_command)

    import_parser = subparsers.add_parser(
        "import", help="make the listed files a capture's raw_lines table"
    )
    import_parser.add_argument(
        "--manifest", required=True, help="text file with one path per line"
    )
    import_parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="folder for the capture's tables"
    )
    import_parser.add_argument(
        "--membership", help="also store this table of user_id and group_id"
    )
    import_parser.add_argument(
        "--targets", help="also store this table of target_name and keyword"
    )
    import_parser.set_defaults(run=_run_import_command)

    query_parser = subparsers.add_parser(
        "query", help="run a ready-made query on a capture's tables"
    )
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="see the list command"
    )
    query_parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="folder with the capture's tables"
    )
    query_parser.add_argument(
        "--output", help="new folder for the result; without it, show some rows"
    )
    query_parser.add_argument(
        "--location", help="where the query keeps its stored tables or model"
    )
    query_parser.set_defaults(run=_run_query_command)

    subparsers.add_parser("list", help="list the ready-made queries").set_defaults(
        run=_run_list_command
    )
    return parser


def _run_report_command(args: argparse.Namespace) -> None:
    settings = ReportSettings(
        *[getattr(args, setting.name) for setting in fields(ReportSettings)]
    )
    paths = args.manifest, args.membership, args.targets, args.output
    report_df = run_report(build_session(), *paths, settings, args.globs)
    print(*format_report(report_df.collect()), sep="\n")


def _run_import_command(args: argparse.Namespace) -> None:
    spark = build_session()
    capture = Capture(spark, args.data_dir)
    lines_df = import_raw_files(spark, args.manifest, capture.path("raw_lines"))
    for table, loader in {
        "membership": load_membership,
        "targets": load_targets,
    }.items():
        if source_path := getattr(args, table):
            loader(spark, source_path).write.parquet(capture.path(table))
    print(f"Lines imported: {lines_df.count()}")


def _run_query_command(args: argparse.Namespace) -> None:
    options = {"location": args.location} if args.location else {}
    result_df = QUERIES[args.name](build_session(), args.data_dir, **options)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(100, truncate=60)


def _run_list_command(_: argparse.Namespace) -> None:
    lines = [f"{name:30}{inspect.getdoc(query)}\n" for name, query in QUERIES.items()]
    sys.stdout.write("".join(lines))


def _requires_location(name: str) -> bool:
    return "location" in inspect.signature(QUERIES[name]).parameters
