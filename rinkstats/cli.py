"""Load, validate and analyse ice-hockey game feeds. Exits with a non-zero status on failure."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from rinkstats.commands import JOBS, REPORTS, STREAMS, Context, UsageError
from rinkstats.functions.labels import Labels
from rinkstats.plans.checkpoints import MissingCheckpointError
from rinkstats.plans.imports import ConstraintError, import_table
from rinkstats.plans.pruning import prune_feeds
from rinkstats.reports.players import get_player_by_id
from rinkstats.session import build_session
from rinkstats.sources.csv_export import export_csv
from rinkstats.sources.feeds import FILE_FORMATS, read_table
from rinkstats.sources.folders import UnmanagedFolderError
from rinkstats.sources.table_schemas import ALL_TABLES, CORE_TABLES
from rinkstats.sources.warehouse import SchemaMismatchError
from rinkstats.streaming.pace import TriggerConfig

_IMPORTABLE_TABLES = {spec.name: spec for spec in CORE_TABLES}
_USER_ERRORS = (
    UsageError,
    ConstraintError,
    UnmanagedFolderError,
    MissingCheckpointError,
    SchemaMismatchError,
)


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("rinkstats").setLevel(logging.INFO)
    context = Context(
        spark=build_session(args.master),
        feeds_folder=args.feeds,
        file_format=args.format,
        warehouse_folder=args.warehouse,
        labels=Labels(
            **{label.name: tuple(getattr(args, label.name)) for label in fields(Labels)}
        ),
        today=args.today,
        season_name=args.season,
        since=args.since,
        origin=args.origin,
    )
    try:
        args.run(context, args)
    except _USER_ERRORS as error:
        print(f"rinkstats: {error}", file=sys.stderr)
        return 2
    return 0


def _run_job(context: Context, args: argparse.Namespace) -> None:
    _, job = JOBS[args.command]
    status_df = job(context)
    if status_df is not None:
        status_df.groupBy("status").count().orderBy("status").show()


def _run_stream(context: Context, args: argparse.Namespace) -> None:
    trigger_config = TriggerConfig(args.interval, args.files_per_batch)
    STREAMS[args.name](
        context.feeds, context.warehouse, pace=trigger_config
    ).awaitTermination()


def _run_report(context: Context, args: argparse.Namespace) -> None:
    _deliver(REPORTS[args.name](context), args)


def _run_sql(context: Context, args: argparse.Namespace) -> None:
    context.warehouse.register_views(ALL_TABLES)
    _deliver(context.spark.sql(args.statement), args)


def _look_up_player(context: Context, args: argparse.Namespace) -> None:
    get_player_by_id(context.tables.players, args.id).show(truncate=False)


def _import_table(context: Context, args: argparse.Namespace) -> None:
    spec = _IMPORTABLE_TABLES[args.table]
    import_table(context.warehouse, spec, read_table(context.spark, spec, args.path))


def _list_superseded(context: Context, _: argparse.Namespace) -> None:
    for path in context.warehouse.superseded():
        print(path)


def _prune_feeds(context: Context, args: argparse.Namespace) -> None:
    prune_feeds(context.feeds, args.live, args.archive)


def _deliver(df: DataFrame, args: argparse.Namespace) -> None:
    if args.csv:
        export_csv(df, args.csv)
    elif args.parquet:
        df.write.parquet(args.parquet)
    else:
        df.show(args.show, truncate=False)


def _build_common_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    date_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    parser.add_argument("--feeds", metavar="DIR", help="folder of the landed feeds")
    parser.add_argument(
        "--format", choices=FILE_FORMATS, default="parquet", help="of the feeds"
    )
    parser.add_argument(
        "--warehouse", metavar="DIR", help="folder of the stored tables"
    )
    parser.add_argument("--season", help="such as 20252026")
    parser.add_argument(
        "--today", **date_kwargs, default=datetime.now(UTC).date(), help="default: UTC"
    )
    parser.add_argument(
        "--since", **date_kwargs, help="first day of new documents, or of a forecast"
    )
    parser.add_argument(
        "--origin", type=int, metavar="PLAYER", help="of teammate_distance"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    label_group = parser.add_argument_group("the provider's labels")
    for label in fields(Labels):
        label_group.add_argument(
            f"--{label.name.replace('_', '-')}",
            nargs="+",
            default=label.default,
            metavar="LABEL",
            help=f"default: {', '.join(label.default)}",
        )
    return parser


def _build_output_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    output = parser.add_mutually_exclusive_group()
    output.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="print the first rows"
    )
    output.add_argument(
        "--csv", metavar="DIR", help="export all rows, replacing an earlier export"
    )
    output.add_argument(
        "--parquet", metavar="DIR", help="write all rows to a new folder"
    )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rinkstats", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    common_parser = _build_common_parser()
    output_parser = _build_output_parser()

    def add_command(
        name: str, description: str, handler: Callable, *parents
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=description,
            description=description,
            parents=[common_parser, *parents],
        )
        subparser.set_defaults(run=handler)
        return subparser

    for name, (description, _) in JOBS.items():
        add_command(name, description, _run_job)

    stream_parser = add_command("stream", "run a streaming job", _run_stream)
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--interval", help="keep running, such as '1 minute'; default: catch up"
    )
    stream_parser.add_argument(
        "--files-per-batch",
        type=int,
        default=TriggerConfig.files_per_batch,
        metavar="N",
    )

    report_parser = add_command(
        "report", "compute a report, an audit or a model", _run_report, output_parser
    )
    report_parser.add_argument(
        "name", choices=REPORTS, metavar="NAME", help=", ".join(sorted(REPORTS))
    )

    add_command(
        "sql", "query the stored tables by name", _run_sql, output_parser
    ).add_argument("statement")
    add_command("player", "look up one player's name", _look_up_player).add_argument(
        "id"
    )

    import_parser = add_command(
        "import-table", "upsert a Parquet copy of a table", _import_table
    )
    import_parser.add_argument("table", choices=_IMPORTABLE_TABLES)
    import_parser.add_argument("path")

    prune_parser = add_command(
        "prune-feeds",
        "split the feeds into live and superseded documents",
        _prune_feeds,
    )
    prune_parser.add_argument(
        "live", help="folder for the feeds that the loads should read"
    )
    prune_parser.add_argument("archive", help="folder for the superseded documents")

    add_command(
        "superseded", "list the warehouse's paths that may be expired", _list_superseded
    )
    return parser
