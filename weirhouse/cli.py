"""The command line: one command per load that a scheduler would start, and `run` for the jobs on a data folder."""

import argparse
import inspect
import os
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pathlib import PurePosixPath

from pyspark.sql import SparkSession

from weirhouse.cards.feed import DropFolder
from weirhouse.cards.mart import CardMart, PublishedMart
from weirhouse.extracts.copies import DatePartitionedCopy, full_refresh
from weirhouse.jobs import JOBS
from weirhouse.listening.ingest import EventTable
from weirhouse.listening.live import HourlyCounts, ListeningSessions
from weirhouse.operators.calendar import days_between
from weirhouse.order_events.replicas import Mirror, VersionLake
from weirhouse.plans.explain import PlanSummary
from weirhouse.quakes.landing import FeedBackfill, http_response_source
from weirhouse.quakes.loads import QuakeDetails, RegionalQuakes, StrongCounts
from weirhouse.run_times import utc_now
from weirhouse.sales.inferred import load_with_inferred_schema
from weirhouse.sales.layers import rebuild_layers
from weirhouse.sales.staging import StagingLoad
from weirhouse.sales.tables import SnapshotFiles
from weirhouse.sales.totals import StagedTotals
from weirhouse.sales.validated import ValidatedTables
from weirhouse.session import build_session
from weirhouse.sources.database import Connection, FolderConnection, JdbcConnection
from weirhouse.sources.tables import create_literal_df, table_path
from weirhouse.storage import folders
from weirhouse.storage.catalog import Layer
from weirhouse.storage.lake import save_table
from weirhouse.storage.load_log import LoadLog
from weirhouse.streaming.logs import ArchivedLog, KafkaLog, Topic
from weirhouse.streaming.runs import StreamRun, await_queries

PASSWORD_VARIABLE = "WEIRHOUSE_DB_PASSWORD"

_STREAMED_TABLES = {
    "order-versions": VersionLake,
    "order-mirror": Mirror,
    "clickstream": EventTable,
    "hourly-counts": HourlyCounts,
    "sessions": ListeningSessions,
}

Command = Callable[[SparkSession, argparse.Namespace], int | None]


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a job on a data folder, and show or save its result."""
    job = JOBS[args.job]
    options = {
        name: value
        for name in ("target", "now")
        if (value := getattr(args, name)) is not None
    }
    parameters = inspect.signature(job).parameters
    if unused := sorted(options.keys() - parameters):
        raise SystemExit(f"{args.job} takes no --{unused[0]}")
    if "now" in parameters:
        options["now"] = _now(args)
    result = job(spark, args.data_dir, **options)
    if args.explain:
        plan = PlanSummary.of(result)
        print(
            f"{plan.text}Shuffles: {plan.shuffles}. Hazards: {', '.join(plan.hazards) or 'none'}."
        )
    elif args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a Spark SQL statement over the catalog and the tables of a data folder, and show its first rows."""
    for path in (
        folders.glob_paths(spark, table_path(args.data_dir, "*"))
        if args.data_dir
        else []
    ):
        spark.read.parquet(path).createOrReplaceTempView(PurePosixPath(path).stem)
    spark.sql(args.statement).show(args.rows, truncate=False)


def copy_table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy a database table to the lake: whole, or with --time-column only its new rows."""
    source = _create_connection(spark, args)
    if args.time_column is None:
        full_refresh(source, args.table, args.target)
        return
    copy = DatePartitionedCopy(source, args.table, args.target, args.time_column)
    copy.load_new()
    if args.repair:
        copy.repair().where("restored_rows != 0").show()


def stage_sales(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a sales snapshot into the raw layer and its changes into staging."""
    job = StagingLoad(
        Layer(spark, args.raw_layer), Layer(spark, args.staging_layer), args.quarantine
    )
    job.load(SnapshotFiles(args.source, _now(args)))
    if args.totals:
        totals = StagedTotals(job, f"{args.totals}/changes")
        totals.catch_up()
        save_table(totals.read(), f"{args.totals}/by_product")


def infer_sales(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load category and item files without a declared schema into the raw layer, and show the types found."""
    load_with_inferred_schema(args.source, Layer(spark, args.raw_layer), args.now).show(
        truncate=False
    )


def reset_sales(spark: SparkSession, args: argparse.Namespace) -> None:
    """Drop the sales tables of the raw and staging layers and create them again, empty."""
    rebuild_layers(Layer(spark, args.raw_layer), Layer(spark, args.staging_layer))


def upsert_sales(spark: SparkSession, args: argparse.Namespace) -> int:
    """Check a sales snapshot and upsert it. Exits with 1 if it is rejected."""
    report = ValidatedTables(spark, args.target).load(
        SnapshotFiles(args.source, _now(args))
    )
    report.show(truncate=False)
    return 0 if report.first().accepted else 1


def build_cards(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the card mart from the daily files, publish its new days and refresh the monitoring table."""
    dates = days_between(args.first, args.last or args.first)
    mart = CardMart(spark, f"{args.target}/lake")
    log = LoadLog(spark, f"{args.target}/log")
    mart.run_daily(DropFolder(spark, args.source), dates, log, _now(args))
    PublishedMart(spark, f"{args.target}/warehouse").publish(mart, dates)
    log.rebuild_monitoring(f"{args.target}/monitoring")


def fetch_quakes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fetch the earthquake feed from each network's cursor up to a day."""
    networks = create_literal_df(
        spark, [(name,) for name in set(args.networks)], "network string"
    )
    source = http_response_source(args.url_template)
    last = args.last or args.first
    FeedBackfill(spark, args.target).run(
        source, networks, args.first, last, _now(args)
    ).show()


def load_quakes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load fetched days into the detail table and the strong counts, and with a lookup the regional table."""
    zone = FeedBackfill(spark, args.source).zone
    days = days_between(args.first, args.last or args.first)
    saved = QuakeDetails(spark, f"{args.target}/details").load(zone, days, _now(args))
    StrongCounts(spark, f"{args.target}/strong_counts").load(zone, days)
    if args.lookup_dir:
        RegionalQuakes(spark, f"{args.target}/regional").load(zone, args.lookup_dir)
    print(f"Saved {saved} rows.")


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table current from a topic, resuming where the last run stopped."""
    log = (
        KafkaLog(spark, args.bootstrap_servers)
        if args.bootstrap_servers
        else ArchivedLog(spark, args.archive)
    )
    pace = StreamRun(
        args.checkpoint,
        args.flush_seconds,
        args.batch_messages,
        args.until_drained,
        args.table,
    )
    await_queries(
        _STREAMED_TABLES[args.table](spark, args.target).follow(
            Topic(log, args.topic, args.start), pace
        )
    )


def _create_connection(spark: SparkSession, args: argparse.Namespace) -> Connection:
    if args.data_dir:
        return FolderConnection(spark, args.data_dir)
    login = {"user": args.user, "password": os.environ.get(PASSWORD_VARIABLE)}
    split_column = args.split_column or args.time_column
    return JdbcConnection(
        spark,
        args.jdbc_url,
        {name: value for name, value in login.items() if value},
        {args.table: split_column} if split_column else {},
    )


def _utc_time(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def _now(args: argparse.Namespace) -> datetime:
    return args.now or utc_now()


def _format_job_list() -> str:
    return "\n".join(
        f"  {name:32}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in JOBS.items()
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="weirhouse", description="Warehouse loads, streams and reports on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Command, *required: str, timed: bool = False, dated: bool = False
    ) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        text = command.__doc__
        added = commands.add_parser(
            name,
            help=text,
            description=text,
            formatter_class=argparse.RawTextHelpFormatter,
        )
        added.set_defaults(command=command)
        for option in required:
            added.add_argument(option, required=True)
        if timed:
            added.add_argument(
                "--now",
                type=_utc_time,
                help="the run's time, UTC without an offset; by default now",
            )
        if dated:
            added.add_argument(
                "--first", type=date.fromisoformat, required=True, help="the first day"
            )
            added.add_argument(
                "--last",
                type=date.fromisoformat,
                help="the last day, by default the first",
            )
        return added

    options = add(run, "--data-dir", timed=True)
    options.epilog = f"jobs:\n{_format_job_list()}"
    options.add_argument("job", choices=JOBS, metavar="job")
    options.add_argument("--target", help="where the job keeps its tables")
    options.add_argument("--output", help="a new folder to save the result in")
    options.add_argument(
        "--explain",
        action="store_true",
        help="print the plan of the result instead of its rows",
    )

    options = add(sql)
    options.add_argument("statement")
    options.add_argument("--data-dir")
    options.add_argument("--rows", type=int, default=50)

    options = add(copy_table, "--table", "--target")
    source = options.add_mutually_exclusive_group(required=True)
    source.add_argument("--jdbc-url")
    source.add_argument("--data-dir", help="a Parquet dump to read instead")
    options.add_argument(
        "--user", help=f"the password is taken from {PASSWORD_VARIABLE}"
    )
    options.add_argument(
        "--split-column", help="a number or time to read in parallel ranges"
    )
    options.add_argument(
        "--time-column", help="append only rows after the lake's greatest value of it"
    )
    options.add_argument(
        "--repair",
        action="store_true",
        help="then restore rows that were committed late",
    )

    options = add(stage_sales, "--source", "--quarantine", timed=True)
    options.add_argument(
        "--totals", help="a folder of running product totals to update as well"
    )
    for layered in (options, add(reset_sales)):
        layered.add_argument("--raw-layer", default="raw")
        layered.add_argument("--staging-layer", default="stg")
    add(infer_sales, "--source", timed=True).add_argument("--raw-layer", default="raw")
    add(upsert_sales, "--source", "--target", timed=True)
    add(build_cards, "--source", "--target", timed=True, dated=True)

    options = add(fetch_quakes, "--target", timed=True, dated=True)
    options.add_argument(
        "--url-template", required=True, help="may hold {network}, {start} and {end}"
    )
    options.add_argument("--networks", nargs="+", required=True)
    options = add(load_quakes, "--source", "--target", timed=True, dated=True)
    options.add_argument(
        "--lookup-dir", help="the data folder that holds place_regions"
    )

    options = add(stream, "--topic", "--target", "--checkpoint")
    options.add_argument("table", choices=_STREAMED_TABLES)
    source = options.add_mutually_exclusive_group(required=True)
    source.add_argument("--bootstrap-servers")
    source.add_argument("--archive", help="Parquet files of messages to read instead")
    options.add_argument("--start", choices=["earliest", "latest"], default="earliest")
    options.add_argument("--flush-seconds", type=float, default=StreamRun.flush_seconds)
    options.add_argument("--batch-messages", type=int, default=StreamRun.batch_messages)
    options.add_argument(
        "--until-drained", action="store_true", help="stop once nothing is waiting"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _build_parser().parse_args(argv)
    return args.command(spark or build_session(), args) or 0
