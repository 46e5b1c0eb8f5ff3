"""The command line: ``python -m kerbline <job> ...``.

A job that fails raises, so the process ends with a non-zero status that a scheduler can act on.
"""

import argparse
import datetime
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from kerbline.models import injury_risk
from kerbline.models import queries as models
from kerbline.plans import (
    dashboard,
    export_jobs,
    incremental,
    paged_load,
    upsert,
    validated_load,
)
from kerbline.plans import queries as plans
from kerbline.plans.export_ingest import ExportIngest
from kerbline.plans.feed_landing import FeedLanding
from kerbline.plans.master_table import publish_master
from kerbline.quality import queries as quality
from kerbline.reports import queries as reports
from kerbline.schema import (
    EXPORT_LINES_SCHEMA,
    EXPORT_TABLE_SCHEMA,
    FEED_PAGES_SCHEMA,
    FEED_TABLE_SCHEMA,
    WAREHOUSE_SCHEMA,
)
from kerbline.sinks.database import DatabaseTable
from kerbline.sinks.files import write_parquet
from kerbline.sinks.load_state import LoadState
from kerbline.sinks.parquet_table import ParquetTable, warehouse_table
from kerbline.sources import export_csv
from kerbline.sources import queries as sources
from kerbline.sources.feed_pages import read_records
from kerbline.sources.paged_feed import HttpFeed, PagedFeed, fetch_feed
from kerbline.streaming import alerts, bursts, loads, totals
from kerbline.streaming import queries as streaming
from kerbline.workspace import new_scratch_path

log = logging.getLogger(__name__)

Job = Callable[[SparkSession, argparse.Namespace], None]

QUERIES = {
    name: function
    for module in (plans, sources, quality, reports, models, streaming)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
STREAMS = {
    "curated-load": loads.CuratedLoad,
    "drop-redeliveries": loads.DropRedeliveries,
    "latest-upsert": loads.LatestUpsert,
    "daily-totals": totals.CorrectedDailyTotals,
    "sliding-counts": totals.SlidingBoroughCounts,
    "street-bursts": bursts.StreetBursts,
    "escalations": alerts.CasualtyEscalations,
}
_LOCATIONS = {
    "source": "the input: a file or folder, or for a job that fetches the feed's http(s) address",
    "landing": "folder of the raw deliveries fetched from the feed",
    "lines": "folder for the numbered lines of the files",
    "staging": "folder that each run overwrites with its curated batch",
    "target": "the warehouse table's folder, or for daily-load also a JDBC URL",
    "state": "folder of the load state, which holds the mark",
    "rejects": "folder for the records that cannot be loaded",
    "ledger": "folder that lists the loaded and the incomplete downloads",
    "history": "Parquet collisions from which the worst corners are ranked",
    "model": "folder of the saved model",
    "output": "folder for the results",
}


def daily_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the feed records dated after the mark, then advance the mark."""
    if args.target.startswith("jdbc:"):
        options = (
            json.loads(Path(args.jdbc_options).read_text()) if args.jdbc_options else {}
        )
        target = DatabaseTable(spark, args.target, args.table, options)
        target.create()
    else:
        target = warehouse_table(spark, args.target)
    source = _build_feed_source(spark, args)
    incremental.load_daily(source, args.staging, target, LoadState(spark, args.state))


def lookback_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the collisions not stored yet, looking behind the mark for late ones."""
    _build_new_collision_load(spark, args).run(_read_deliveries(spark, args))


def land_feed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fetch from the live feed, land the records as deliveries and load them with a look-back."""
    landing = FeedLanding(args.landing, _build_new_collision_load(spark, args))
    landing.run(PagedFeed(HttpFeed(args.source)), args.at)


def ingest_export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the sound records of CSV export files to the warehouse, and quarantine the others."""
    ExportIngest.into(spark, args.lines, args.target, args.rejects).run(args.source)


def master(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish one repaired row per collision, from the Parquet export and the landed feed."""
    export = spark.read.schema(EXPORT_TABLE_SCHEMA).parquet(args.source)
    feed = ParquetTable(spark, args.landing, FEED_TABLE_SCHEMA).read()
    publish_master(export, feed, args.table, args.output)


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the warehouse with the historical export, and set the mark."""
    target = warehouse_table(spark, args.target)
    state = LoadState(spark, args.state)
    log.info(
        "The mark is now %s.",
        incremental.backfill(_read_export(spark, args), target, state).mark,
    )


def merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge new and amended feed records into the warehouse."""
    years = upsert.merge_feed(
        _read_deliveries(spark, args),
        warehouse_table(spark, args.target, traced=True),
        ParquetTable(spark, args.rejects, FEED_TABLE_SCHEMA),
    )
    log.info("Changed the years %s.", years)


def load_pages(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the complete downloads among stored feed responses."""
    responses = spark.read.schema(FEED_PAGES_SCHEMA).parquet(args.source)
    target = warehouse_table(spark, args.target, traced=True)
    incomplete = paged_load.load_pulls(responses, target, args.ledger)
    log.info("%d downloads are incomplete.", incomplete.count())


def validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the feed records that fit the warehouse, and quarantine the others."""
    target = warehouse_table(spark, args.target, traced=True)
    quarantined = validated_load.load_validated(
        _read_deliveries(spark, args), target, args.rejects
    )
    log.info("Quarantined %d records.", quarantined.count())


def clean_export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Audit, type and profile the export, and publish it as a catalog table and as CSV."""
    export_jobs.clean_and_publish(_read_export(spark, args), args.table, args.output)


def analyse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the hotspot, severity, vehicle, casualty and factor analyses of the export."""
    export_jobs.run_analyses(_read_export(spark, args), args.output).show(
        truncate=False
    )


def refresh_summary(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring the monthly dashboard summary up to date with feed records."""
    dashboard.MonthlySummary(spark, args.output).refresh(_read_deliveries(spark, args))


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job over the feed files that have landed since its last run."""
    STREAMS[args.name](spark, args.output).run(args.source)


def alert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append alerts for newly landed casualties at the historically worst corners."""
    alerts.HotspotAlerts(spark, args.output, spark.read.parquet(args.history)).run(
        args.source
    )


def fit_risk(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit the injury risk model to warehouse rows, and save it in a new folder."""
    injury_risk.fit(_read_warehouse(spark, args)).save(args.model)


def score_risk(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store warehouse rows with their risk of an injury, from a saved model."""
    scored = injury_risk.score(
        _read_warehouse(spark, args), PipelineModel.load(args.model)
    )
    write_parquet(scored, args.output)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the result of a named query over a folder of landed tables."""
    write_parquet(QUERIES[args.name](spark, args.source), args.output)


def _build_new_collision_load(
    spark: SparkSession, args: argparse.Namespace
) -> incremental.NewCollisionLoad:
    return incremental.NewCollisionLoad(
        warehouse_table(spark, args.target, traced=True),
        ParquetTable(spark, args.rejects, FEED_TABLE_SCHEMA),
        LoadState(spark, args.state),
        args.days,
    )


def _read_deliveries(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return (
        spark.read.schema(FEED_TABLE_SCHEMA)
        .parquet(args.source)
        .select(FEED_TABLE_SCHEMA.names)
    )


def _read_warehouse(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return spark.read.schema(WAREHOUSE_SCHEMA).parquet(args.source)


def _build_feed_source(
    spark: SparkSession, args: argparse.Namespace
) -> incremental.FeedSource:
    if args.source.startswith(("http://", "https://")):
        return partial(fetch_feed, spark, PagedFeed(HttpFeed(args.source)))
    if args.format == "json":
        return lambda _: read_records(spark, args.source)
    return lambda _: _read_deliveries(spark, args)


def _read_export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.format == "parquet":
        return spark.read.schema(EXPORT_TABLE_SCHEMA).parquet(args.source)
    if args.format == "csv":
        lines = export_csv.read_lines(spark, args.source)
    else:
        lines = spark.read.schema(EXPORT_LINES_SCHEMA).parquet(args.source)
    if not args.multiline:
        return export_csv.parse_lines(lines)
    placed = export_csv.assign_lines_to_records(lines)
    folder = args.rejects or new_scratch_path(spark, "stray-lines")
    if stray := write_parquet(export_csv.find_unparsed_lines(placed), folder).count():
        log.warning(
            "%d lines follow a stray quote and were not read. See %s.", stray, folder
        )
    return export_csv.assemble_records(placed)


def build_parser() -> argparse.ArgumentParser:
    """The parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="kerbline", description="Jobs over collision records."
    )
    commands = parser.add_subparsers(required=True, metavar="job")

    def add(job: Job, *locations: str) -> argparse.ArgumentParser:
        name = job.__name__.replace("_", "-")
        command = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job)
        for location in ("source", *locations):
            command.add_argument(
                f"--{location}", required=True, help=_LOCATIONS[location]
            )
        return command

    def add_with_export(job: Job, *locations: str) -> argparse.ArgumentParser:
        command = add(job, *locations)
        command.add_argument(
            "--format", choices=("csv", "lines", "parquet"), default="csv"
        )
        command.add_argument(
            "--multiline", action="store_true", help="join quoted line breaks"
        )
        command.add_argument(
            "--rejects", help="folder for the lines that --multiline cannot join"
        )
        return command

    daily = add(daily_load, "staging", "target", "state")
    daily.add_argument("--format", choices=("parquet", "json"), default="parquet")
    daily.add_argument(
        "--table", default="collisions", help="the table at a JDBC target"
    )
    daily.add_argument(
        "--jdbc-options", help="JSON file of JDBC options, such as credentials"
    )
    landing = add(land_feed, "landing", "target", "state", "rejects")
    landing.add_argument(
        "--at",
        type=datetime.datetime.fromisoformat,
        default=datetime.date.today().isoformat(),
        help="the time that names the run, by default last midnight; repeat it to restart the run",
    )
    for command in (landing, add(lookback_load, "target", "state", "rejects")):
        command.add_argument(
            "--days", type=int, default=30, help="how far to look back"
        )
    add(ingest_export, "lines", "target", "rejects")
    add_with_export(backfill, "target", "state")
    add(merge, "target", "rejects")
    add(load_pages, "target", "ledger")
    add(validate, "target", "rejects")
    for command in (
        add_with_export(clean_export, "output"),
        add(master, "landing", "output"),
    ):
        command.add_argument(
            "--table", required=True, help="the catalog table, as database.table"
        )
    add_with_export(analyse, "output")
    add(refresh_summary, "output")
    add(stream, "output").add_argument("name", choices=STREAMS)
    add(alert, "history", "output")
    add(fit_risk, "model")
    add(score_risk, "model", "output")
    add(query, "output").add_argument(
        "name", choices=QUERIES, metavar="name", help="%(choices)s"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job on the active session, or on a new one."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("kerbline").setLevel(logging.INFO)
    args.job(SparkSession.builder.getOrCreate(), args)
