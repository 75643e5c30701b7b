"""Clean, match, publish and analyse the crawled feeds of two restaurant platforms."""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedhouse import schemas
from feedhouse.jobs import analysis, feeds, manifest, stages
from feedhouse.jobs.changes import write_changes
from feedhouse.jobs.derived import DERIVED_TABLES, write_derived
from feedhouse.jobs.export import export_summary, export_warehouse
from feedhouse.jobs.history import ListingHistory
from feedhouse.jobs.prices import MenuPrices
from feedhouse.jobs.publish import publish_warehouse, release_summary
from feedhouse.jobs.quarantine import enforce_foreign_keys
from feedhouse.jobs.refresh import ReviewStore
from feedhouse.jobs.run import STAGE_GROUPS, WarehouseRun
from feedhouse.operators import profiling
from feedhouse.plans.views import WarehouseViews
from feedhouse.platforms import PLATFORMS, PRIMARY
from feedhouse.queries.catalogue import all_queries
from feedhouse.session import build_session
from feedhouse.sources.csv import read_delivered_csv
from feedhouse.sources.exports import LISTING_COLUMNS, audit_exports, read_exports
from feedhouse.sources.folders import (
    CsvFolder,
    DeliveredCsvFolder,
    NamedInputs,
    ParquetFolder,
    PlainCsvFolder,
    TableFolder,
    TableSource,
    open_folder,
)
from feedhouse.sources.rules import read_rules
from feedhouse.sources.undeclared import infer_csv
from feedhouse.streaming.base import LandingFolder, StreamingJob
from feedhouse.streaming.labels import LabelAdmission
from feedhouse.streaming.listings import RestaurantMatching
from feedhouse.streaming.menus import FeedQuality
from feedhouse.streaming.reviews import DailyRatings, ReviewIngest

_MAX_DISPLAY_ROWS = 100


def clean(spark: SparkSession, args: Namespace) -> DataFrame:
    """Clean the six raw restaurant, dish and review feeds."""
    raw = _resolve_inputs(spark, args.raw, args)
    output = (PlainCsvFolder if args.csv else ParquetFolder)(spark, args.output)
    feeds.clean_feeds(raw, output, args.as_of, _open_rules_folder(spark, args))
    return feeds.cleaning_summary(raw, output)


def merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Union both platforms' cleaned feeds into six CSV tables, without matching."""
    merged = feeds.merge_feeds(
        _resolve_inputs(spark, args.cleaned, args), CsvFolder(spark, args.output)
    )
    return profiling.key_counts(merged)


def run(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Build the warehouse from the cleaned feeds and publish it."""
    output = (ParquetFolder if args.parquet else CsvFolder)(spark, args.output)
    job = WarehouseRun(
        _resolve_inputs(spark, args.cleaned, args),
        _resolve_inputs(spark, args.raw, args),
        output,
        args.max_loss,
    )
    job.run(args.resume, args.stop_after)
    return None if args.stop_after else job.summary()


def publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Clean the raw feeds, build the warehouse and publish all tables in a single release."""
    output = (ParquetFolder if args.parquet else CsvFolder)(spark, args.output)
    raw = _resolve_inputs(spark, args.raw, args)
    rules = _open_rules_folder(spark, args)
    publish_warehouse(raw, output, args.as_of, rules, args.resume, args.max_loss)
    return release_summary(output)


def status(spark: SparkSession, args: Namespace) -> None:
    """Print a release's table paths and any superseded or unreleased subfolders."""
    folder = open_folder(spark, args.folder).released(args.release)
    print(f"release\t{folder.release.number}")
    for name, path in sorted(folder.release.tables.items()):
        print(f"{name}\t{folder.root / path}")
    for path in folder.releases.superseded_folders():
        print(f"superseded\t{folder.root / path}")
    for path in folder.releases.unreleased_folders():
        print(f"unreleased\t{folder.root / path}")


def roll_back(spark: SparkSession, args: Namespace) -> None:
    """Roll back to the previous release. Requires no input data and rewrites no tables."""
    print(f"release\t{open_folder(spark, args.folder).releases.roll_back().number}")


def analyse(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write each chart's source table as CSV."""
    output = CsvFolder(spark, args.output)
    analysis.write_analyses(open_folder(spark, args.warehouse), output)
    return analysis.summarize_key_metrics(output)


def derive(spark: SparkSession, args: Namespace) -> None:
    """Write summary tables or predictions from a warehouse as Parquet."""
    write_derived(
        open_folder(spark, args.warehouse),
        args.tables,
        ParquetFolder(spark, args.output),
    )


def export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export the ten relational warehouse tables as CSV matching the database schema, and write a manifest."""
    output = CsvFolder(spark, args.output)
    export_warehouse(open_folder(spark, args.warehouse), output)
    print(f"manifest\t{manifest.write_manifest(output)}")
    return export_summary(output)


def list_files(spark: SparkSession, args: Namespace) -> None:
    """Write a manifest for an existing export, listing files in load order with record counts and checksums."""
    print(f"manifest\t{manifest.write_manifest(CsvFolder(spark, args.folder))}")


def verify(spark: SparkSession, args: Namespace) -> DataFrame:
    """Verify an export against its manifest. Exit with an error listing any missing, modified or unlisted files."""
    delivery = CsvFolder(spark, args.folder)
    if failures := manifest.verify_delivery(delivery):
        raise SystemExit(
            "\n".join(f"{failure.status}\t{failure.path}" for failure in failures)
        )
    return manifest.delivery_summary(delivery, failures)


def changes(spark: SparkSession, args: Namespace) -> DataFrame:
    """Diff two exports and write the inserts, updates and deletes as Parquet."""
    old_export = CsvFolder(spark, args.old).released(args.old_release)
    return write_changes(
        old_export, CsvFolder(spark, args.new), ParquetFolder(spark, args.output)
    )


def quarantine(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy a warehouse's relational tables, quarantining rows that would violate a foreign key."""
    warehouse = open_folder(spark, args.warehouse)
    violations = enforce_foreign_keys(warehouse, type(warehouse)(spark, args.output))
    return violations.groupBy("child_table", "parent_table", "cause").count()


def enforce(spark: SparkSession, args: Namespace) -> None:
    """Drop incomplete rows and duplicate keys from the initial warehouse tables and publish a new release."""
    with _open_revision(spark, args.warehouse) as (current, draft):
        current.require(*schemas.INITIAL_TABLES)
        stages.enforce_constraints(current, draft, draft.subfolder("reports"))


def reconcile(spark: SparkSession, args: Namespace) -> None:
    """Apply the stored restaurant mapping, or a manual override, to dishes and reviews and publish a new release."""
    with _open_revision(spark, args.warehouse) as (current, draft):
        if args.mapping:
            draft.save(
                schemas.RESTAURANT_MAPPING,
                read_delivered_csv(spark, args.mapping, schemas.RESTAURANT_MAPPING),
            )
        mapping = stages.load_mapping(draft if args.mapping else current)
        child_tables = current.read_all([schemas.FINAL_DISH, schemas.FINAL_REVIEW])
        stages.reconcile_references(
            child_tables, mapping, draft, draft.subfolder("reports")
        )


def repair_dishes(spark: SparkSession, args: Namespace) -> None:
    """Repair ids in the dish table, drop dishes that reference unknown restaurants and publish a new release."""
    with _open_revision(spark, args.warehouse) as (current, draft):
        stages.repair_published_dishes(current, draft, draft.subfolder("reports"))


def audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate a warehouse's users and audit its foreign keys without modifying its tables."""
    warehouse = open_folder(spark, args.warehouse).released()
    warehouse.require(*schemas.PUBLISHED_TABLES)
    tables = warehouse.read_all(schemas.PUBLISHED_TABLES)
    stages.validate_users(
        tables[schemas.USER],
        tables[schemas.FINAL_REVIEW],
        warehouse.subfolder("reports"),
    )
    return profiling.foreign_key_audit(tables, schemas.FOREIGN_KEYS)


def label(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Attach newly delivered sentiment labels to a warehouse's reviews."""
    with _open_revision(spark, args.warehouse) as (current, draft):
        labels = stages.attach_labels(
            _resolve_inputs(spark, args.raw, args),
            current.read(schemas.FINAL_REVIEW),
            draft,
        )
    return profiling.row_counts(labels) if labels else None


def refresh_reviews(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch of listings and reviews into the review table."""
    batch = WarehouseViews(
        _resolve_inputs(spark, args.raw, args),
        args.as_of,
        _open_rules_folder(spark, args),
    )
    ReviewStore(spark, args.output).merge(batch.listings, batch.stacked_reviews)


def refresh_prices(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch of menus into the current price table."""
    raw = _resolve_inputs(spark, args.raw, args)
    dishes = {
        platform: raw.read(schemas.with_fetch_time(platform.dishes))
        for platform in PLATFORMS
    }
    MenuPrices(spark, args.output).merge(dishes)


def refresh_history(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch of listings into the history table tracking names, addresses, ratings and review counts."""
    raw = _resolve_inputs(spark, args.raw, args)
    listings = {
        platform: raw.read(schemas.with_fetch_time(platform.restaurants))
        for platform in PLATFORMS
    }
    ListingHistory(spark, args.output).merge(listings)


def import_exports(spark: SparkSession, args: Namespace) -> None:
    """Import listing exports with mixed encodings and column orders into a new Parquet table."""
    read_exports(spark, args.exports, LISTING_COLUMNS).write.parquet(args.output)


def import_csv(spark: SparkSession, args: Namespace) -> DataFrame:
    """Import CSV files into a new Parquet table, inferring the schema from all rows, and show the column profile."""
    table = infer_csv(spark, args.exports, dict(args.type), args.number_as, args.latin1)
    table.rows.write.parquet(args.output)
    return table.profile.orderBy("position")


def check_csv(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report CSV files with missing columns, unterminated quotes or records that do not match the header."""
    columns = LISTING_COLUMNS
    if args.feed:
        optional_columns = "row_no", schemas.UNUSED_RAW_COLUMNS.get(args.feed)
        columns = [
            name for name in _FEEDS[args.feed].columns if name not in optional_columns
        ]
    report = audit_exports(spark, args.exports, columns)
    if args.save:
        report.write.parquet(args.save)
    return report.where(
        "first_misfit IS NOT NULL OR size(absent_columns) > 0 OR is_cut_off"
    ).orderBy("file_name")


def stream_reviews(spark: SparkSession, args: Namespace) -> None:
    """Stream reviews into the review table, remapping restaurant ids with the warehouse's mapping."""
    mapping = stages.load_mapping(open_folder(spark, args.warehouse))
    _run_streaming_job(
        ReviewIngest(
            LandingFolder(spark, args.landing), args.output, mapping, args.as_of
        ),
        args,
    )


def stream_ratings(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update daily review counts and mean ratings."""
    _run_streaming_job(
        DailyRatings(LandingFolder(spark, args.landing), args.output, args.as_of), args
    )


def stream_labels(spark: SparkSession, args: Namespace) -> None:
    """Ingest labels as their reviews arrive, and quarantine any still unmatched when the stream ends."""
    job = LabelAdmission(LandingFolder(spark, args.landing), args.output, args.as_of)
    _run_streaming_job(job, args)
    job.quarantine_waiting()


def stream_matches(spark: SparkSession, args: Namespace) -> None:
    """Match incoming secondary listings against the cleaned primary listings."""
    primary_listings = _open_raw_folder(spark, args.cleaned).read(
        schemas.CLEANED_TABLES[PRIMARY.restaurants]
    )
    rules = read_rules(
        _open_rules_folder(spark, args) or ParquetFolder(spark, args.landing),
        schemas.PLACE_RULES,
    )
    _run_streaming_job(
        RestaurantMatching(
            LandingFolder(spark, args.landing), args.output, primary_listings, rules
        ),
        args,
    )


def stream_quality(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update daily counts of data quality issues in the menu feeds."""
    _run_streaming_job(
        FeedQuality(LandingFolder(spark, args.landing), args.output), args
    )


def query(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run a predefined query on raw Parquet feeds and preview or save the result."""
    result = all_queries()[args.name](spark, args.raw)
    if not args.save:
        return result
    result.write.parquet(args.save)
    return None


def _named_value(argument: str) -> tuple[str, str]:
    name, _, value = argument.partition("=")
    if not value:
        raise argparse.ArgumentTypeError(f"'{argument}' is not of the form NAME=VALUE")
    return name, value


_STAGES = [stage for group in STAGE_GROUPS for stage in group]
_FEEDS = {table.name: table for table in schemas.INPUT_TABLES}
_OPTIONS = {
    "--raw": {"required": True, "help": "folder of raw feeds, as Parquet or CSV"},
    "--input": {
        "action": "append",
        "default": [],
        "type": _named_value,
        "metavar": "TABLE=PATH",
        "help": "a file or folder of any name for one input table; repeat it, and leave out folders that it replaces",
    },
    "--type": {
        "action": "append",
        "default": [],
        "type": _named_value,
        "metavar": "COLUMN=TYPE",
        "help": "a Spark type for one column, instead of the inferred one; repeat it for others",
    },
    "--number-as": {
        "help": "name of a new first column that numbers the records in file order"
    },
    "--latin1": {
        "action": "store_true",
        "help": "read files that are not valid UTF-8 as Latin-1",
    },
    "--rules": {
        "help": "folder of known_districts and place_rules; by default those with the feeds, or built-in ones"
    },
    "--cleaned": {
        "required": True,
        "help": "folder of cleaned feeds, as Parquet or plain CSV",
    },
    "--warehouse": {"required": True, "help": "folder of warehouse tables"},
    "--mapping": {
        "help": "CSV file with secondary_id, primary_id and matched_on, to replace the stored mapping"
    },
    "--landing": {
        "required": True,
        "help": "folder in which the feeds' Parquet files arrive",
    },
    "--exports": {"required": True, "help": "folder of CSV files"},
    "--feed": {
        "choices": sorted(_FEEDS),
        "help": "the table that the files hold; listing exports by default",
    },
    "--output": {"required": True, "help": "folder to write to"},
    "--as-of": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "when the reviews were crawled",
    },
    "--old": {"required": True, "help": "folder of the export that the database holds"},
    "--old-release": {
        "type": int,
        "help": "the release of that export; its current one by default",
    },
    "--release": {
        "type": int,
        "help": "the number of a release; the current one by default",
    },
    "--new": {"required": True, "help": "folder of the export that it should hold"},
    "--csv": {
        "action": "store_true",
        "help": "write plain CSV in feed order, without row_no, instead of Parquet",
    },
    "--parquet": {"action": "store_true", "help": "publish as Parquet instead of CSV"},
    "--resume": {
        "action": "store_true",
        "help": "skip the stages that the last run finished",
    },
    "--max-loss": {
        "type": float,
        "help": "publish nothing if a table would lose more than this share of its keys",
    },
    "--stop-after": {"choices": _STAGES, "help": "the last stage to run"},
    "--every": {
        "help": "keep running at this interval, such as '5 minutes'; otherwise stop when caught up"
    },
    "--save": {"help": "new folder for the whole result, as Parquet"},
    "folder": {"help": "the output folder of any batch job"},
    "tables": {
        "choices": sorted(DERIVED_TABLES),
        "nargs": "+",
        "metavar": "table",
        "help": "any of: %(choices)s",
    },
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
}
_COMMANDS = {
    clean: "--raw --input --rules --as-of --output --csv",
    merge: "--cleaned --input --output",
    run: "--cleaned --raw --input --output --parquet --resume --max-loss --stop-after",
    publish: "--raw --input --rules --as-of --output --parquet --resume --max-loss",
    status: "folder --release",
    roll_back: "folder",
    analyse: "--warehouse --output",
    derive: "tables --warehouse --output",
    export: "--warehouse --output",
    list_files: "folder",
    verify: "folder",
    changes: "--old --old-release --new --output",
    quarantine: "--warehouse --output",
    enforce: "--warehouse",
    reconcile: "--warehouse --mapping",
    repair_dishes: "--warehouse",
    audit: "--warehouse",
    label: "--warehouse --raw --input",
    refresh_reviews: "--raw --input --rules --as-of --output",
    refresh_prices: "--raw --input --output",
    refresh_history: "--raw --input --output",
    import_exports: "--exports --output",
    import_csv: "--exports --output --type --number-as --latin1",
    check_csv: "--exports --feed --save",
    stream_reviews: "--landing --warehouse --as-of --output --every",
    stream_ratings: "--landing --as-of --output --every",
    stream_labels: "--landing --as-of --output --every",
    stream_matches: "--landing --cleaned --rules --output --every",
    stream_quality: "--landing --output --every",
    query: "name --raw --save",
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("feedhouse").setLevel(logging.INFO)
    summary = args.command(build_session(args.master), args)
    if summary is not None:
        summary.show(_MAX_DISPLAY_ROWS, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="feedhouse", description=__doc__)
    parser.add_argument(
        "--master", help="such as 'local[8]'; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        for option in options.split():
            is_overridable = option in ("--raw", "--cleaned") and "--input" in options
            subparser.add_argument(
                option,
                **_OPTIONS[option] | ({"required": False} if is_overridable else {}),
            )
    return parser


def _open_raw_folder(spark: SparkSession, root: str) -> TableFolder:
    return open_folder(spark, root, DeliveredCsvFolder)


def _resolve_inputs(
    spark: SparkSession, root: str | None, args: Namespace
) -> TableSource:
    """Return a table source that applies `--input` overrides and falls back to the `root` folder."""
    folder = _open_raw_folder(spark, root) if root else None
    return (
        NamedInputs(spark, dict(args.input), folder)
        if args.input or not folder
        else folder
    )


@contextmanager
def _open_revision(
    spark: SparkSession, root: str
) -> Iterator[tuple[TableFolder, TableFolder]]:
    """Yield the current release for reading and a draft of the next release for writing."""
    current = open_folder(spark, root).released()
    with current.next_release() as draft:
        yield current, draft


def _open_rules_folder(spark: SparkSession, args: Namespace) -> TableFolder | None:
    """Open `--rules` if given. Require both rule tables so that a path typo cannot fall back to the built-in rules."""
    if not args.rules:
        return None
    rules = _open_raw_folder(spark, args.rules)
    rules.require(schemas.KNOWN_DISTRICTS, schemas.PLACE_RULES)
    return rules


def _run_streaming_job(job: StreamingJob, args: Namespace) -> None:
    job.start(args.every).awaitTermination()
