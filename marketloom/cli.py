"""Command-line interface: ``python -m marketloom <command>``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketloom import catalog
from marketloom.plans.audit_run import run_audit
from marketloom.plans.cleaning_run import clean_and_profile
from marketloom.plans.ingest import ingest_drop
from marketloom.plans.refresh import run_refresh
from marketloom.plans.segmentation import run_segmentation
from marketloom.plans.shopper_load import load_shoppers
from marketloom.plans.warehouse_load import load_warehouse
from marketloom.reports.views import PAYMENT_GRAINS, publish_views
from marketloom.rfm.scoring import segment_sales
from marketloom.rfm.summaries import segment_summary
from marketloom.session import build_session
from marketloom.sources.csv_files import CsvFolder
from marketloom.sources.raw import RawTables
from marketloom.sources.store import TableStore
from marketloom.warehouse.star import StoredStar, run_sql
from marketloom.warehouse.updates import merge_into_fact

Arguments = argparse.Namespace

SALES_COLUMNS = ("buyer", "order", "time", "amount")


def ingest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Convert a directory of CSV files into typed raw Parquet tables."""
    return ingest_drop(CsvFolder(spark, args.input, dict(args.file_name)), args.output)


def clean(spark: SparkSession, args: Arguments) -> DataFrame:
    """Clean names, text and order timestamps in raw Parquet tables, then save and profile them."""
    return clean_and_profile(args.input, TableStore(spark, args.output))


def audit(spark: SparkSession, args: Arguments) -> DataFrame:
    """Profile and validate the raw tables, and save the reports."""
    return run_audit(_load_raw_tables(spark, args), TableStore(spark, args.output))


def load(spark: SparkSession, args: Arguments) -> DataFrame:
    """Build, validate and save the star schema."""
    return load_warehouse(
        _load_raw_tables(spark, args), TableStore(spark, args.warehouse)
    )


def merge(spark: SparkSession, args: Arguments) -> None:
    """Merge the input's order_updates into the stored fact table."""
    star = StoredStar(TableStore(spark, args.warehouse))
    merge_into_fact(star, _load_raw_tables(spark, args)["order_updates"])


def compact(spark: SparkSession, args: Arguments) -> None:
    """Rewrite the full fact table so reports do not have to merge changes on read."""
    StoredStar(TableStore(spark, args.warehouse)).lines.compact()


def publish(spark: SparkSession, args: Arguments) -> None:
    """Publish a warehouse's tables and dashboard views to a Spark catalog database."""
    publish_views(
        StoredStar(TableStore(spark, args.warehouse)), args.payment_grain, args.database
    )


def segment(spark: SparkSession, args: Arguments) -> DataFrame:
    """Segment a warehouse's buyers, then save and export the result to that warehouse."""
    store = TableStore(spark, args.warehouse)
    return segment_summary(run_segmentation(StoredStar(store), store))


def rfm(spark: SparkSession, args: Arguments) -> DataFrame:
    """Segment the buyers in a user-supplied Parquet sales table and save the result."""
    column_mapping = {role: getattr(args, role) for role in SALES_COLUMNS}
    segmented = segment_sales(
        spark.read.parquet(args.table), **column_mapping, snapshot_date=args.as_of
    )
    return TableStore(spark, args.output).snapshot("buyer_segments", segmented)


def shoppers(spark: SparkSession, args: Arguments) -> DataFrame:
    """Clean, enrich and save the shopper table."""
    return load_shoppers(
        _load_raw_tables(spark, args)["shoppers"], TableStore(spark, args.output)
    )


def refresh(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run audit, load, views and segmentation, resuming the last run if it was interrupted."""
    store = TableStore(spark, args.output)
    return run_refresh(_load_raw_tables(spark, args), store, resume=not args.start_over)


def sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a SQL statement against a warehouse's tables and dashboard views."""
    star = StoredStar(TableStore(spark, args.warehouse))
    publish_views(star)
    return run_sql(spark, star, args.statement, dict(args.param))


def query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a named query against a directory of raw Parquet tables."""
    query_fn = catalog.queries()[args.name]
    if "output_dir" in inspect.signature(query_fn).parameters:
        return query_fn(spark, args.input, output_dir=args.output)
    result = query_fn(spark, args.input)
    return (
        TableStore(spark, args.output).snapshot(args.name, result)
        if args.output
        else result
    )


COMMANDS = (
    ingest,
    clean,
    audit,
    load,
    merge,
    compact,
    publish,
    segment,
    rfm,
    shoppers,
    refresh,
    sql,
    query,
)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands."""
    parser = argparse.ArgumentParser(prog="marketloom")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the named queries.").set_defaults(run=None)

    parsers = {}
    for command in COMMANDS:
        parsers[command] = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        parsers[command].set_defaults(run=command)
        parsers[command].add_argument(
            "--rows", type=int, default=20, help="result rows to print"
        )

    for command in (ingest, audit, load, merge, shoppers, refresh):
        parsers[command].add_argument(
            "--input", required=True, help="folder of raw tables"
        )
        _add_key_value_option(
            parsers[command],
            "--file-name",
            "TABLE=FILE",
            "a CSV file not named <table>.csv",
        )
    for command in (audit, load, merge, shoppers, refresh):
        parsers[command].add_argument(
            "--format", choices=["parquet", "csv"], default="parquet"
        )
    for command in (ingest, clean, audit, rfm, shoppers, refresh):
        parsers[command].add_argument(
            "--output", required=True, help="folder for the results"
        )
    for command in (load, merge, compact, publish, segment, sql):
        parsers[command].add_argument(
            "--warehouse", required=True, help="folder of the star schema"
        )

    parsers[clean].add_argument(
        "--input", required=True, help="folder of raw Parquet tables"
    )
    parsers[rfm].add_argument(
        "table", help="orders, or lines that repeat their order's amount"
    )
    parsers[rfm].add_argument(
        "--as-of", type=date.fromisoformat, help="by default the latest sale"
    )
    for role in SALES_COLUMNS:
        parsers[rfm].add_argument(
            f"--{role}", required=True, help=f"the column of the {role}"
        )
    parsers[publish].add_argument("--database", required=True)
    parsers[publish].add_argument(
        "--payment-grain", choices=PAYMENT_GRAINS, default="line"
    )
    parsers[refresh].add_argument(
        "--start-over", action="store_true", help="never resume"
    )
    parsers[sql].add_argument("statement")
    _add_key_value_option(
        parsers[sql], "--param", "NAME=VALUE", "the value for :NAME in the statement"
    )
    parsers[query].add_argument("name", choices=catalog.queries(), metavar="name")
    parsers[query].add_argument(
        "--input", required=True, help="folder of raw Parquet tables"
    )
    parsers[query].add_argument("--output", help="folder in which to keep the result")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    args = build_parser().parse_args(argv)
    if args.run is None:
        for name, query_fn in catalog.queries().items():
            print(f"{name:34}{query_fn.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("marketloom").setLevel(logging.INFO)
    result = args.run(build_session(), args)
    if result is not None:
        result.show(args.rows, truncate=False)


def _load_raw_tables(spark: SparkSession, args: Arguments) -> RawTables:
    if args.format == "csv":
        return RawTables(CsvFolder(spark, args.input, dict(args.file_name)).stage)
    return RawTables.from_parquet(spark, args.input, verify=True)


def _add_key_value_option(
    parser: argparse.ArgumentParser, flag: str, metavar: str, help_text: str
) -> None:
    def parse_pair(text: str) -> tuple[str, str]:
        key, value = text.split("=", 1)
        return key, value

    parser.add_argument(
        flag,
        type=parse_pair,
        action="append",
        default=[],
        metavar=metavar,
        help=help_text,
    )
