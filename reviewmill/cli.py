"""Command-line interface for loading exports, querying the serving tables and running named queries."""

import argparse
import datetime
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reviewmill.jobs import deletions, etl, exports, serving
from reviewmill.operators.counters import COUNTERS
from reviewmill.operators.rankings import DEFAULT_LIMIT
from reviewmill.plans.catalog import discover_queries
from reviewmill.scale.folders import Folder
from reviewmill.sources.csv_files import (
    stream_file_names,
    read_export,
    read_records_from_listing,
)
from reviewmill.sources.csv_records import extract_reviews
from reviewmill.sources.datasets import fingerprint, list_files
from reviewmill.storage.layouts import DEFAULT_BUCKETS, DEFAULT_PERIOD, PERIODS
from reviewmill.storage.warehouse import (
    ALL_TABLES,
    COLLECTIONS,
    SERVING_TABLES,
    Warehouse,
)
from reviewmill.streaming.reviews import FolderIngestJob

_TABLE_SETS = {"all": ALL_TABLES, "collections": COLLECTIONS, "serving": SERVING_TABLES}
_COUNTERS = {counter.name: counter for counter in COUNTERS}
_SORT_COLUMNS = ("row_no", "place")


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating one if needed."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("reviewmill").setLevel(logging.INFO)
    result = options.run(options)
    if result is None:
        return
    if options.output or options.option:
        writer = result.write.format(options.output_format).options(
            **dict(options.option)
        )
        writer.save(options.output, mode=options.mode)
    else:
        result.show(options.show, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reviewmill", description="Product review analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *positionals: str, returns_df: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        if returns_df:
            _add_output_arguments(subparser)
        return subparser

    load = add_command("load", _run_load, "source", "warehouse", returns_df=False)
    load.add_argument("--source-format", choices=etl.SOURCE_FORMATS, default="csv")
    load.add_argument("--tables", choices=_TABLE_SETS, default="all")
    load.add_argument(
        "--buckets",
        type=_parse_limit,
        default=DEFAULT_BUCKETS,
        help="directories of new tables by id",
    )
    load.add_argument(
        "--period",
        choices=PERIODS,
        default=DEFAULT_PERIOD,
        help="directories of new tables by date",
    )
    publish = add_command(
        "publish", _run_publish, "warehouse", "destination", returns_df=False
    )
    publish.add_argument(
        "--overwrite",
        action="store_true",
        help="let Spark replace an earlier publication",
    )
    add_command("withdraw", _run_withdraw, "source", "warehouse", returns_df=False)
    add_command(
        "erase", _run_erase, "customers", "source", "warehouse", returns_df=False
    )
    add_command("compact", _run_compact, "warehouse", returns_df=False)
    ingest = add_command(
        "ingest", _run_ingest, "inbox", "destination", returns_df=False
    )
    ingest.add_argument(
        "--every",
        metavar="INTERVAL",
        help='keep running, with a batch every "1 minute" for example',
    )

    add_command("sizes", _get_table_sizes, "warehouse")
    add_command("table", _get_table_rows, "warehouse").add_argument(
        "name", choices=(*ALL_TABLES, "rejected_files")
    )
    add_command(
        "product", _get_product_reviews, "warehouse", "product_id"
    ).add_argument("--stars", type=int)
    add_command("product-stats", _get_product_stats, "warehouse", "product_id")
    add_command("product-trend", _get_product_trend, "warehouse", "product_id")
    add_command("customer", _get_customer_reviews, "warehouse").add_argument(
        "customer_id", type=int
    )
    add_command("customer-total", _get_customer_total, "warehouse").add_argument(
        "customer_id", type=int
    )

    top = add_command("top", _get_top_n, "warehouse")
    top.add_argument("counter", choices=_COUNTERS)
    top.add_argument("day", type=datetime.date.fromisoformat)
    top.add_argument(
        "--to",
        type=datetime.date.fromisoformat,
        metavar="DAY",
        help="last day of a longer period",
    )
    top.add_argument("--limit", type=_parse_limit, default=DEFAULT_LIMIT)

    query = add_command("query", _run_query)
    query.add_argument(
        "name",
        choices=discover_queries(),
        metavar="name",
        help='see the command "queries"',
    )
    query.add_argument("data_dir")
    add_command("queries", _list_queries, returns_df=False)
    return parser


def _add_output_arguments(parser: argparse.ArgumentParser) -> None:
    output = parser.add_argument_group(
        "output", "The first rows are printed unless a destination is given."
    )
    output.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows to print (default: 20)"
    )
    output.add_argument(
        "--output", metavar="FOLDER", help="write the whole result to a new folder"
    )
    output.add_argument(
        "--output-format",
        default="parquet",
        metavar="NAME",
        help="a file format or a connector",
    )
    output.add_argument(
        "--option",
        nargs=2,
        action="append",
        default=[],
        metavar=("KEY", "VALUE"),
        help="a setting of that format",
    )
    modes = output.add_mutually_exclusive_group()
    for mode, effect in {"append": "add to", "overwrite": "let Spark replace"}.items():
        modes.add_argument(
            f"--{mode}",
            dest="mode",
            action="store_const",
            const=mode,
            help=f"{effect} a destination",
        )


def _parse_limit(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError("must be a whole number of at least 1")
    return int(text)


def _run_load(options: argparse.Namespace) -> None:
    """Load an export into the serving tables, or resume an interrupted load."""
    tables = _TABLE_SETS[options.tables]
    partitioning = (options.buckets, options.period)
    etl.run_etl(
        _get_spark_session(),
        options.source,
        options.warehouse,
        options.source_format,
        tables,
        *partitioning,
    )


def _run_publish(options: argparse.Namespace) -> None:
    """Publish each serving table as plain Parquet for external clients, in a directory named after the table."""
    table_paths = {name: f"{options.destination}/{name}" for name in ALL_TABLES}
    exports.publish_tables(_open_warehouse(options), table_paths, options.overwrite)


def _run_withdraw(options: argparse.Namespace) -> None:
    """Sync the review tables with a CSV export of complete days, deleting those days' reviews that are not in it."""
    warehouse = _open_warehouse(options)
    listing = list_files(_get_spark_session(), options.source)
    load_seq = warehouse.begin_load(fingerprint(listing))
    deletions.sync_full_days(
        extract_reviews(read_records_from_listing(listing, options.source)),
        warehouse,
        load_seq,
    )


def _run_erase(options: argparse.Namespace) -> None:
    """Erase the customers listed in a text file (one id per line) and print stale directories to delete manually."""
    customers = _get_spark_session().read.text(options.customers).toDF("customer_id")
    for path in deletions.erase_customers(
        customers,
        read_export(_get_spark_session(), options.source),
        _open_warehouse(options),
    ):
        print(path)


def _run_compact(options: argparse.Namespace) -> None:
    """Compact each serving table in key order and print the directories that are no longer needed."""
    for table in _open_warehouse(options).tables.values():
        table.compact()
        for path in table.purge():
            print(path)


def _run_ingest(options: argparse.Namespace) -> None:
    """Clean the CSV files that have landed in a directory since the last run, and append their reviews."""
    job = FolderIngestJob(_get_spark_session(), options.destination)
    job.start(
        stream_file_names(_get_spark_session(), options.inbox), options.every
    ).awaitTermination()


def _get_table_sizes(options: argparse.Namespace) -> DataFrame:
    """Return the number of rows, underlying reviews and lookup keys for each serving table."""
    return _open_warehouse(options).figures()


def _get_table_rows(options: argparse.Namespace) -> DataFrame:
    """Return all rows of a stored table, for example to publish them to a database."""
    warehouse = _open_warehouse(options)
    return (
        {**warehouse.tables, "rejected_files": warehouse.rejected_files}[options.name]
        .read()
        .drop("load_seq")
    )


def _get_product_reviews(options: argparse.Namespace) -> DataFrame:
    """Return a product's reviews, optionally filtered by star rating."""
    return _sort_result(
        serving.product_reviews(
            _open_warehouse(options), options.product_id, options.stars
        )
    )


def _get_product_stats(options: argparse.Namespace) -> DataFrame:
    """Return a product's verified review count and mean rating."""
    return serving.product_stats(_open_warehouse(options), options.product_id)


def _get_product_trend(options: argparse.Namespace) -> DataFrame:
    """Return a product's monthly trend of verified reviews."""
    return _sort_result(
        serving.product_trend(_open_warehouse(options), options.product_id)
    )


def _get_customer_reviews(options: argparse.Namespace) -> DataFrame:
    """Return a customer's reviews, newest first."""
    return _sort_result(
        serving.customer_reviews(_open_warehouse(options), options.customer_id)
    )


def _get_customer_total(options: argparse.Namespace) -> DataFrame:
    """Return a customer's verified review count."""
    return serving.customer_total(_open_warehouse(options), options.customer_id)


def _get_top_n(options: argparse.Namespace) -> DataFrame:
    """Return the top products, verified customers, low raters or high raters for a day or date range."""
    warehouse = _open_warehouse(options)
    counter = _COUNTERS[options.counter]
    if options.to is None:
        return _sort_result(
            serving.get_top_n_for_day(warehouse, counter, options.day, options.limit)
        )
    return _sort_result(
        serving.get_top_n_for_period(
            warehouse, counter, options.day, options.to, options.limit
        )
    )


def _run_query(options: argparse.Namespace) -> DataFrame:
    """Run a named query on the Parquet datasets in a data directory."""
    return discover_queries()[options.name](_get_spark_session(), options.data_dir)


def _list_queries(options: argparse.Namespace) -> None:
    """List the named queries and their descriptions."""
    print(
        "\n".join(
            f"{name:32}{query.__doc__}" for name, query in discover_queries().items()
        )
    )


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("reviewmill").getOrCreate()


def _open_warehouse(options: argparse.Namespace) -> Warehouse:
    """Open the warehouse. Exit if nothing was loaded, so a mistyped path is not treated as an empty warehouse."""
    if not Folder(_get_spark_session(), options.warehouse).names():
        raise SystemExit(
            f"reviewmill: nothing has been loaded into {options.warehouse}"
        )
    return Warehouse(_get_spark_session(), options.warehouse)


def _sort_result(df: DataFrame) -> DataFrame:
    return df.orderBy([name for name in _SORT_COLUMNS if name in df.columns])
