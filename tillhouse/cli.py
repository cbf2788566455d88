"""Run warehouse jobs from a shell or a scheduler.

A SOURCE is a folder of extracts, a target populated by refresh-source, or a .json file with
database settings. The exit status is 1 if a job rejects its input.
"""

import json
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillhouse.catalog import QUERIES
from tillhouse.functions.dates import Calendar
from tillhouse.model.operational import OPERATIONAL_TABLES
from tillhouse.operators.merge import current_tables
from tillhouse.plans import (
    history,
    incremental,
    reports,
    role_history,
    sales_feed,
    warehouse_load,
)
from tillhouse.plans.changes import publish_fact_changes
from tillhouse.plans.export import (
    RefusedExport,
    StoredAs,
    database_layout,
    export_warehouse,
    exported_totals,
)
from tillhouse.plans.load_totals import summarize_load
from tillhouse.plans.purchasing import load_purchasing_mart
from tillhouse.plans.source_refresh import (
    InvalidExtractsError,
    refresh_source,
    profile_tables,
)
from tillhouse.session import build_session
from tillhouse.sources.database import Database
from tillhouse.sources.extracts import Extracts
from tillhouse.sources.target import Target
from tillhouse.streaming import views
from tillhouse.streaming.feed import ingest_feed

_FEED_PARENTS = ("customers", "products", "employees")
_VIEW_FACTORIES: dict[str, Callable[[Extracts], views.LiveView]] = {
    "store-day-visits": lambda tables: views.store_day_visits(tables["employees"]),
    "product-totals": lambda tables: views.product_totals(tables["products"]),
    "last-purchases": lambda tables: views.last_purchases(),
    "customer-spells": lambda tables: views.customer_spells(),
}


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.job is None:
        for name, query in QUERIES.items():
            print(f"{name:34}{query.__doc__}")
        return 0
    try:
        return args.job(SparkSession.getActiveSession() or build_session(), args) or 0
    except (InvalidExtractsError, RefusedExport) as error:
        print(f"refused: {error}", file=sys.stderr)
        return 1


def open_source(spark: SparkSession, path: str) -> Mapping[str, DataFrame]:
    """Return the operational tables at `path`, which can be any supported SOURCE.

    A settings file contains the `Database` arguments and a `tables` mapping from each table name
    to its `Database.read_table` arguments.
    """
    if path.endswith(".json"):
        settings = json.loads(Path(path).read_text())
        read_table = _create_database(spark, settings).read_table
        tables = settings["tables"]
        return {
            name: read_table(OPERATIONAL_TABLES[name], **tables[name])
            for name in tables
        }
    return Target(spark, path).published() or Extracts(spark, path)


def _run(spark: SparkSession, args: Namespace) -> None:
    """Run one query on a folder of extracts."""
    _write_or_show(QUERIES[args.query](spark, args.extracts), args.output)


def _run_sql(spark: SparkSession, args: Namespace) -> None:
    """Run an ad hoc SQL statement against a target's published tables."""
    for name, df in current_tables(Target(spark, args.target).published()).items():
        df.createOrReplaceTempView(name)
    _write_or_show(spark.sql(args.statement), args.output)


def _refresh_source(spark: SparkSession, args: Namespace) -> None:
    """Run a full refresh of the stored operational tables."""
    source = open_source(spark, args.source)
    target = Target(spark, args.target)
    stored_tables = refresh_source(source, target, args.empty_absent)
    profile_tables(stored_tables).show(len(stored_tables), truncate=False)


def _load_feed(spark: SparkSession, args: Namespace) -> None:
    """Parse the raw sales feed, assign IDs and quarantine invalid rows."""
    tables = Extracts(spark, args.extracts)
    parent_tables = [tables[name] for name in _FEED_PARENTS]
    target = Target(spark, args.target)
    profile_tables(
        sales_feed.load_sales_feed(tables["sale_feed"], *parent_tables, target)
    ).show()


def _load_warehouse(spark: SparkSession, args: Namespace) -> int:
    """Build the warehouse and publish all its tables atomically."""
    source = open_source(spark, args.source)
    target = Target(spark, args.target)
    calendar = _get_calendar(args)
    if args.rules == "strict":
        result = warehouse_load.load_warehouse_strictly(source, target, calendar)
        if not result.published:
            failed_rules = [
                f"{rule} ({count})"
                for rule, count in result.violations.items()
                if count
            ]
            print(f"refused: {'; '.join(failed_rules)}", file=sys.stderr)
            return 1
    else:
        apply_rules = args.rules == "quarantine"
        warehouse_load.load_warehouse(
            source, target, calendar, apply_rules, args.load_id
        )
    summarize_load(target.published()).orderBy("section").show(truncate=False)
    return 0


def _write_reports(spark: SparkSession, args: Namespace) -> None:
    """Write the five management reports for a published warehouse."""
    warehouse = Target(spark, args.warehouse)
    output = Target(spark, args.output)
    stored_reports = reports.publish_reports(warehouse, output, args.as_of)
    reports.control_totals(stored_reports).show(truncate=False)


def _export_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Replace a database's warehouse tables with a published load in a single transaction."""
    settings = json.loads(Path(args.settings).read_text())
    table_mappings = {
        name: StoredAs(**config) for name, config in settings.get("tables", {}).items()
    }
    database = _create_database(spark, settings)
    if args.create_tables:
        database.create_tables(database_layout(table_mappings).values())
    export_warehouse(
        Target(spark, args.warehouse).published(), database, table_mappings
    )
    exported_totals(database, table_mappings).show()


def _write_fact_changes(spark: SparkSession, args: Namespace) -> None:
    """Write the inserts, updates and deletes between two versions of the fact table."""
    snapshots = map(Target(spark, args.warehouse).published, (args.old, args.new))
    publish_fact_changes(*snapshots, Target(spark, args.output)).groupBy(
        "change"
    ).count().show()


def _load_purchases(spark: SparkSession, args: Namespace) -> None:
    """Build and publish the star schema of suppliers, products, dates and purchases."""
    mart = load_purchasing_mart(
        open_source(spark, args.source), Target(spark, args.target)
    )
    profile_tables(mart).show(truncate=False)


def _merge_roles(spark: SparkSession, args: Namespace) -> None:
    """Idempotently merge a Parquet batch of promotions into the stored role history."""
    batch = spark.read.schema(OPERATIONAL_TABLES["employee_roles"].schema).parquet(
        args.batch
    )
    roles = open_source(spark, args.source)["roles"]
    target = Target(spark, args.target)
    role_history.merge_promotions(batch, args.batch_id, roles, target)


def _init_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Initialize a full warehouse for incremental sales loads, without data quality checks."""
    source = open_source(spark, args.source)
    target = Target(spark, args.target)
    incremental.initialize_warehouse(source, target, _get_calendar(args))


def _init_fact(spark: SparkSession, args: Namespace) -> None:
    """Rebuild a target's fact table and calendar for incremental loads, keeping other tables."""
    source = open_source(spark, args.source)
    tables = [source[name] for name in ("retail_sales", "products", "employees")]
    incremental.start_fact(*tables, Target(spark, args.target), _get_calendar(args))


def _merge_sales(spark: SparkSession, args: Namespace) -> None:
    """Idempotently merge a Parquet batch of new and late-arriving sales into the fact table."""
    source = open_source(spark, args.source)
    target = Target(spark, args.target)
    batch = _read_sale_lines(spark, args.batch)
    batch_id = args.batch_id
    incremental.merge_sales(
        batch, batch_id, source["products"], source["employees"], target
    )


def _upsert_customers(spark: SparkSession, args: Namespace) -> None:
    """Upsert the current customers into a stored customer table."""
    customers = open_source(spark, args.source)["customers"]
    stored_tables = incremental.upsert_customers(customers, Target(spark, args.target))
    stored_tables[incremental.CUSTOMERS].groupBy("outcome").count().show()


def _write_sales_history(spark: SparkSession, args: Namespace) -> None:
    """Write all sale lines, partitioned by month."""
    sales = open_source(spark, args.source)["retail_sales"]
    history.store_history(sales, Target(spark, args.target))


def _reload_month(spark: SparkSession, args: Namespace) -> None:
    """Overwrite one month of the sales history with a corrected Parquet extract."""
    extract = _read_sale_lines(spark, args.extract)
    history.reload_month(extract, args.month, Target(spark, args.target))


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming query that updates a table as files arrive in a folder of extracts."""
    tables = Extracts(spark, args.extracts)
    target = Target(spark, args.target)
    if args.table == "feed":
        stream_df = tables.stream("sale_feed", args.files_per_batch)
        parent_tables = [tables[name] for name in _FEED_PARENTS]
        query = ingest_feed(stream_df, *parent_tables, target, args.every)
    else:
        stream_df = tables.stream("retail_sales", args.files_per_batch)
        query = _VIEW_FACTORIES[args.table](tables).start(stream_df, target, args.every)
    query.awaitTermination()


def _list_unused_folders(spark: SparkSession, args: Namespace) -> None:
    """List the folders in a target that are not referenced by its latest versions."""
    for folder in Target(spark, args.target).unused_folders(args.versions_kept):
        print(folder)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the queries.").set_defaults(job=None)

    def add_command(name: str, job: Callable, *positional_args: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for arg_name in positional_args:
            subparser.add_argument(arg_name, metavar=arg_name.upper())
        return subparser

    run_parser = add_command("run", _run)
    run_parser.add_argument("query", choices=QUERIES, metavar="QUERY")
    run_parser.add_argument("extracts", metavar="EXTRACTS")
    for query_parser in (
        run_parser,
        add_command("sql", _run_sql, "target", "statement"),
    ):
        query_parser.add_argument(
            "--output", help="a new folder for all rows; default: show the first"
        )

    add_command("refresh-source", _refresh_source, "source", "target").add_argument(
        "--empty-absent",
        action="store_true",
        help="empty the tables that have no extract",
    )
    add_command("load-feed", _load_feed, "extracts", "target")

    load_parser = add_command("load", _load_warehouse, "source", "target")
    load_parser.add_argument(
        "--rules", choices=["quarantine", "strict", "off"], default="quarantine"
    )
    load_parser.add_argument(
        "--load-id", help="repeat it to keep the tables that a stopped load finished"
    )
    init_parser = add_command("start-warehouse", _init_warehouse, "source", "target")
    for calendar_parser in (
        load_parser,
        init_parser,
        add_command("start-fact", _init_fact, "source", "target"),
    ):
        calendar_parser.add_argument(
            "--calendar",
            nargs=2,
            type=date.fromisoformat,
            metavar=("FIRST_DAY", "LAST_DAY"),
            help="default: the whole years that the sales span",
        )
    for name, job in {"merge-sales": _merge_sales, "merge-roles": _merge_roles}.items():
        add_command(name, job, "batch", "source", "target").add_argument(
            "--batch-id", required=True
        )
    add_command("load-purchases", _load_purchases, "source", "target")

    report_parser = add_command("report", _write_reports, "warehouse", "output")
    report_parser.add_argument(
        "--as-of", type=date.fromisoformat, help="default: today"
    )
    export_parser = add_command("export", _export_warehouse, "warehouse", "settings")
    export_parser.add_argument("--create-tables", action="store_true")
    changes_parser = add_command("changes", _write_fact_changes, "warehouse", "output")
    changes_parser.add_argument("--old", type=int, required=True, metavar="VERSION")
    changes_parser.add_argument(
        "--new", type=int, metavar="VERSION", help="default: the newest"
    )

    add_command("upsert-customers", _upsert_customers, "source", "target")
    add_command("store-history", _write_sales_history, "source", "target")
    reload_parser = add_command("reload-month", _reload_month, "extract", "target")
    reload_parser.add_argument(
        "--month", type=date.fromisoformat, required=True, help="any day of it"
    )

    stream_parser = add_command("stream", _stream, "extracts", "target")
    stream_parser.add_argument(
        "--table", choices=["feed", *_VIEW_FACTORIES], required=True
    )
    stream_parser.add_argument(
        "--every", help='such as "5 minutes"; default: catch up and stop'
    )
    stream_parser.add_argument("--files-per-batch", type=int)

    add_command("unused", _list_unused_folders, "target").add_argument(
        "--versions-kept", type=int, default=2
    )
    return parser


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)


def _get_calendar(args: Namespace) -> Calendar | None:
    return args.calendar and Calendar(*args.calendar)


def _create_database(spark: SparkSession, settings: Mapping) -> Database:
    return Database(
        spark, **{name: settings[name] for name in settings if name != "tables"}
    )


def _read_sale_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(OPERATIONAL_TABLES["retail_sales"].schema).parquet(path)
