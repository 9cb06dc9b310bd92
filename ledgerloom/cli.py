"""Command-line interface with one subcommand per job. Progress is logged; results go to stdout."""

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from ledgerloom import strict
from ledgerloom.entities import ACCOUNTS, CUSTOMERS, ENTITIES, TRANSACTIONS
from ledgerloom.errors import LakeError
from ledgerloom.jobs import (
    bronze,
    exports,
    feeds,
    gold,
    quality,
    recovery,
    silver,
    star,
)
from ledgerloom.jobs.load import LAYERS, run_load
from ledgerloom.jobs.orphans import enforce_integrity
from ledgerloom.jobs.reports import GOLD_TABLES
from ledgerloom.jobs.scoring import score_fraud, score_risk
from ledgerloom.jobs.storage_check import check_storage
from ledgerloom.operators.frames import create_local_dataframe
from ledgerloom.operators.profile import profile_columns
from ledgerloom.plans import deliveries
from ledgerloom.plans.ledger import to_postings
from ledgerloom.queries.catalog import discover_queries
from ledgerloom.session import build_session
from ledgerloom.sources.extracts import (
    ACCOUNT_FEED_SCHEMA,
    CUSTOMER_FEED_SCHEMA,
    FRAUD_LABELS_SCHEMA,
    RISK_LABELS_SCHEMA,
)
from ledgerloom.sources.lake import Lake
from ledgerloom.sources.landing import Deliveries
from ledgerloom.sources.tables import VersionedTable
from ledgerloom.streaming.arrivals import stream_arrival_join
from ledgerloom.streaming.feeds import stream_account_feed, stream_customer_feed
from ledgerloom.streaming.inbox import read_inbox
from ledgerloom.streaming.ingest import stream_bronze
from ledgerloom.streaming.ledger import stream_debit_alerts, stream_transactions

log = logging.getLogger(__name__)

Handler = Callable[[SparkSession, Namespace], None]
Argument = tuple[str, dict]

_COMMANDS: dict[str, tuple[Handler, Sequence[Argument]]] = {}
_ENTITIES = {entity.name: entity for entity in ENTITIES}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on a ``LakeError``."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ledgerloom").setLevel(logging.INFO)
    try:
        args.handler(build_session(), args)
    except LakeError as error:
        log.error("%s", error)
        return 1
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "ledgerloom", description="Load, clean and report on a bank's ledger."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for flag, options in arguments:
            subparser.add_argument(flag, **options)
    return parser


def _command(name: str, *arguments: Argument) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = (handler, arguments)
        return handler

    return register


def _arg(flag: str, help_text: str, **options) -> Argument:
    return flag, {"help": help_text, **options}


def _flag(flag: str, help_text: str) -> Argument:
    return _arg(flag, help_text, action="store_true")


def _parse_assignment(text: str) -> tuple[str, str]:
    column, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected COLUMN=SQL, got {text!r}")
    return column.strip(), value


def _print_reports(reports: Iterable[object]) -> None:
    for report in reports:
        print(report)


def _show(df: DataFrame, args: Namespace) -> None:
    df.show(args.rows, truncate=False)


LAKE = _arg("lake", "root folder of the tables")
LANDING = _arg("landing", "folder with a subfolder or a CSV file per source")
TABLE = _arg("table", "folder of one table, such as LAKE/silver/customers")
ENTITY = _arg("entity", "which source", choices=_ENTITIES)
FEED = _arg("feed", "Parquet file or folder of changes")
INBOX = _arg("inbox", "folder in which Parquet files arrive")
TRIGGER_INTERVAL = _arg(
    "--every", "keep running at this interval, such as '1 minute', instead of stopping"
)
BATCH_BYTES = _arg("--batch-bytes", "the most input for one micro-batch", type=int)
ROWS = _arg("--rows", "how many rows to print", type=int, default=20)
KEY = _arg("--key", "the column that identifies a row", required=True)


@_command("check", LAKE)
def _check(spark: SparkSession, args: Namespace) -> None:
    """Smoke-test the setup by writing a small table and reading it back."""
    print(check_storage(Lake(spark, args.lake)))


@_command("inspect", LANDING, ROWS)
def _inspect(spark: SparkSession, args: Namespace) -> None:
    """Show header drift and the inferred schema of each file before loading."""
    pending_files = Deliveries.from_files(spark, args.landing, list(_ENTITIES))
    for report_df in (
        deliveries.detect_header_drift(pending_files),
        deliveries.infer_schemas(pending_files),
    ):
        _show(report_df.orderBy("folder", "file_name", "position"), args)


@_command(
    "load",
    LAKE,
    LANDING,
    _arg("number", "rises from load to load; give it again to resume", type=int),
    _arg("--through", "the last layer to run", choices=LAYERS, default="gold"),
)
def _load(spark: SparkSession, args: Namespace) -> None:
    """Run bronze, silver and gold as one resumable load."""
    row_counts = run_load(
        Lake(spark, args.lake), args.landing, args.number, args.through
    )
    _print_reports(f"{table}: {count} rows" for table, count in row_counts.items())


@_command(
    "bronze",
    LAKE,
    LANDING,
    _arg("--sources", "which sources to load", nargs="+", default=list(_ENTITIES)),
    _flag("--append", "add the files that are new instead of replacing the tables"),
    _flag(
        "--infer", "take names and types from the files even where a schema is declared"
    ),
    _flag(
        "--full-paths",
        "store each file's whole path instead of the part below its folder",
    ),
)
def _bronze(spark: SparkSession, args: Namespace) -> None:
    """Load CSV files into bronze with lineage columns."""
    lake = Lake(spark, args.lake)
    schemas = (
        {} if args.infer else {source.name: source.schema for source in bronze.SOURCES}
    )
    sources = [
        bronze.Source(name, schemas.get(name), args.full_paths) for name in args.sources
    ]
    if not args.append:
        _print_reports(bronze.run_bronze(lake, args.landing, sources))
        return
    for source in sources:
        commit = bronze.append_new_files(lake, args.landing, source)
        print(f"{source.name}: {commit or 'nothing new'}")


@_command("validate", LAKE, LANDING)
def _validate(spark: SparkSession, args: Namespace) -> None:
    """Load valid CSV records into typed tables and quarantine malformed ones."""
    pending_files = Deliveries.from_files(spark, args.landing, list(_ENTITIES))
    _print_reports(bronze.load_with_validation(Lake(spark, args.lake), pending_files))


@_command(
    "silver",
    LAKE,
    _flag("--refresh", "merge only what was appended to bronze since the last run"),
    _flag(
        "--strict",
        "also ask for keys, known types and dates; a rebuild keeps what fails",
    ),
    _flag("--rejections", "also quarantine every discarded row with its reason"),
    _flag(
        "--integrity",
        "also hold rows without a parent, and readmit those that have one now",
    ),
)
def _silver(spark: SparkSession, args: Namespace) -> None:
    """Clean the bronze tables into silver."""
    lake = Lake(spark, args.lake)
    entities = strict.ENTITIES if args.strict else ENTITIES
    loaded_entities = [
        entity for entity in entities if lake.bronze(entity.name).exists()
    ]
    if args.refresh:
        for entity in entities:
            noop_status = "up to date" if entity in loaded_entities else "skipped"
            print(
                f"{entity.name}: {silver.refresh_silver(lake, entity) or noop_status}"
            )
    else:
        _print_reports(silver.run_silver(lake, entities, keep_failed=args.strict))
    if args.rejections and loaded_entities:
        _print_reports(quality.quarantine_rejections(lake, loaded_entities).items())
    if args.integrity:
        _print_reports(enforce_integrity(lake))


@_command(
    "gold",
    LAKE,
    _arg("--tables", "by default the two marts", nargs="+", choices=GOLD_TABLES),
    _flag("--refresh", "do only the work that changes in silver call for"),
)
def _gold(spark: SparkSession, args: Namespace) -> None:
    """Build marts and reports from silver."""
    lake = Lake(spark, args.lake)
    marts = [GOLD_TABLES[name] for name in args.tables] if args.tables else gold.MARTS
    if args.refresh:
        commits = {mart.name: gold.refresh(lake, mart) for mart in marts}
    else:
        commits = gold.run_gold(lake, marts)
    _print_reports(
        f"{name}: {commit or 'up to date'}" for name, commit in commits.items()
    )


@_command("star", LAKE)
def _star(spark: SparkSession, args: Namespace) -> None:
    """Update the star schema's dimension tables and postings fact table."""
    lake = Lake(spark, args.lake)
    customers, accounts, transactions = (lake.silver(name).read() for name in _ENTITIES)
    print(star.run_star(lake, customers, accounts, to_postings(transactions)))


@_command(
    "score",
    LAKE,
    _arg(
        "what", "the risk of customers, or fraud in postings", choices=("risk", "fraud")
    ),
    _arg("labels", "Parquet file or folder of verdicts"),
    _arg("model", "new folder for the trained model"),
    _arg(
        "--test-from",
        "hold out verdicts from this day",
        type=date.fromisoformat,
        required=True,
    ),
)
def _score(spark: SparkSession, args: Namespace) -> None:
    """Train a model on analyst labels and write its scores to gold."""
    jobs = {
        "risk": (score_risk, RISK_LABELS_SCHEMA),
        "fraud": (score_fraud, FRAUD_LABELS_SCHEMA),
    }
    job, schema = jobs[args.what]
    labels = spark.read.schema(schema).parquet(args.labels)
    auc = job(Lake(spark, args.lake), labels, args.test_from, args.model)
    print(f"area under the ROC curve on held-out verdicts: {auc}")


@_command("audit", LAKE)
def _audit(spark: SparkSession, args: Namespace) -> None:
    """Show the top customers by balance and the first daily movements."""
    for name, df in gold.build_audit_report(Lake(spark, args.lake)).items():
        print(name)
        df.show(truncate=False)


@_command(
    "export",
    LAKE,
    _arg("what", "what to export", choices=("customers", "postings")),
    _arg("folder", "root of the numbered exports"),
    ROWS,
)
def _export(spark: SparkSession, args: Namespace) -> None:
    """Export to CSV and show the result read back from the files."""
    lake = Lake(spark, args.lake)
    if args.what == "customers":
        _show(
            exports.export_customers(lake.silver(CUSTOMERS.name).read(), args.folder),
            args,
        )
    else:
        postings = to_postings(lake.silver(TRANSACTIONS.name).read())
        _show(exports.export_postings(postings, args.folder), args)


@_command(
    "merge-customers",
    LAKE,
    FEED,
    _arg(
        "--mode",
        "how to merge",
        choices=("as-sent", "validated", "batches"),
        default="as-sent",
    ),
)
def _merge_customers(spark: SparkSession, args: Namespace) -> None:
    """Upsert the customer feed into silver."""
    lake = Lake(spark, args.lake)
    feed = spark.read.schema(CUSTOMER_FEED_SCHEMA).parquet(args.feed)
    match args.mode:
        case "as-sent":
            print(feeds.load_customer_feed(lake.silver(CUSTOMERS.name), feed))
        case "validated":
            print(feeds.load_validated_customer_feed(lake, feed))
        case "batches":
            _print_reports(
                feeds.load_customer_batches(lake.silver(CUSTOMERS.name), feed)
            )


@_command("merge-accounts", LAKE, FEED)
def _merge_accounts(spark: SparkSession, args: Namespace) -> None:
    """Apply the account feed's inserts, updates and deletes to silver."""
    feed = spark.read.schema(ACCOUNT_FEED_SCHEMA).parquet(args.feed)
    print(feeds.apply_account_changes(Lake(spark, args.lake), feed))


@_command("merge-files", LAKE, LANDING, ENTITY)
def _merge_files(spark: SparkSession, args: Namespace) -> None:
    """Merge CSV files from the landing zone directly into silver."""
    commit = silver.merge_landed_files(
        Lake(spark, args.lake), args.landing, _ENTITIES[args.entity]
    )
    print(commit or "nothing has arrived")


@_command("sync", LAKE, LANDING, ENTITY)
def _sync(spark: SparkSession, args: Namespace) -> None:
    """Sync a silver table with a full extract, merging only the differences."""
    commit = silver.sync_with_extract(
        Lake(spark, args.lake), args.landing, _ENTITIES[args.entity]
    )
    print(commit or "the extract is missing or empty; skipped")


@_command(
    "recall", LAKE, ENTITY, _arg("files", "the source_file of each delivery", nargs="+")
)
def _recall(spark: SparkSession, args: Namespace) -> None:
    """Remove the records of bad source files from silver and gold. Bronze retains them."""
    lake = Lake(spark, args.lake)
    files_df = create_local_dataframe(spark, zip(args.files), "source_file string")
    entity = _ENTITIES[args.entity]
    marts = list(GOLD_TABLES.values())
    print(
        recovery.recall_source_files(lake, entity, files_df, marts)
        or "already recalled"
    )


@_command(
    "update",
    TABLE,
    _arg("--where", "SQL condition", required=True),
    _arg("--set", "COLUMN=SQL", type=_parse_assignment, nargs="+", required=True),
)
def _update(spark: SparkSession, args: Namespace) -> None:
    """Update columns in rows that match a condition."""
    assignments = {column: expr(value) for column, value in args.set}
    print(VersionedTable(spark, args.table).update(expr(args.where), assignments))


@_command(
    "show",
    TABLE,
    _arg("--version", "read this version", type=int),
    _arg(
        "--as-of",
        "read the table as it was at this UTC time",
        type=datetime.fromisoformat,
    ),
    _arg("--where", "SQL condition", default="true"),
    _flag("--profile", "show each column's nulls and range instead of the rows"),
    ROWS,
)
def _show_table(spark: SparkSession, args: Namespace) -> None:
    """Show a table, optionally as of an earlier version or timestamp."""
    table = VersionedTable(spark, args.table)
    df = table.read_as_of(args.as_of) if args.as_of else table.read(args.version)
    df = df.filter(args.where)
    _show(profile_columns(df) if args.profile else df, args)


@_command("history", TABLE, ROWS)
def _history(spark: SparkSession, args: Namespace) -> None:
    """List a table's versions, newest first."""
    _show(
        VersionedTable(spark, args.table).history.read().orderBy(desc("version")), args
    )


@_command(
    "diff",
    TABLE,
    _arg("old", "a version", type=int),
    _arg("new", "another", type=int),
    KEY,
    ROWS,
)
def _diff(spark: SparkSession, args: Namespace) -> None:
    """Show every value that differs between two versions."""
    table = VersionedTable(spark, args.table)
    columns = set(table.read(args.old).columns) & set(table.read(args.new).columns) - {
        args.key
    }
    _show(
        recovery.diff_versions(table, args.old, args.new, args.key, sorted(columns)),
        args,
    )


@_command("restore", TABLE, _arg("version", "the version to return to", type=int))
def _restore(spark: SparkSession, args: Namespace) -> None:
    """Restore a table to an earlier version, preserving its history."""
    print(VersionedTable(spark, args.table).restore(args.version))


@_command(
    "repair",
    TABLE,
    _arg("version", "a version from before the damage", type=int),
    _arg("column", "the damaged column"),
    _arg("value", "the damaged value"),
    KEY,
)
def _repair(spark: SparkSession, args: Namespace) -> None:
    """Revert a bad update while preserving later changes."""
    table = VersionedTable(spark, args.table)
    print(
        recovery.repair_column(table, args.version, args.key, args.column, args.value)
    )


@_command("stream-bronze", LAKE, LANDING, ENTITY, TRIGGER_INTERVAL)
def _stream_bronze(spark: SparkSession, args: Namespace) -> None:
    """Append incoming CSV files to bronze."""
    lake = Lake(spark, args.lake)
    entity = _ENTITIES[args.entity]
    stream_bronze(lake, args.landing, entity, args.every).awaitTermination()


@_command("stream-ledger", LAKE, INBOX, TRIGGER_INTERVAL, BATCH_BYTES)
def _stream_ledger(spark: SparkSession, args: Namespace) -> None:
    """Stream incoming bronze rows into silver transactions and the daily mart."""
    lake = Lake(spark, args.lake)
    transactions = read_inbox(
        spark, args.inbox, TRANSACTIONS.bronze_schema, args.batch_bytes
    )
    stream_transactions(
        lake, transactions, [gold.DAILY_MOVEMENTS], args.every
    ).awaitTermination()


@_command("stream-alerts", LAKE, INBOX, TRIGGER_INTERVAL, BATCH_BYTES)
def _stream_alerts(spark: SparkSession, args: Namespace) -> None:
    """Alert on accounts with many debits in a one-hour tumbling window."""
    transactions = read_inbox(
        spark, args.inbox, TRANSACTIONS.bronze_schema, args.batch_bytes
    )
    stream_debit_alerts(
        Lake(spark, args.lake), transactions, args.every
    ).awaitTermination()


@_command(
    "stream-arrivals",
    LAKE,
    INBOX,
    _arg("accounts", "the same for accounts"),
    TRIGGER_INTERVAL,
    BATCH_BYTES,
)
def _stream_arrivals(spark: SparkSession, args: Namespace) -> None:
    """Join incoming transactions to their accounts, waiting up to a week for a match."""
    accounts = read_inbox(
        spark, args.accounts, ACCOUNTS.bronze_schema, args.batch_bytes
    )
    transactions = read_inbox(
        spark, args.inbox, TRANSACTIONS.bronze_schema, args.batch_bytes
    )
    stream_arrival_join(
        Lake(spark, args.lake), accounts, transactions, args.every
    ).awaitTermination()


@_command("stream-customers", LAKE, INBOX, TRIGGER_INTERVAL, BATCH_BYTES)
def _stream_customers(spark: SparkSession, args: Namespace) -> None:
    """Stream the customer feed into silver customers."""
    feed = read_inbox(spark, args.inbox, CUSTOMER_FEED_SCHEMA, args.batch_bytes)
    stream_customer_feed(Lake(spark, args.lake), feed, args.every).awaitTermination()


@_command("stream-accounts", LAKE, INBOX, TRIGGER_INTERVAL, BATCH_BYTES)
def _stream_accounts(spark: SparkSession, args: Namespace) -> None:
    """Stream the account feed into silver accounts and the customer mart."""
    feed = read_inbox(spark, args.inbox, ACCOUNT_FEED_SCHEMA, args.batch_bytes)
    stream_account_feed(Lake(spark, args.lake), feed, args.every).awaitTermination()


@_command(
    "query",
    _arg("name", "one of: %(choices)s", choices=discover_queries(), metavar="name"),
    _arg("folder", "a lake, or a folder of Parquet extracts; it is only read"),
    _arg(
        "--output", "write all rows to this new Parquet folder instead of printing some"
    ),
    ROWS,
)
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on the bronze tables of a lake, or on extracts."""
    result_df = discover_queries()[args.name](spark, args.folder)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        _show(result_df, args)
