"""The command line: one subcommand per job, for a scheduler or a person to call."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stallbook.days import DateRange
from stallbook.jobs import (
    anomalies,
    daily,
    ingest,
    kpis,
    loading,
    publishing,
    refresh,
    screening,
    setup,
)
from stallbook.operators.anomalies import DROP_PERCENT, LOOKBACK_DAYS
from stallbook.operators.dashboard import seller_series
from stallbook.operators.deliveries import filter_batches
from stallbook.operators.dimensions import CUSTOMER, PRICED_PRODUCT, PRODUCT, SELLER
from stallbook.operators.quality import QualityCheck, QualityError, check_from_spec
from stallbook.plans.catalog import all_plans
from stallbook.schemas import (
    ANOMALY_LOG,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_SELLER,
    FACT_ORDERS,
    ORDER_FEED,
    PRODUCT_FEED,
    SELLER_FEED,
    SELLER_KPIS,
    WAREHOUSE_TABLES,
)
from stallbook.session import build_session
from stallbook.sources.files import ConcurrentWriteError
from stallbook.sources.inputs import Inputs, MissingInputError
from stallbook.sources.lake import MissingDayError
from stallbook.sources.warehouse import Warehouse
from stallbook.streaming import figures, landing, runner
from stallbook.streaming.loading import merge_facts, register_members

log = logging.getLogger(__name__)

STREAMS = {
    "raw": (runner.feed_stream, landing.store_raw),
    "routes": (runner.feed_stream, landing.route_deliveries),
    "facts": (runner.feed_stream, merge_facts),
    "members": (runner.feed_stream, register_members),
    "kpis": (runner.feed_stream, figures.maintain_kpis),
    "alerts": (runner.feed_stream, figures.maintain_alerts),
    "kpis-and-alerts": (runner.feed_stream, figures.maintain_kpis_and_alerts),
    "categories": (runner.feed_stream, figures.maintain_category_totals),
    "health": (runner.feed_stream, figures.monitor_quality),
    "bundles": (runner.bundle_stream, landing.unpack_files),
    "files": (runner.single_file_stream, landing.unpack_files),
}
STREAM_TABLES = (
    screening.QUARANTINE,
    screening.REJECTED_FILES,
    landing.ARRIVED_FILES,
    landing.ARRIVED_ORDERS,
    *landing.ROUTE_TABLES.values(),
    figures.DELIVERY_COUNTS,
    figures.HEALTH_CHANGES,
)

OPTIONS = {
    "--warehouse": {"required": True, "help": "the warehouse's folder"},
    "--input": {
        "required": True,
        "help": "the folder of landed inputs, or a warehouse",
    },
    "--date": {
        "type": date.fromisoformat,
        "help": "a single run date; takes precedence over --from and --to",
    },
    "--from": {
        "type": date.fromisoformat,
        "dest": "first",
        "default": date.min,
        "help": "the first run date",
    },
    "--to": {
        "type": date.fromisoformat,
        "dest": "last",
        "default": date.max,
        "help": "the last run date",
    },
    "--rerun": {
        "action": "store_true",
        "help": "also run days that were finished before",
    },
    "--envelopes": {"action": "store_true", "help": "write envelope files instead"},
    "--feed-prices": {
        "action": "store_true",
        "help": "give new products their list price instead of 0",
    },
    "--in-place": {
        "action": "store_true",
        "help": "read the data where it lies instead of copying it",
    },
    "--restate": {
        "action": "store_true",
        "help": "also recompute the drop flags of later days",
    },
    "--percent": {
        "type": int,
        "default": DROP_PERCENT,
        "help": "the least drop to report",
    },
    "--all-metrics": {
        "action": "store_true",
        "help": "also find revenue spikes and drops in orders or buyers",
    },
    "table": {"help": "the path of any Parquet table"},
    "--key": {
        "nargs": "+",
        "required": True,
        "help": "the columns that must be filled and unique",
    },
    "--expect": {
        "nargs": "+",
        "default": [],
        "help": "further columns that must exist",
    },
    "--allow-nulls": {"action": "store_true", "help": "skip the check for null keys"},
    "--allow-duplicates": {
        "action": "store_true",
        "help": "skip the check for repeated keys",
    },
    "seller_id": {"help": "the seller's id, exactly as it is stored"},
    "stream": {"choices": list(STREAMS)},
    "--inbox": {"required": True, "help": "the folder in which files arrive"},
    "--every": {
        "help": "keep running and look for files at this interval, such as '5 minutes'"
    },
    "plan": {
        "choices": list(all_plans()),
        "metavar": "plan",
        "help": "one of the names below",
    },
    "--output": {
        "help": "a new folder for the result as Parquet; by default its first rows are printed"
    },
}
DATE_OPTIONS = ("--date", "--from", "--to")


@dataclass(frozen=True)
class CommandContext:
    """The Spark session and parsed options, with helpers shared by the commands."""

    spark: SparkSession
    options: argparse.Namespace

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.options.warehouse)

    @property
    def inputs(self) -> Inputs:
        return Inputs(self.spark, self.options.input)

    @property
    def period(self) -> DateRange:
        return DateRange(
            self.options.date or self.options.first,
            self.options.date or self.options.last,
        )

    @property
    def facts(self) -> DataFrame:
        """Facts for the run dates plus a one-week lookback. Other date partitions are neither listed nor read."""
        return self.warehouse.read(
            FACT_ORDERS, self.period.with_lookback(LOOKBACK_DAYS)
        )

    def deliver(self, result: DataFrame) -> None:
        """Write the result to `--output` if set; otherwise print its first rows."""
        if self.options.output:
            result.write.parquet(self.options.output)
        else:
            result.show(truncate=40)


def _create(call: CommandContext) -> None:
    """Create the declared tables without loading data."""
    setup.create_tables(call.warehouse)


def _import(call: CommandContext) -> None:
    """Create the declared tables and import an existing warehouse into them."""
    setup.run_initial_load(call.warehouse, call.inputs, call.options.in_place)


def _daily(call: CommandContext) -> None:
    """Run ingest, warehouse build, KPIs and anomalies, resuming an interrupted run first."""
    daily.run_daily_pipeline(
        call.warehouse, call.inputs.read(ORDER_FEED), call.period, call.options.rerun
    )


def _ingest(call: CommandContext) -> None:
    """Land the order feed in the lake and the raw table."""
    ingest_fn = (
        ingest.land_envelopes if call.options.envelopes else ingest.ingest_orders
    )
    ingest_fn(call.warehouse, call.inputs.read(ORDER_FEED), call.period)


def _build(call: CommandContext) -> None:
    """Load the dimension and fact tables from the lake."""
    dimensions = (
        SELLER,
        CUSTOMER,
        PRICED_PRODUCT if call.options.feed_prices else PRODUCT,
    )
    loading.build_warehouse(call.warehouse, call.period, dimensions)


def _load(call: CommandContext) -> None:
    """Load the order feed directly into the raw, dimension and fact tables."""
    daily.load_feed(
        call.warehouse, call.inputs.read(ORDER_FEED), call.period, call.options.rerun
    )


def _merge(call: CommandContext) -> None:
    """Merge feed batches into the fact table only, and record each batch's outcome in the ledger."""
    loading.commit_batches(
        call.warehouse, filter_batches(call.inputs.read(ORDER_FEED), call.period)
    )


def _kpis(call: CommandContext) -> None:
    """Overwrite the seller KPIs for the selected dates."""
    kpis.backfill_kpis(call.warehouse, call.facts, call.period, call.options.restate)


def _anomalies(call: CommandContext) -> None:
    """Overwrite the revenue drops in the anomaly table for the selected dates."""
    anomalies.detect_revenue_drops(
        call.warehouse, call.facts, call.period, call.options.percent
    )
    if call.options.all_metrics:
        anomalies.detect_additional_anomalies(call.warehouse, call.facts, call.period)


def _refresh(call: CommandContext) -> None:
    """Recompute the KPIs and revenue drops affected by late or corrected orders since the last refresh."""
    refresh.refresh_metrics(call.warehouse)


def _dimensions(call: CommandContext) -> None:
    """Upsert the seller and product feeds into their dimensions, and extend the calendar."""
    loading.upsert_listing(call.warehouse, call.inputs.read(SELLER_FEED), DIM_SELLER)
    loading.upsert_listing(call.warehouse, call.inputs.read(PRODUCT_FEED), DIM_PRODUCT)
    setup.extend_calendar(call.warehouse, call.warehouse.read(FACT_ORDERS))


def _check(call: CommandContext) -> None:
    """Validate the keys and columns of all declared tables."""
    for spec in WAREHOUSE_TABLES:
        check_from_spec(spec).enforce(call.warehouse.table(spec).read_as_found())


def _quality_gate(call: CommandContext) -> None:
    """Validate the key and expected columns of any Parquet table."""
    options = call.options
    check = QualityCheck(
        options.table,
        options.key,
        options.expect,
        check_nulls=not options.allow_nulls,
        check_duplicates=not options.allow_duplicates,
    )
    check.enforce(call.spark.read.parquet(options.table))


def _compact(call: CommandContext) -> None:
    """Compact the small files left by appends, and print unused directories."""
    for table in map(call.warehouse.table, (*WAREHOUSE_TABLES, *STREAM_TABLES)):
        table.compact()
        for folder in table.unused_folders():
            print(folder)


def _seller(call: CommandContext) -> None:
    """Show one seller's daily revenue from the KPI table."""
    call.deliver(
        seller_series(call.warehouse.read(SELLER_KPIS), call.options.seller_id).orderBy(
            "dt"
        )
    )


def _dashboard(call: CommandContext) -> None:
    """Publish the dashboard's datasets."""
    tables = map(
        call.warehouse.read, (FACT_ORDERS, DIM_PRODUCT, ANOMALY_LOG, SELLER_KPIS)
    )
    publishing.refresh_dashboard(call.warehouse, *tables)


def _sketch(call: CommandContext) -> None:
    """Rebuild the daily sketches used to estimate active customers."""
    publishing.refresh_customer_sketches(call.warehouse, call.facts, call.period)


def _export(call: CommandContext) -> None:
    """Export the wide order table and print its path."""
    tables = map(
        call.warehouse.read, (FACT_ORDERS, DIM_SELLER, DIM_CUSTOMER, DIM_PRODUCT)
    )
    print(publishing.export_orders(call.warehouse, *tables))


def _stream(call: CommandContext) -> None:
    """Process the files that have arrived in a directory since the last run."""
    source, handler = STREAMS[call.options.stream]
    stream = source(call.spark, call.options.inbox)
    runner.start(
        call.warehouse, call.options.stream, stream, handler, call.options.every
    ).awaitTermination()


def _plan(call: CommandContext) -> None:
    """Run a report or dry-run a job without modifying the inputs."""
    call.deliver(all_plans()[call.options.plan](call.spark, call.options.input))


COMMANDS: dict[str, tuple[Callable[[CommandContext], None], Sequence[str]]] = {
    "create": (_create, ["--warehouse"]),
    "import": (_import, ["--warehouse", "--input", "--in-place"]),
    "daily": (_daily, ["--warehouse", "--input", *DATE_OPTIONS, "--rerun"]),
    "ingest": (_ingest, ["--warehouse", "--input", *DATE_OPTIONS, "--envelopes"]),
    "build": (_build, ["--warehouse", *DATE_OPTIONS, "--feed-prices"]),
    "load": (_load, ["--warehouse", "--input", *DATE_OPTIONS, "--rerun"]),
    "merge": (_merge, ["--warehouse", "--input", *DATE_OPTIONS]),
    "kpis": (_kpis, ["--warehouse", *DATE_OPTIONS, "--restate"]),
    "anomalies": (
        _anomalies,
        ["--warehouse", *DATE_OPTIONS, "--percent", "--all-metrics"],
    ),
    "refresh": (_refresh, ["--warehouse"]),
    "dimensions": (_dimensions, ["--warehouse", "--input"]),
    "check": (_check, ["--warehouse"]),
    "gate": (
        _quality_gate,
        ["table", "--key", "--expect", "--allow-nulls", "--allow-duplicates"],
    ),
    "compact": (_compact, ["--warehouse"]),
    "dashboard": (_dashboard, ["--warehouse"]),
    "seller": (_seller, ["seller_id", "--warehouse", "--output"]),
    "sketch": (_sketch, ["--warehouse", *DATE_OPTIONS]),
    "export": (_export, ["--warehouse"]),
    "stream": (_stream, ["stream", "--warehouse", "--inbox", "--every"]),
    "plan": (_plan, ["plan", "--input", "--output"]),
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stallbook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, option_names) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in option_names:
            subparser.add_argument(option, **OPTIONS[option])
    subparsers.choices["plan"].epilog = "\n".join(
        f"{name}\n    {plan.__doc__}" for name, plan in all_plans().items()
    )
    subparsers.choices["plan"].formatter_class = argparse.RawDescriptionHelpFormatter
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code: 1 on a data quality, missing data or concurrent write error."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stallbook").setLevel(logging.INFO)
    try:
        options.command(CommandContext(build_session(), options))
    except (
        QualityError,
        MissingDayError,
        MissingInputError,
        ConcurrentWriteError,
    ) as error:
        log.error("%s", error)
        return 1
    return 0
