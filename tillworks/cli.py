"""Command-line interface with one subcommand per job."""

import argparse
import json
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillworks import queries
from tillworks.operators.guards import ChecksFailed
from tillworks.operators.windows import SECOND
from tillworks.plans.ingest import (
    load_customers,
    load_lookup_lists,
    load_quarantine,
    load_sales,
)
from tillworks.plans.master_tables import CorrectedSales, CustomerMaster
from tillworks.plans.payments import load_card_payments
from tillworks.plans.refresh import StoredReport
from tillworks.plans.report import RecordTooLarge, write_report
from tillworks.plans.restatement import restate_late_sales
from tillworks.plans.routing import route_customers
from tillworks.session import build_session
from tillworks.sinks.outputs import JobResult, TargetTable
from tillworks.sinks.workspace import new_folder
from tillworks.sources.feeds import Feeds
from tillworks.sources.sequence import TickSequence
from tillworks.sources.tables import FORMATS, read_input, stream_input
from tillworks.streaming.intake import CustomerRouting, SalesIntake
from tillworks.streaming.job import StreamJob
from tillworks.streaming.late_registration import LateRegistrationMatching
from tillworks.streaming.matching import BestDiscounts, SalesMatching
from tillworks.streaming.monitoring import (
    GatewaySilences,
    RejectRateAlerts,
    TerminalTotals,
)
from tillworks.streaming.on_time import OnTimeWindowCounts, WatermarkedWindowCounts
from tillworks.streaming.windows import (
    DistinctWindowCounts,
    SequenceCounts,
    WindowCounts,
    WindowSums,
)

# Maps each feed to the CLI option that sets its path.
FEED_OPTIONS = {
    "customer": "customers",
    "country": "countries",
    "sale": "sales",
    "store": "stores",
    "discount": "discounts",
}
ALL_FEEDS = tuple(FEED_OPTIONS.values())
STREAMING_OPTIONS = ("output", "every", "files-per-batch")


def seconds(text: str) -> timedelta:
    """Parse a duration given in seconds."""
    return timedelta(seconds=float(text))


OPTIONS = {
    **{
        option: {
            "default": f"data/{option}.csv",
            "help": f"the {feed} lines (%(default)s)",
        }
        for feed, option in FEED_OPTIONS.items()
    },
    "source": {"required": True, "help": "the folder of input files"},
    "format": {
        "choices": FORMATS,
        "default": "text",
        "help": "of the input files (%(default)s)",
    },
    "output": {"required": True, "help": "the folder to write to"},
    "strict": {
        "action": "store_true",
        "help": "fail on faulty input before writing anything",
    },
    "require-sales": {
        "action": "store_true",
        "help": "leave out customers without sales",
    },
    "page-size": {
        "type": int,
        "help": "write pages of so many sales instead of whole records",
    },
    "delivery-no": {
        "type": int,
        "required": True,
        "help": "the same for a repeated delivery",
    },
    "target": {
        "required": True,
        "help": "the table to replace: a folder, or a catalog name",
    },
    "in-catalog": {
        "action": "store_true",
        "help": "the target is a name in the catalog",
    },
    "run-folder": {
        "help": "where the run keeps its checkpoint; give it again to resume"
    },
    "window": {
        "type": seconds,
        "default": SECOND,
        "help": "the window length in seconds (1)",
    },
    "allowance": {
        "type": seconds,
        "default": timedelta(),
        "help": "seconds of lateness (0)",
    },
    "every": {
        "type": seconds,
        "help": "keep running, with a batch every so many seconds",
    },
    "files-per-batch": {"type": int, "help": "the most input files in one batch"},
    "export": {
        "help": "a folder to replace by the stored table's content after the run"
    },
    "finish": {
        "action": "store_true",
        "help": "the input has ended: emit the open windows",
    },
    "name": {
        "required": True,
        "choices": queries.__all__,
        "metavar": "N",
        "help": "%(choices)s",
    },
    "data-dir": {"required": True, "help": "the folder that holds the Parquet tables"},
}


@dataclass(frozen=True)
class Run:
    """The Spark session and parsed arguments for one CLI invocation."""

    spark: SparkSession
    args: argparse.Namespace

    @property
    def feeds(self) -> Feeds:
        """The input feeds at the configured paths."""
        options = vars(self.args)
        paths = {
            feed: options[name]
            for feed, name in FEED_OPTIONS.items()
            if name in options
        }
        delivery_no = options.get("delivery_no", 0)
        return Feeds.at_paths(
            self.spark, paths, self.args.format, delivery_no=delivery_no
        )

    @property
    def target(self) -> TargetTable:
        """The target table to overwrite."""
        return TargetTable(self.args.target, self.args.in_catalog)

    def stream(self, table: str, path: str | None = None) -> DataFrame:
        """Read the source files as a stream. Commands without a format option read Parquet."""
        file_format = vars(self.args).get("format", "parquet")
        path = path or self.args.source
        return stream_input(
            self.spark, path, table, file_format, self.args.files_per_batch
        )

    def follow(self, job: StreamJob) -> None:
        """Run a streaming job on the available input, or indefinitely with a trigger interval."""
        if self.args.every is None:
            job.catch_up()
        else:
            job.follow(self.args.every)

    def export(self, read_table: Callable[[], DataFrame]) -> None:
        """Export a stored table's contents as a plain table if ``--export`` is set."""
        if export_dir := vars(self.args).get("export"):
            TargetTable(export_dir).replace(read_table())


Action = Callable[[Run], Mapping[str, int] | JobResult | StreamJob | None]

COMMANDS: dict[str, tuple[Action, Sequence[str]]] = {}


def command(*options: str) -> Callable[[Action], Action]:
    """Register a function as a subcommand named after it, accepting the given ``OPTIONS``."""

    def register(action: Action) -> Action:
        COMMANDS[action.__name__.replace("_", "-")] = action, options
        return action

    return register


@command(*ALL_FEEDS, "format", "output", "strict", "require-sales", "page-size")
def report(run: Run) -> JobResult:
    """Write the sales report and its side outputs."""
    args = run.args
    return write_report(
        run.feeds, args.output, args.strict, args.require_sales, args.page_size
    )


@command(*ALL_FEEDS, "format", "output", "delivery-no", "export")
def refresh_report(run: Run) -> dict[str, int]:
    """Merge a delivery of customers and sales into a stored report."""
    stored_report = StoredReport(run.spark, run.args.output)
    changes_df = stored_report.apply(run.feeds, run.args.delivery_no)
    run.export(stored_report.read)
    return dict(changes_df.groupBy("change").count().collect())


@command("customers", "countries", "format", "output", "strict")
def route(run: Run) -> JobResult:
    """Enrich customers with their country name and write one output per region."""
    return route_customers(run.feeds, run.args.output, run.args.strict)


@command("customers", "format", "output", "strict")
def ingest_customers(run: Run) -> JobResult:
    """Write typed customer records and quarantine malformed lines."""
    return load_customers(run.feeds, run.args.output, run.args.strict)


@command("sales", "format", "output", "strict")
def ingest_sales(run: Run) -> JobResult:
    """Write typed sales records and quarantine malformed lines."""
    return load_sales(run.feeds, run.args.output, run.args.strict)


@command("countries", "stores", "discounts", "format", "output", "strict")
def ingest_lookups(run: Run) -> JobResult:
    """Write the three typed lookup tables and quarantine malformed lines."""
    return load_lookup_lists(run.feeds, run.args.output, run.args.strict)


@command("source", "output")
def ingest_payments(run: Run) -> JobResult:
    """Write typed card payment records."""
    messages_df = read_input(run.spark, run.args.source, "pos_transactions")
    return load_card_payments(messages_df, run.args.output)


@command(*ALL_FEEDS, "format", "output")
def quarantine(run: Run) -> JobResult:
    """Write the malformed lines of all five feeds."""
    return load_quarantine(run.feeds, run.args.output)


@command("customers", "format", "output", "export")
def merge_customers(run: Run) -> None:
    """Upsert complete days of customer lines into the customer master table."""
    master = CustomerMaster(run.spark, run.args.output)
    master.merge(run.feeds.customers)
    run.export(master.read)


@command("sales", "format", "output", "export")
def merge_sales(run: Run) -> None:
    """Upsert resent and corrected sale lines into the sales table."""
    table = CorrectedSales(run.spark, run.args.output)
    table.merge(run.feeds.sales)
    run.export(table.read)


@command("source", "output")
def restate(run: Run) -> dict[str, int]:
    """Publish the daily store totals of a sale feed table, and restate days with late sales."""
    sales_df = Feeds.at_paths(run.spark, {"sale": run.args.source}, "parquet").sales
    return {"corrections": restate_late_sales(sales_df, run.args.output).count()}


@command(
    "source", "target", "in-catalog", "window", "run-folder", "every", "files-per-batch"
)
def count_windows(run: Run) -> StreamJob:
    """Count ticks per window, overwriting the target table on each run."""
    folder = run.args.run_folder or new_folder(run.spark, "window-counts")
    return WindowCounts(run.stream("ticks"), folder, run.target, run.args.window)


@command("target", "in-catalog", "window")
def count_generated(run: Run) -> None:
    """Like count-windows, but for a generated sequence of four ticks a second."""
    now = datetime.now(UTC).replace(tzinfo=None)
    SequenceCounts(
        run.spark, TickSequence(), now, run.target, run.args.window
    ).catch_up()


@command("source", "window", *STREAMING_OPTIONS, "export")
def count_distinct(run: Run) -> StreamJob:
    """Count deduplicated ticks per window."""
    return DistinctWindowCounts(run.stream("ticks"), run.args.output, run.args.window)


@command("source", "window", "finish", *STREAMING_OPTIONS, "export")
def count_on_time(run: Run) -> StreamJob:
    """Emit one count per window of the ticks that arrived before the window ended."""
    job = OnTimeWindowCounts(run.stream("ticks"), run.args.output, run.args.window)
    return job.finish() if run.args.finish else job


@command("source", "window", "allowance", "finish", *STREAMING_OPTIONS, "export")
def count_watermarked(run: Run) -> StreamJob:
    """Emit one count per window once the watermark has passed it."""
    ticks = run.stream("ticks")
    job = WatermarkedWindowCounts(
        ticks, run.args.output, run.args.allowance, run.args.window
    )
    return job.finish() if run.args.finish else job


@command("source", "format", "window", *STREAMING_OPTIONS, "export")
def sum_windows(run: Run) -> StreamJob:
    """Sum input values per window, reading one integer per line."""
    return WindowSums(run.stream("tally_feed"), run.args.output, run.args.window)


@command("source", "format", *STREAMING_OPTIONS)
def stream_sales(run: Run) -> StreamJob:
    """Append incoming sales to a typed table and quarantine malformed lines."""
    return SalesIntake(run.stream("sale_feed"), run.args.output)


@command("source", "countries", "format", *STREAMING_OPTIONS)
def stream_customers(run: Run) -> StreamJob:
    """Route incoming customer lines to their regions."""
    return CustomerRouting(run.stream("customer_feed"), run.args.output, run.feeds)


@command("source", "customers", "stores", "discounts", "format", *STREAMING_OPTIONS)
def stream_matches(run: Run) -> StreamJob:
    """Match incoming sale lines to customers."""
    return SalesMatching(run.stream("sale_feed"), run.args.output, run.feeds)


@command(
    "source", "customers", "stores", "discounts", "format", *STREAMING_OPTIONS, "export"
)
def stream_discounts(run: Run) -> StreamJob:
    """Track each customer's best regional discount as sale lines arrive."""
    return BestDiscounts(run.stream("sale_feed"), run.args.output, run.feeds)


@command("customers", "sales", *STREAMING_OPTIONS, "export")
def stream_late_registrations(run: Run) -> StreamJob:
    """Buffer incoming sales until their customer registers. Both inputs are Parquet."""
    customers_df = run.stream("customer_feed", run.args.customers)
    sales_df = run.stream("sale_feed", run.args.sales)
    return LateRegistrationMatching(customers_df, sales_df, run.args.output)


@command("source", *STREAMING_OPTIONS, "export")
def watch_rejects(run: Run) -> StreamJob:
    """Alert when a gateway sends too many malformed sale lines."""
    return RejectRateAlerts(run.stream("sale_feed"), run.args.output)


@command("source", *STREAMING_OPTIONS, "export")
def watch_silences(run: Run) -> StreamJob:
    """Detect when a gateway sends no sale lines for hours."""
    return GatewaySilences(run.stream("sale_feed"), run.args.output)


@command("source", *STREAMING_OPTIONS, "export")
def watch_terminals(run: Run) -> StreamJob:
    """Aggregate incoming card payments into hourly totals per terminal."""
    return TerminalTotals(run.stream("pos_transactions"), run.args.output)


@command("name", "data-dir", "target", "in-catalog")
def query(run: Run) -> None:
    """Run a predefined query on a data directory and write the result to the target table."""
    run.target.replace(getattr(queries, run.args.name)(run.spark, run.args.data_dir))


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all registered commands."""
    parser = argparse.ArgumentParser(
        "tillworks", description="Retail sales matching on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (action, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for option in options:
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, print its counters as JSON, and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillworks").setLevel(logging.INFO)
    run = Run(spark or build_session(f"tillworks {args.command}"), args)
    try:
        result = args.action(run)
    except (ChecksFailed, FileExistsError, RecordTooLarge) as error:
        print(error, file=sys.stderr)
        return 1
    if isinstance(result, StreamJob):
        run.follow(result)
        run.export(result.read)
    counters = result.counters if isinstance(result, StreamJob | JobResult) else result
    print(json.dumps(counters or {}, sort_keys=True))
    return 0
