"""Master tables that keep the latest record per key through incremental upserts.

A delivery is all lines received on one UTC day. Each row tracks the days merged into it, so merges
are idempotent and deliveries can be ordered and batched arbitrarily.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.numbers import DECIMAL_TYPE
from tillworks.functions.sql import comma_list, named
from tillworks.functions.times import timestamp_literal
from tillworks.plans.matching import MATCH_KEY
from tillworks.sinks.keyed_table import KeyedTable, aggregate_by_key
from tillworks.sinks.workspace import new_folder
from tillworks.sources.feeds import Feeds
from tillworks.sources.layouts import CUSTOMER_FIELDS, RECEIPT_LINE_KEY

# The queries use deliveries before this date for the initial load, then upsert the rest.
BACKLOG_CUTOFF = datetime(2026, 3, 1)


class CustomerMaster:
    """Table of the latest customer record per match key, regardless of region."""

    _SCHEMA = f"""
        match_key string,
        latest struct<received_at timestamp_ntz, line_id bigint,
                      {comma_list(f"{name} string" for name in CUSTOMER_FIELDS)}>,
        first_received_at timestamp_ntz,
        lines_per_day map<date, bigint>"""

    _MOST_LINES_PER_DAY = """
        reduce(collect_list(lines_per_day), cast(map() AS map<date, bigint>),
               (seen, more) -> map_zip_with(seen, more, (day, a, b) -> greatest(a, b)))"""

    def __init__(self, spark: SparkSession, path: str) -> None:
        combine = aggregate_by_key(
            MATCH_KEY,
            latest="max(latest)",
            first_received_at="min(first_received_at)",
            lines_per_day=self._MOST_LINES_PER_DAY,
        )
        self._table = KeyedTable(spark, path, self._SCHEMA, combine)

    def merge(self, customers: DataFrame) -> None:
        """Upsert typed customers from complete deliveries, creating the table if needed."""
        per_day = customers.groupBy(*MATCH_KEY, *named(day="date(received_at)")).agg(
            *named(
                latest=_latest_record_agg(CUSTOMER_FIELDS),
                first_received_at="min(received_at)",
                lines="count(*)",
            )
        )
        per_key = per_day.groupBy(*MATCH_KEY).agg(
            *named(
                latest="max(latest)",
                first_received_at="min(first_received_at)",
                lines_per_day="map_from_entries(collect_list(struct(day, lines)))",
            )
        )
        self._table.merge(per_key)

    def read(self) -> DataFrame:
        """Return each key's latest record, total ``lines`` and first arrival time."""
        return self._table.read().selectExpr(
            *MATCH_KEY,
            *(
                f"latest.{name}"
                for name in ("line_id", "received_at", *CUSTOMER_FIELDS)
            ),
            "reduce(map_values(lines_per_day), 0L, (total, lines) -> total + lines) AS lines",
            "first_received_at",
        )


class CorrectedSales:
    """Deduplicated sales table with the most recently received version of each receipt line."""

    _FIELDS = ("sold_at", "match_key", "quantity", "price", "discount", "currency_code")

    _SCHEMA = f"""
        store_id string, tx_id string, product_code string,
        latest struct<received_at timestamp_ntz, line_id bigint, sold_at timestamp_ntz,
                      match_key string, quantity int, price {DECIMAL_TYPE}, discount {DECIMAL_TYPE},
                      currency_code string>,
        days array<date>"""

    def __init__(self, spark: SparkSession, path: str) -> None:
        combine = aggregate_by_key(
            RECEIPT_LINE_KEY,
            latest="max(latest)",
            days="array_distinct(flatten(collect_list(days)))",
        )
        self._table = KeyedTable(spark, path, self._SCHEMA, combine)

    def merge(self, sales: DataFrame) -> None:
        """Upsert typed sales from a batch of deliveries, creating the table if needed."""
        per_line = sales.groupBy(*RECEIPT_LINE_KEY).agg(
            *named(
                latest=_latest_record_agg(self._FIELDS),
                days="collect_set(date(received_at))",
            )
        )
        self._table.merge(per_line)

    def read(self) -> DataFrame:
        """Return current sales with the number of ``deliveries`` containing each receipt line."""
        return self._table.read().selectExpr(
            *RECEIPT_LINE_KEY,
            *(f"latest.{name}" for name in ("line_id", *self._FIELDS)),
            "bigint(size(days)) AS deliveries",
        )


def _latest_record_agg(fields: Sequence[str]) -> str:
    """Build a SQL aggregate for the latest record, relying on field-by-field struct ordering."""
    return f"max(struct(received_at, line_id, {comma_list(fields)}))"


def _split_backlog(feeds: Feeds) -> list[Feeds]:
    in_backlog = f"received_at < {timestamp_literal(BACKLOG_CUTOFF)}"
    return [
        feeds.arrivals(in_backlog),
        feeds.arrivals(f"NOT {in_backlog} OR received_at IS NULL"),
    ]


def customer_master_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all deliveries into the customer master and return the result."""
    master = CustomerMaster(spark, new_folder(spark, "customer-master"))
    for batch in _split_backlog(Feeds.in_folder(spark, data_dir)):
        master.merge(batch.customers)
    return master.read()


def sale_corrections_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all sales, including resends and corrections, and return the resulting table."""
    table = CorrectedSales(spark, new_folder(spark, "corrected-sales"))
    for batch in _split_backlog(Feeds.in_folder(spark, data_dir)):
        table.merge(batch.sales)
    return table.read()
