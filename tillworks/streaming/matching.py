"""Streaming jobs that join sales to static customer and lookup tables."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.sql import extend, named
from tillworks.operators.joins import join_dimension, prune_dimension
from tillworks.plans.lookups import discountable_sales, with_store_and_discount
from tillworks.plans.matching import (
    CUSTOMER_KEY,
    MATCH_KEY,
    LINE_KEY,
    matchable_customers,
)
from tillworks.sinks.keyed_table import KeyedTable, keep_latest_by_key
from tillworks.sinks.outputs import Output
from tillworks.sinks.workspace import materialize, new_folder
from tillworks.sources.feeds import Feeds
from tillworks.sources.layouts import SALE
from tillworks.sources.tables import stream_table
from tillworks.streaming.job import AppendJob, StreamJob

_SALE_COLUMNS = [
    "line_id",
    *MATCH_KEY,
    "store_id",
    "tx_id",
    "store_name",
    "percent_of_discount",
]


class SalesMatching(AppendJob):
    """Left-joins sales to customers and appends one row per match or unmatched sale.

    Matched and unmatched rows are written in a single pass, partitioned by ``outcome``.
    """

    def __init__(self, sale_lines: DataFrame, folder: str, feeds: Feeds) -> None:
        super().__init__(
            sale_lines.drop("gateway_id", "sold_at", "received_at"), folder
        )
        self.feeds = feeds
        self._customers = materialize(matchable_customers(feeds.customers))

    def outputs(self, batch_df: DataFrame) -> dict[str, Output]:
        sales = with_store_and_discount(SALE.accepted(batch_df), self.feeds).select(
            _SALE_COLUMNS
        )
        joined = join_dimension(
            sales,
            prune_dimension(self._customers, sales, MATCH_KEY),
            MATCH_KEY,
            "left",
            LINE_KEY,
        )
        labeled = extend(joined, outcome="if(region IS NULL, 'unmatched', 'matched')")
        counters = {
            "sale_matches": "count(region)",
            "sales_unmatched": "count_if(region IS NULL)",
        }
        return {"sales": Output(labeled, partition_by=["outcome"], counters=counters)}

    def matches(self) -> DataFrame:
        """Return the sale-to-customer matches written so far."""
        matched = self.read("sales").where("outcome = 'matched'")
        return matched.select(
            "line_id",
            "region",
            "customer_line_id",
            "tx_id",
            "store_name",
            "percent_of_discount",
        )

    def unmatched(self) -> DataFrame:
        """Return the sales written so far that have no matching customer."""
        return self.read("sales").where("outcome = 'unmatched'").select(_SALE_COLUMNS)


class BestDiscounts(StreamJob):
    """Maintains a table of each customer's highest regional discount and its store name.

    State is one row per match key, with a set of store names bounded by the store lookup table.
    Only the keys updated in a micro-batch are joined to customers and upserted.
    """

    output_mode = "update"

    def __init__(self, sale_lines: DataFrame, folder: str, feeds: Feeds) -> None:
        aggregated = (
            discountable_sales(SALE.accepted(sale_lines), feeds)
            .groupBy(*MATCH_KEY)
            .agg(
                *named(
                    sales="count(*)",
                    store_names="bigint(size(collect_set(store_name)))",
                    best_percent="max(percent_of_discount)",
                    best_store_name="min(struct(-percent_of_discount, store_name)).store_name",
                )
            )
        )
        super().__init__(aggregated, folder)
        self._customers = materialize(
            matchable_customers(feeds.customers).select(*CUSTOMER_KEY)
        )
        schema = aggregated.selectExpr("string(NULL) AS region", "*").schema
        self._table = KeyedTable(
            self.spark, f"{folder}/best", schema, keep_latest_by_key(CUSTOMER_KEY)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.merge(
            join_dimension(batch_df, self._customers, MATCH_KEY), batch_id
        )

    def read(self) -> DataFrame:
        """Return the current best discount for each customer."""
        return self._table.read()


def stream_sales_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matched sales enriched with their customer, store name and regional discount."""
    lines = stream_table(spark, data_dir, "sale_feed")
    job = SalesMatching(
        lines, new_folder(spark, "matching"), Feeds.in_folder(spark, data_dir)
    )
    return job.catch_up().matches()


def stream_best_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all sales and return each customer's highest regional discount and its store name."""
    lines = stream_table(spark, data_dir, "sale_feed")
    job = BestDiscounts(
        lines, new_folder(spark, "discounts"), Feeds.in_folder(spark, data_dir)
    )
    return job.catch_up().read()
