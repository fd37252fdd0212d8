"""Streaming parsing and routing of raw lines. Each line is written to exactly one output."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.sql import named
from tillworks.operators.unions import union_all
from tillworks.plans.routing import routing_outputs
from tillworks.sinks.outputs import Output
from tillworks.sinks.workspace import new_folder
from tillworks.sources.feeds import Feeds
from tillworks.sources.layouts import CUSTOMER, SALE
from tillworks.sources.tables import stream_table
from tillworks.streaming.job import AppendJob

_REJECT_COUNTERS = {"lines_rejected": "count(*)"}


class SalesIntake(AppendJob):
    """Appends parsed sales to ``sales`` and malformed lines, with a reason, to ``quarantine``."""

    def outputs(self, batch_df: DataFrame) -> dict[str, Output]:
        return {
            "sales": Output(
                SALE.accepted(batch_df), counters={"sales_parsed": "count(*)"}
            ),
            "quarantine": Output(SALE.rejected(batch_df), counters=_REJECT_COUNTERS),
        }

    def per_day(self) -> DataFrame:
        """Summarize accepted and quarantined sales by arrival date."""
        combined_df = union_all([self.read("sales"), self.read("quarantine")])
        return combined_df.groupBy(*named(day="date(received_at)")).agg(
            *named(
                accepted="count(quantity)",
                rejected="count(reason)",
                quantity="coalesce(sum(quantity), 0)",
                match_keys="count(DISTINCT match_key)",
            )
        )


class CustomerRouting(AppendJob):
    """Appends customer lines to their region's ``customers``, to ``skipped`` or to ``quarantine``.

    ``feeds`` supplies the country lookup and the region rules.
    """

    def __init__(self, customer_lines: DataFrame, folder: str, feeds: Feeds) -> None:
        super().__init__(customer_lines, folder)
        self.feeds = feeds

    def outputs(self, batch_df: DataFrame) -> dict[str, Output]:
        return {
            **routing_outputs(self.feeds.replacing(CUSTOMER, batch_df)),
            "quarantine": Output(
                CUSTOMER.rejected(batch_df), counters=_REJECT_COUNTERS
            ),
        }

    def per_country(self) -> DataFrame:
        """Summarize routed customers by region and country."""
        by_country = self.read("customers").groupBy(
            "region", "country_code", "country_name"
        )
        return by_country.agg(
            *named(customers="count(*)", last_received_at="max(received_at)")
        )


def stream_sales_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run sales ingestion and summarize accepted and quarantined sales by arrival date."""
    lines_df = stream_table(spark, data_dir, "sale_feed")
    return SalesIntake(lines_df, new_folder(spark, "sales-intake")).catch_up().per_day()


def stream_customer_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run customer routing and summarize the regional outputs by country."""
    lines_df = stream_table(spark, data_dir, "customer_feed")
    job = CustomerRouting(
        lines_df, new_folder(spark, "routing"), Feeds.in_folder(spark, data_dir)
    )
    return job.catch_up().per_country()
