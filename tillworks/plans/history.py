"""Customer history: SCD Type 2 versions per match key and point-in-time joins to sales."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.sql import comma_list
from tillworks.functions.times import epoch_micros
from tillworks.operators.as_of import join_as_of
from tillworks.operators.ordered import (
    KeyOrder,
    next_non_null,
    previous_non_null,
    row_number,
)
from tillworks.plans.matching import MATCH_KEY, LINE_KEY
from tillworks.sources.feeds import Feeds

# A change in any of these starts a new version. The other two fields make up the match key.
TRACKED_FIELDS = ("first_name", "country_code", "city", "line_address")

_MIN_TIMESTAMP = f"{-(2**63)}L"


def customer_versions(customers: DataFrame) -> DataFrame:
    """Return records that differ from the previous one for their key, with validity periods."""
    records = customers.selectExpr(
        *MATCH_KEY,
        "line_id",
        *TRACKED_FIELDS,
        "received_at",
        f"{epoch_micros('received_at')} AS at",
    )
    order = KeyOrder.of(records, MATCH_KEY, ["at", *LINE_KEY], row_id=LINE_KEY)
    tracked = f"struct({comma_list(TRACKED_FIELDS)})"
    changes = order.scan(records, earlier=previous_non_null(tracked)).where(
        f"NOT earlier <=> {tracked}"
    )
    versions = order.scan(
        changes, version_no=row_number(), valid_to=next_non_null("received_at")
    )
    return versions.selectExpr(
        *MATCH_KEY,
        "version_no",
        "line_id",
        *TRACKED_FIELDS,
        "received_at AS valid_from",
        "valid_to",
    )


def join_customer_at_sale_time(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Join each sale to its key's latest customer record with a region, as of the sale time."""
    sale_events = sales.selectExpr(
        *MATCH_KEY,
        f"coalesce({epoch_micros('sold_at')}, {_MIN_TIMESTAMP}) AS at",
        "line_id AS id",
        "sold_at",
    )
    customer_records = customers.where("region IS NOT NULL").selectExpr(
        *MATCH_KEY,
        f"{epoch_micros('received_at')} AS at",
        "line_id AS id",
        "struct(line_id AS customer_line_id, region) AS version",
    )
    joined = join_as_of(sale_events, customer_records, MATCH_KEY)
    return joined.selectExpr("id AS line_id", *MATCH_KEY, "sold_at", "version.*")


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match key's registrations as numbered versions with validity periods."""
    return customer_versions(Feeds.in_folder(spark, data_dir).customers)


def sales_region_at_sale_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each sale to the single customer record and region current at the time of sale."""
    feeds = Feeds.in_folder(spark, data_dir)
    return join_customer_at_sale_time(feeds.sales, feeds.customers)
