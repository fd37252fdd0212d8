"""Turnover of matched sales by vendor, region, hour and customer.

Sales are pre-aggregated by match key before the join to customers, which keeps the join small and
avoids hot keys. Amounts are never summed across currencies.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.money import line_value, sum_values, to_money
from tillworks.functions.sql import extend, named
from tillworks.operators.ranking import top_per_group
from tillworks.operators.windows import HOUR, aggregate_per_window
from tillworks.plans.lookups import STORES, discountable_sales
from tillworks.plans.matching import CUSTOMER_KEY, MATCH_KEY, match_to_customers
from tillworks.sources.feeds import Feeds

TOP_CUSTOMERS = 10

_TOTAL_AGGREGATES = {"sales": "count(*)", "value": sum_values("value")}
_AMOUNT_AGG = to_money(sum_values("value"))


def customer_vendor_totals(feeds: Feeds, listed_only: bool = False) -> DataFrame:
    """Aggregate ``sales``, ``quantity`` and exact ``value`` by customer, store name and currency."""
    sales = extend(feeds.sales, value=line_value())
    key_totals = (
        STORES.attach(sales, feeds, "inner" if listed_only else "left")
        .groupBy(*MATCH_KEY, "store_name", "currency_code")
        .agg(*named(**_TOTAL_AGGREGATES, quantity="sum(quantity)"))
    )
    return match_to_customers(key_totals, feeds.customers)


def vendor_totals(feeds: Feeds) -> DataFrame:
    """Compute totals by currency, region and store name, with region and currency subtotals."""
    group_columns = ["currency_code", "region", "store_name"]
    totals = (
        customer_vendor_totals(feeds)
        .groupingSets(
            [group_columns, group_columns[:2], group_columns[:1]], *group_columns
        )
        .agg(
            *named(
                level="decode(grouping_id(), 0, 'vendor', 1, 'region', 'currency')",
                sales="sum(sales)",
                buyers="count(DISTINCT customer_line_id)",
                quantity="sum(quantity)",
                amount=_AMOUNT_AGG,
            )
        )
    )
    return totals.select(
        "level", *group_columns, "sales", "buyers", "quantity", "amount"
    )


def top_spenders(feeds: Feeds, limit: int = TOP_CUSTOMERS) -> DataFrame:
    """Return the top customers by amount per store name and currency, ranked by ``position``."""
    totals = extend(
        customer_vendor_totals(feeds, listed_only=True), amount=to_money("value")
    )
    group_columns = ["store_name", "currency_code"]
    ranked = top_per_group(
        totals, group_columns, "amount DESC, customer_line_id", limit
    )
    return ranked.select(
        *group_columns, "position", "customer_line_id", *CUSTOMER_KEY, "sales", "amount"
    )


def discount_costs(feeds: Feeds) -> DataFrame:
    """Compute discounts ``granted`` at checkout and the ``regional_cost`` by region and currency."""
    currency_columns = ["currency_code", "percent_of_discount"]
    sales = extend(
        feeds.sales, value=line_value(), taken_off=line_value("1", "discount")
    )
    key_totals = (
        discountable_sales(sales, feeds)
        .groupBy(*MATCH_KEY, *currency_columns)
        .agg(
            *named(
                **_TOTAL_AGGREGATES,
                undiscounted="count_if(discount = 0)",
                taken_off=sum_values("taken_off")
            )
        )
    )
    totals = (
        match_to_customers(key_totals, feeds.customers)
        .groupBy("region", *currency_columns)
        .agg(
            *named(
                sales="sum(sales)",
                undiscounted="sum(undiscounted)",
                amount=_AMOUNT_AGG,
                granted=to_money(sum_values("taken_off")),
            )
        )
    )
    return extend(totals, regional_cost="double(amount) * percent_of_discount / 100")


def regional_totals_per_window(feeds: Feeds, duration: timedelta = HOUR) -> DataFrame:
    """Aggregate matched sales, buyers and amount by region, currency and ``sold_at`` window."""
    sales = extend(feeds.sales, value=line_value())
    key_totals = aggregate_per_window(
        sales,
        duration,
        [*MATCH_KEY, "currency_code"],
        time="sold_at",
        **_TOTAL_AGGREGATES
    )
    return (
        match_to_customers(key_totals, feeds.customers)
        .groupBy("window_start", "region", "currency_code")
        .agg(*named(sales="sum(sales)", buyers="count(*)", amount=_AMOUNT_AGG))
    )


def vendor_sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate matched sales by vendor and region within each currency, with subtotals."""
    return vendor_totals(Feeds.in_folder(spark, data_dir))


def top_customers_per_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's ten highest-spending customers in each currency."""
    return top_spenders(Feeds.in_folder(spark, data_dir))


def discount_cost_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the discounts granted at checkout with what the regional discount would have cost."""
    return discount_costs(Feeds.in_folder(spark, data_dir))


def regional_sales_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum matched sales by hour, region and currency."""
    return regional_totals_per_window(Feeds.in_folder(spark, data_dir))
