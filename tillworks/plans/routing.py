"""Enrich customers with country names and route them by region."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.keys import REGIONS
from tillworks.operators.guards import require_no_violations
from tillworks.operators.unions import union_all
from tillworks.plans.audit import strict_checks
from tillworks.plans.ingest import quarantine
from tillworks.plans.lookups import COUNTRIES
from tillworks.sinks.outputs import JobResult, Output, overwrite_outputs
from tillworks.sinks.workspace import new_folder
from tillworks.sources.feeds import Feeds
from tillworks.sources.layouts import COUNTRY, CUSTOMER, CUSTOMER_FIELDS


def with_country_name(customers: DataFrame, feeds: Feeds) -> DataFrame:
    """Populate ``country_name`` from the country lookup, or set it to null for unknown codes."""
    return COUNTRIES.attach(customers.drop("country_name"), feeds).selectExpr(
        *customers.columns
    )


def split_by_region(df: DataFrame) -> dict[str, DataFrame]:
    """Return one DataFrame per region. For a stored output, each reads only its own partition."""
    return {region: df.where(f"region = '{region}'") for region in REGIONS}


def merge_regions(regional_dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the regional outputs without deduplicating."""
    return union_all(regional_dfs)


def routing_outputs(feeds: Feeds) -> dict[str, Output]:
    """Build the outputs: enriched ``customers`` by region, and those ``skipped`` for a blank code."""
    routed = with_country_name(feeds.customers.where("region IS NOT NULL"), feeds)
    counters = {"customers_parsed": "count(*)"}
    return {
        "customers": Output(routed, partition_by=["region"], counters=counters),
        "skipped": Output(
            feeds.customers.where("region IS NULL").drop("region"),
            counters={**counters, "customers_skipped": "count(*)"},
        ),
    }


def route_customers(feeds: Feeds, folder: str, strict: bool = False) -> JobResult:
    """Write the routing outputs and a ``quarantine`` output.

    Strict mode fails on missing or duplicate country codes.
    """
    if strict:
        require_no_violations(
            strict_checks(feeds, "country_missing", "country_repeated")
        )
    rejects = quarantine(feeds, [CUSTOMER, COUNTRY])
    return overwrite_outputs(folder, **routing_outputs(feeds), quarantine=rejects)


def enrich_and_route_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers routed to EU, US and UNDEF, enriched with their country names."""
    result = route_customers(
        Feeds.in_folder(spark, data_dir), new_folder(spark, "routing")
    )
    return result.read("customers").select(
        "line_id", "region", *CUSTOMER_FIELDS, "country_name"
    )
