"""Fuzzy matching for sales whose key matches no customer because of formatting or typos.

Matching compares *buyers* (distinct phone and last name pairs in sales) with *spellings* (distinct
phone and last name pairs in customers). Duplicates are aggregated into counts before comparison.
"""

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.keys import (
    match_key,
    normalize_phone,
    extract_phone_digits,
    normalize_name,
)
from tillworks.functions.sql import extend, named
from tillworks.operators.edit_distance import join_within_distance
from tillworks.operators.joins import join_dimension
from tillworks.operators.unions import union_all
from tillworks.plans.matching import filter_unknown_keys
from tillworks.sinks.workspace import materialize
from tillworks.sources.feeds import Feeds

BUYER_COLUMNS = ("normalized_phone_number", "last_customer_name")

MAX_NAME_EDITS = 2
MAX_PHONE_EDITS = 1


def aggregate_buyers(sales: DataFrame) -> DataFrame:
    """Count ``sales`` per ``phone`` and ``name``, and add the ``match_key``."""
    buyers = sales.groupBy(*named(phone=BUYER_COLUMNS[0], name=BUYER_COLUMNS[1])).agg(
        *named(sales="count(*)")
    )
    return extend(buyers, match_key=match_key("phone", "name"))


def aggregate_customer_spellings(customers: DataFrame) -> DataFrame:
    """Count customer ``lines`` per ``phone`` and ``name``, with the lowest id and ``match_key``."""
    spellings = customers.groupBy(
        *named(phone=normalize_phone("phone_no"), name="last_name")
    ).agg(*named(lines="count(*)", customer_line_id="min(line_id)"))
    return extend(spellings, match_key=match_key("phone", "name"))


def match_relaxed(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Join unmatched buyers to customers, ignoring case, space padding and phone punctuation."""
    relaxed_key = named(
        digits=extract_phone_digits("phone_no"), letters=normalize_name("last_name")
    )
    lookup = (
        customers.groupBy(*relaxed_key)
        .agg(*named(candidates="count(*)", customer_line_id="min(line_id)"))
        .where("digits != ''")
    )
    unmatched = filter_unknown_keys(aggregate_buyers(sales), customers)
    normalized = extend(
        unmatched, digits=extract_phone_digits("phone"), letters=normalize_name("name")
    )
    return _rename_to_sales_columns(
        join_dimension(normalized, lookup, ["digits", "letters"])
    ).select(*BUYER_COLUMNS, "sales", "candidates", "customer_line_id")


def match_mistyped(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Find each unmatched buyer's closest customer, allowing typos in phone or name, not both."""
    spellings = materialize(aggregate_customer_spellings(customers))
    is_complete = "phone != '' AND name != ''"
    unmatched = materialize(
        filter_unknown_keys(aggregate_buyers(sales).where(is_complete), spellings)
    )

    def fuzzy_join(fuzzy_column: str, block_column: str, max_edits: int) -> DataFrame:
        probes = unmatched.selectExpr(
            "phone",
            "name",
            "sales",
            f"{block_column} AS block",
            f"{fuzzy_column} AS probe_text",
        )
        lookup = spellings.where(is_complete).selectExpr(
            "lines",
            "customer_line_id",
            f"{block_column} AS block",
            f"{fuzzy_column} AS known_text",
        )
        return extend(
            join_within_distance(probes, lookup, max_edits),
            differs_in=f"'{fuzzy_column}'",
        )

    candidates = union_all(
        [
            fuzzy_join("name", "phone", MAX_NAME_EDITS),
            fuzzy_join("phone", "name", MAX_PHONE_EDITS),
        ]
    )
    best_matches = candidates.groupBy("phone", "name", "sales").agg(
        *named(
            candidates="sum(lines)",
            best="min(struct(distance, customer_line_id, differs_in))",
        )
    )
    return _rename_to_sales_columns(best_matches).select(
        *BUYER_COLUMNS,
        "sales",
        "candidates",
        "best.customer_line_id",
        "best.distance",
        "best.differs_in",
    )


def _rename_to_sales_columns(buyers: DataFrame) -> DataFrame:
    return buyers.withColumnsRenamed(
        dict(zip(("phone", "name"), BUYER_COLUMNS, strict=True))
    )


def relaxed_key_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales keys that fail to match only due to case, space padding or phone punctuation."""
    feeds = Feeds.in_folder(spark, data_dir)
    return match_relaxed(feeds.sales, feeds.customers)


def mistyped_key_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the closest customer for each sales key with a mistyped last name or phone."""
    feeds = Feeds.in_folder(spark, data_dir)
    return match_mistyped(feeds.sales, feeds.customers)
