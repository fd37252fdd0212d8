"""Identity resolution: cluster customer records transitively linked by phone or address."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.keys import is_valid_phone, normalize_phone
from tillworks.functions.sql import comma_list, named
from tillworks.operators.components import connected_components, relabel
from tillworks.operators.joins import join_dimension
from tillworks.plans.matching import MATCH_KEY, LINE_KEY, discounts_per_key
from tillworks.sinks.workspace import materialize
from tillworks.sources.feeds import Feeds
from tillworks.sources.layouts import NAME_AND_ADDRESS


def resolve_identities(customers: DataFrame) -> DataFrame:
    """Assign each customer a ``unique_identity`` (its cluster's lowest line id) and cluster size.

    Two records are linked if they share a valid phone or a complete name and address. Each record
    gets an edge only to the first record with the same identifier, so the number of edges for a
    common identifier is linear rather than quadratic.
    """
    phone = normalize_phone("phone_no")
    name_address = f"array({comma_list(NAME_AND_ADDRESS)})"
    identifiers_expr = f"""
        array(if({is_valid_phone(phone)}, {phone}, NULL),
              if(array_contains({name_address}, ''), NULL, array_join({name_address}, ',')))"""
    records = materialize(
        customers.selectExpr("line_id", *MATCH_KEY, f"{identifiers_expr} AS traits")
    )

    identifiers = records.selectExpr("line_id", "explode(traits) AS trait").where(
        "trait IS NOT NULL"
    )
    shared_identifiers = (
        identifiers.groupBy("trait")
        .agg(*named(target="min(line_id)", holders="count(*)"))
        .where("holders > 1")
    )
    edges = join_dimension(
        identifiers, shared_identifiers, ["trait"], spread_by=LINE_KEY
    )
    labels = connected_components(edges.selectExpr("line_id AS source", "target"))

    members = relabel(
        records.selectExpr("line_id", *MATCH_KEY, "line_id AS person"), "person", labels
    )
    identities = members.groupBy("person").agg(
        *named(
            unique_identity="string(min(line_id))",
            lines="count(*)",
            match_keys="count(DISTINCT match_key)",
        )
    )
    return join_dimension(members, identities, ["person"], spread_by=LINE_KEY).drop(
        "person"
    )


def best_discounts_per_identity(feeds: Feeds) -> DataFrame:
    """Compute the maximum discount per identity and store name, across the identity's keys."""
    identity_keys = (
        resolve_identities(feeds.customers)
        .select("unique_identity", *MATCH_KEY)
        .distinct()
    )
    return (
        join_dimension(
            identity_keys,
            discounts_per_key(feeds),
            MATCH_KEY,
            spread_by=["unique_identity"],
        )
        .groupBy("unique_identity", "store_name")
        .agg(
            *named(
                max_percent="max(max_percent)",
                sales="sum(sales)",
                match_keys="count(*)",
            )
        )
    )


def customer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer record with its resolved identity."""
    return resolve_identities(Feeds.in_folder(spark, data_dir).customers)


def identity_best_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each identity's best discount per store name, aggregated over all its match keys."""
    return best_discounts_per_identity(Feeds.in_folder(spark, data_dir))
