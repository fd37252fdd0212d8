"""Product recommendations based on popularity among similar buyers.

A buyer's ``staple`` is its top product by purchase frequency and overall popularity. Buyers with
the same staple form a peer group (``circle``). Candidates are ranked by popularity within the peer
group, then by global popularity. For a buyer of ``m`` products, the top ``n`` unpurchased ones are
among a ranking's first ``n + m``, so the cost is linear in the purchases, with no pairwise join.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.sql import named
from tillworks.functions.times import timestamp_literal
from tillworks.operators.joins import join_dimension
from tillworks.operators.ordered import KeyOrder, row_number
from tillworks.operators.ranking import top_per_group
from tillworks.operators.unions import union_all
from tillworks.plans.matching import MATCH_KEY, filter_known_keys
from tillworks.sinks.workspace import materialize
from tillworks.sources.feeds import Feeds

RECOMMENDATION_CUTOFF = datetime(2026, 3, 16)

NUM_RECOMMENDATIONS = 5

_PURCHASE_KEY = [*MATCH_KEY, "product_code"]

# Sentinel for the group of all buyers. It cannot be a product code, as fields are comma-delimited.
_GLOBAL_PEER_GROUP = "','"


def build_recommendations(
    history: DataFrame, customers: DataFrame, top_n: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Recommend ``top_n`` unpurchased products for each known key in the sales ``history``."""
    purchases = history.groupBy(*_PURCHASE_KEY).agg(*named(times="count(*)"))
    known_purchases = materialize(filter_known_keys(purchases, customers))
    memberships = materialize(_assign_peer_groups(known_purchases))
    group_popularity = materialize(
        join_dimension(known_purchases, memberships, MATCH_KEY, spread_by=_PURCHASE_KEY)
        .groupBy("circle", "product_code")
        .agg(*named(rarity="-count(*)"))
    )
    order = KeyOrder.of(group_popularity, ["circle"], ["rarity", "product_code"])
    rankings = order.scan(group_popularity, rank=row_number())

    rank_slots = memberships.selectExpr(
        *MATCH_KEY, "circle", f"explode(sequence(1, products + {top_n})) AS rank"
    )
    candidates = join_dimension(
        rank_slots, rankings, ["circle", "rank"], spread_by=rank_slots.columns
    )
    unpurchased = (
        union_all([candidates, known_purchases.selectExpr("*", "true AS is_owned")])
        .groupBy(*_PURCHASE_KEY)
        .agg(
            *named(
                is_owned="max(is_owned)",
                circle_rank=f"min(rank) FILTER (WHERE circle != {_GLOBAL_PEER_GROUP})",
                overall_rank=f"min(rank) FILTER (WHERE circle = {_GLOBAL_PEER_GROUP})",
            )
        )
        .where("is_owned IS NULL")
    )
    top_products = top_per_group(
        unpurchased, MATCH_KEY, "circle_rank NULLS LAST, overall_rank", top_n
    )
    return top_products.select(*MATCH_KEY, "position", "product_code")


def _assign_peer_groups(purchases: DataFrame) -> DataFrame:
    """Return two rows per buyer (peer group and global group), with its ``products`` count."""
    buyer_counts = materialize(
        purchases.groupBy("product_code").agg(*named(buyers="count(*)"))
    )
    staple_expr = "max(struct(buyers * pow(times, 2), product_code)).product_code"
    return (
        join_dimension(
            purchases, buyer_counts, ["product_code"], spread_by=_PURCHASE_KEY
        )
        .groupBy(*MATCH_KEY)
        .agg(*named(products="count(*)", staple=staple_expr))
        .selectExpr(
            *MATCH_KEY,
            "products",
            f"explode(array(staple, {_GLOBAL_PEER_GROUP})) AS circle",
        )
    )


def recommend_products(
    spark: SparkSession, data_dir: str, cutoff: datetime = RECOMMENDATION_CUTOFF
) -> DataFrame:
    """Recommend five unpurchased products for each customer with sales, ranked best first."""
    feeds = Feeds.in_folder(spark, data_dir)
    return build_recommendations(
        feeds.sales.where(f"received_at < {timestamp_literal(cutoff)}"), feeds.customers
    )
