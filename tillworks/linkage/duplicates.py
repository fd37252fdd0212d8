"""Near-duplicate detection for customer records, based on name and address similarity."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.sql import comma_list
from tillworks.operators.similar_texts import TextSimilaritySearch
from tillworks.sources.feeds import Feeds
from tillworks.sources.layouts import CUSTOMER, NAME_AND_ADDRESS

SIMILARITY_THRESHOLD = 0.8


def build_customer_similarity_search(
    feeds: Feeds, threshold: float = SIMILARITY_THRESHOLD
) -> TextSimilaritySearch:
    """Build a similarity search over each customer's lowercased name and address."""
    text_expr = f"lower(concat_ws(' ', {comma_list(NAME_AND_ADDRESS)}))"
    customer_texts = feeds.customers.selectExpr("line_id AS id", f"{text_expr} AS text")
    return TextSimilaritySearch(
        customer_texts, threshold, size=feeds.lines(CUSTOMER).count()
    )


def near_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer pairs with a near-duplicate name and address, ignoring phone numbers."""
    pairs = build_customer_similarity_search(
        Feeds.in_folder(spark, data_dir)
    ).row_pairs()
    return pairs.toDF("line_id_a", "line_id_b", "similarity")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate customers for merging: one row per record, regardless of group size."""
    groups = build_customer_similarity_search(Feeds.in_folder(spark, data_dir)).groups()
    return groups.toDF("line_id", "first_line_id", "lines")
