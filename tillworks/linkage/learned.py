"""Link sales to customers using a model trained on manually reviewed pairs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.keys import match_key, extract_phone_digits, normalize_name
from tillworks.functions.sql import extend, named, evaluate_once
from tillworks.functions.times import timestamp_literal
from tillworks.linkage.recovery import BUYER_COLUMNS, MAX_NAME_EDITS
from tillworks.models.logistic import DEFAULT_PROBABILITY, fit_logistic_regression
from tillworks.operators.edit_distance import (
    find_oversized_blocks,
    join_within_distance,
)
from tillworks.operators.hot_keys import find_hot_keys
from tillworks.operators.joins import join_dimension, salted_join, prefilter_for_join
from tillworks.operators.unions import union_all
from tillworks.plans.matching import (
    MATCH_KEY,
    LINE_KEY,
    find_unmatched_sales,
    key_match_status,
    with_drop_reason,
    match_to_customers,
    filter_known_keys,
    filter_unknown_keys,
)
from tillworks.plans.report import assemble_report
from tillworks.sinks.outputs import JobResult, Output, overwrite_outputs
from tillworks.sinks.workspace import materialize, new_folder
from tillworks.sources.feeds import Feeds
from tillworks.sources.layouts import CUSTOMER, SALE, SALE_RECORD, Layout
from tillworks.sources.tables import read_table

TRAINING_CUTOFF = datetime(2026, 3, 9)

# A phone typo changes up to this many adjacent digits, and may insert or delete one of them.
MAX_TYPO_DIGITS = 3

# Prefix/suffix split point for phone blocking. Only affects performance: any value finds all typos.
_PREFIX_DIGITS = 6

_SALE_COLUMNS = ("line_id", *MATCH_KEY, *SALE_RECORD)
_CUSTOMER_ID_COLUMNS = ("customer_line_id",)
_BUYER_COLUMNS = ["buyer_digits", "buyer_name"]
_CUSTOMER_COLUMNS = ["customer_digits", "customer_name"]

_NO_PHONE = "(buyer_digits = '' OR customer_digits = '')"


def _capped_edit_distance(field: str, most: int) -> str:
    """Compute the edit distance between the buyer and customer ``field``, capped at ``most``."""
    return f"coalesce(nullif(levenshtein(buyer_{field}, customer_{field}, {most}), -1), {most})"


_FEATURES = (
    _capped_edit_distance("name", 4),
    f"if({_NO_PHONE}, 0, {_capped_edit_distance('digits', 5)})",
    f"NOT {_NO_PHONE} AND {_capped_edit_distance('digits', 5)} = 5",
    _NO_PHONE,
    f"{_NO_PHONE} AND buyer_name = customer_name",
)


def _spelling(side: str, phone: str, name: str) -> dict[str, str]:
    """Build one side's phone digits (empty for an all-zero placeholder) and normalized name."""
    digits = f"if({phone} RLIKE '[1-9]', {extract_phone_digits(phone)}, '')"
    return {f"{side}_digits": digits, f"{side}_name": normalize_name(name)}


_BUYER_SPELLING = _spelling("buyer", "normalized_phone_number", "last_customer_name")
_CUSTOMER_SPELLING = _spelling("customer", "phone_no", "last_name")


def load_reviewed_pairs(reviews: DataFrame, feeds: Feeds) -> DataFrame:
    """Enrich reviews with both phones and names, dropping any with a missing or malformed line.

    Lines are filtered by id first, so only the reviewed ones are parsed.
    """

    def with_spelling(
        pairs: DataFrame, layout: Layout, spelling: dict[str, str]
    ) -> DataFrame:
        id_column = f"{layout.feed}_line_id"
        reviewed_ids = reviews.selectExpr(f"{id_column} AS line_id").distinct()
        records = layout.accepted(
            join_dimension(feeds.lines(layout), reviewed_ids, LINE_KEY, "semi")
        )
        normalized = records.select(*named(**{id_column: "line_id"}, **spelling))
        return join_dimension(pairs, normalized, [id_column], spread_by=["review_id"])

    with_buyer = with_spelling(reviews, SALE, _BUYER_SPELLING)
    return materialize(with_spelling(with_buyer, CUSTOMER, _CUSTOMER_SPELLING))


def train_match_scorer(pairs: DataFrame) -> str:
    """Train on ``load_reviewed_pairs`` output and return a SQL expression for match probability."""
    return fit_logistic_regression(
        pairs.where("same_person IS NOT NULL"), _FEATURES, "same_person"
    )


def link_unmatched_sales(feeds: Feeds, score: str) -> DataFrame:
    """Return each unmatched sale with its highest-scoring customer and that ``score``.

    The customer columns are null unless a match is more likely than not. Among customer lines with
    the same spelling, a matchable one is preferred. ``left_out`` gives the reason the customer is
    excluded from the report, and is null otherwise.

    Each distinct phone and name is scored once. Sales are only shuffled to join the results back.
    """
    sale_keys = extend(
        feeds.sales.select(*BUYER_COLUMNS).distinct(),
        match_key=match_key(*BUYER_COLUMNS),
    )
    unmatched = find_unmatched_sales(sale_keys, feeds.customers, spread_by=())
    unmatched = materialize(unmatched.select(*BUYER_COLUMNS, *named(**_BUYER_SPELLING)))
    customer_fields = "reason AS left_out, line_id AS customer_line_id, match_key AS customer_key, region"
    by_spelling = with_drop_reason(feeds.customers).groupBy(
        *named(**_CUSTOMER_SPELLING)
    )
    customers = materialize(
        by_spelling.agg(*named(customer=f"min(struct({customer_fields}))"))
    )
    buyers = materialize(unmatched.select(_BUYER_COLUMNS).distinct())
    candidates = _candidates(buyers, customers.select(_CUSTOMER_COLUMNS)).distinct()
    best_matches = (
        extend(candidates, score=evaluate_once(score))
        .where(f"score > {DEFAULT_PROBABILITY}")
        .join(customers, _CUSTOMER_COLUMNS)
        .groupBy(*_BUYER_COLUMNS)
        .agg(
            *named(
                customer="min(struct(-score, customer)).customer", score="max(score)"
            )
        )
    )
    linked = join_dimension(
        unmatched, materialize(best_matches), _BUYER_COLUMNS, "left", BUYER_COLUMNS
    )
    link_columns = ("customer_line_id", "customer_key", "region", "left_out")
    links = materialize(
        linked.select(
            *BUYER_COLUMNS, *(f"customer.{name}" for name in link_columns), "score"
        )
    )
    sales = prefilter_for_join(feeds.sales, links, BUYER_COLUMNS)
    return join_dimension(sales, links, BUYER_COLUMNS, spread_by=LINE_KEY).select(
        *_SALE_COLUMNS, *link_columns, "score"
    )


def _candidates(buyers: DataFrame, customers: DataFrame) -> DataFrame:
    """Generate candidate pairs with a similar phone and name, or a unique exact match on either."""
    candidate_dfs = [
        _name_typo_candidates(buyers, customers),
        _phone_typo_candidates(buyers, customers),
        *(
            _unique_match_candidates(buyers, customers, field)
            for field in ("digits", "name")
        ),
    ]
    return union_all(
        pairs.select(*_BUYER_COLUMNS, *_CUSTOMER_COLUMNS) for pairs in candidate_dfs
    )


def _name_typo_candidates(buyers: DataFrame, customers: DataFrame) -> DataFrame:
    """Find pairs with similar names whose phones match after deleting up to one digit from each.

    The customer's phone passes through the join as a hash plus the deleted digit, and is rebuilt
    from the buyer's. A hash collision therefore yields an equally close spelling that belongs to
    no customer.
    """

    def with_blocking_keys(df: DataFrame, digits: str) -> DataFrame:
        # Deleting any digit of a run gives the same result; the position past the end deletes none.
        is_run_start = (
            f"at = 1 OR substr({digits}, at, 1) != substr({digits}, at - 1, 1)"
        )
        return (
            df.where(f"{digits} != ''")
            .selectExpr("*", f"explode(sequence(1, length({digits}) + 1)) AS at")
            .where(is_run_start)
            .selectExpr("*", f"hash(overlay({digits}, '', at, 1)) AS block")
        )

    deletion_expr = "at * 10 + try_cast(substr(customer_digits, at, 1) AS int) AS lost"
    probes = with_blocking_keys(buyers, "buyer_digits").withColumnRenamed(
        "buyer_name", "probe_text"
    )
    lookup = with_blocking_keys(customers, "customer_digits").selectExpr(
        "block", "customer_name AS known_text", deletion_expr
    )
    remaining = "overlay(buyer_digits, '', at, 1)"
    return extend(
        join_within_distance(probes, lookup, MAX_NAME_EDITS),
        buyer_name="probe_text",
        customer_name="known_text",
        customer_digits=f"nvl(overlay({remaining}, string(lost % 10), int(lost DIV 10), 0), {remaining})",
    )


def _phone_typo_candidates(buyers: DataFrame, customers: DataFrame) -> DataFrame:
    """Find pairs with equal names whose phones differ by one typo.

    A typo leaves either the prefix or the suffix intact, so rows are blocked on the name plus each
    of them. In oversized blocks, phones must also match with the digits at one position removed.
    """

    def with_blocking_keys(df: DataFrame, side: str, tolerance: int) -> DataFrame:
        digits, name = f"{side}_digits", f"{side}_name"
        widths = (
            f"sequence({MAX_TYPO_DIGITS - tolerance}, {MAX_TYPO_DIGITS + tolerance})"
        )
        prefix_block = f"""
            struct(xxhash64({name}, 'head', left({digits}, {_PREFIX_DIGITS})) AS block,
                   {_PREFIX_DIGITS + 1} AS first, length({digits}) AS last, {widths} AS widths)"""
        suffix_block = f"""
            struct(xxhash64({name}, 'tail', substr({digits}, {_PREFIX_DIGITS} + width)) AS block,
                   1 AS first, least(length({digits}), {_PREFIX_DIGITS}) AS last,
                   array(width) AS widths)"""
        return (
            df.where(f"{digits} != '' AND {name} != ''")
            .selectExpr(
                "*",
                f"inline(concat(array({prefix_block}), transform({widths}, width -> {suffix_block})))",
            )
            .where("first <= last")
        )

    def explode_signatures(df: DataFrame, side: str) -> DataFrame:
        digits, name = spelling_columns = f"{side}_digits", f"{side}_name"
        signature = f"xxhash64({name}, at, overlay({digits}, '', at, width))"
        position_signatures = f"transform(widths, width -> {signature})"
        signatures = (
            f"flatten(transform(sequence(first, last), at -> {position_signatures}))"
        )
        flagged = join_dimension(
            df, oversized_blocks, ["block"], "left", spread_by=["block", digits]
        )
        return flagged.selectExpr(
            *spelling_columns,
            f"explode(if(crowded, {signatures}, array(block))) AS signature",
        )

    buyer_blocks = with_blocking_keys(buyers, "buyer", tolerance=1)
    customer_blocks = with_blocking_keys(customers, "customer", tolerance=0)
    oversized_blocks = find_oversized_blocks(buyer_blocks, customer_blocks)
    probes = explode_signatures(buyer_blocks, "buyer")
    lookup = explode_signatures(customer_blocks, "customer")
    hot_keys = find_hot_keys(probes, ["signature"], [*_BUYER_COLUMNS, "signature"])
    is_single_typo = f"""
        exists(sequence(1, least(length(buyer_digits), length(customer_digits))), at ->
            exists(sequence({MAX_TYPO_DIGITS - 1}, {MAX_TYPO_DIGITS + 1}), width ->
                overlay(buyer_digits, '', at, width)
                    = overlay(customer_digits, '', at, {MAX_TYPO_DIGITS})))"""
    # Prevent an automatic broadcast: the size estimate ignores the exploded signatures.
    joined = salted_join(
        probes.hint("merge"), lookup, hot_keys, "inner", _BUYER_COLUMNS
    )
    return joined.where(f"if(buyer_name = customer_name, {is_single_typo}, false)")


def _unique_match_candidates(
    buyers: DataFrame, customers: DataFrame, field: str
) -> DataFrame:
    join_key = f"buyer_{field}"
    customers_by_key = customers.groupBy(*named(**{join_key: f"customer_{field}"})).agg(
        *named(
            holders="count(*)", **{name: f"min({name})" for name in customers.columns}
        )
    )
    unique_customers = customers_by_key.where(f"holders = 1 AND {join_key} != ''")
    return join_dimension(
        buyers, unique_customers, [join_key], spread_by=_BUYER_COLUMNS
    )


def write_linked_report(feeds: Feeds, score: str, output_dir: str) -> JobResult:
    """Write the ``links`` and a ``report`` that lists each linked sale under a single customer.

    Links to customers excluded from the report are counted separately.
    """
    feeds = feeds.replacing(
        SALE, feeds.lines(SALE).select(*LINE_KEY, "line")
    ).parsed_once()
    links = materialize(link_unmatched_sales(feeds, score))
    is_reported = "score IS NOT NULL AND left_out IS NULL"
    counters = {
        "sales_unmatched": "count(*)",
        "sales_linked": f"count_if({is_reported})",
        "sales_linked_but_left_out": "count(left_out)",
    }
    return overwrite_outputs(
        output_dir,
        links=Output(links.drop(*SALE_RECORD), counters=counters),
        report=Output(
            _build_linked_report(links.where(is_reported), feeds), ["region"]
        ),
    )


def _build_linked_report(links: DataFrame, feeds: Feeds) -> DataFrame:
    """Build the report, listing each linked sale under a single customer.

    Linked sales take their customer's match key, so sales are shuffled once, as in the standard
    report. Sales are joined to individual customers first only when a key spans multiple regions.
    """
    links = extend(links, match_key="customer_key")
    multi_region_keys = materialize(
        key_match_status(feeds.customers).where("size(regions) > 1").select(*MATCH_KEY)
    )

    def union_sales(join_keys: tuple[str, ...], *dfs: DataFrame) -> DataFrame:
        return union_all(df.select(*join_keys, *LINE_KEY, *SALE_RECORD) for df in dfs)

    single_region_customers = filter_unknown_keys(
        feeds.customers, multi_region_keys, LINE_KEY
    )
    single_region_report = assemble_report(
        single_region_customers, union_sales(MATCH_KEY, feeds.sales, links), feeds
    )

    multi_region_customers = materialize(
        filter_known_keys(feeds.customers, multi_region_keys, LINE_KEY)
    )
    matched = match_to_customers(
        prefilter_for_join(feeds.sales, multi_region_customers, MATCH_KEY),
        multi_region_customers,
        LINE_KEY,
    )
    assigned_sales = materialize(
        union_sales(
            _CUSTOMER_ID_COLUMNS,
            matched,
            filter_known_keys(links, multi_region_keys, LINE_KEY),
        )
    )
    return single_region_report.unionByName(
        assemble_report(
            multi_region_customers, assigned_sales, feeds, on=_CUSTOMER_ID_COLUMNS
        )
    )


def learned_match_scores(
    spark: SparkSession, data_dir: str, learn_until: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train on reviews before ``learn_until`` and predict match probabilities for newer ones."""
    reviews = read_table(spark, data_dir, "match_reviews")
    pairs = load_reviewed_pairs(reviews, Feeds.in_folder(spark, data_dir))
    score = train_match_scorer(
        pairs.where(f"reviewed_at < {timestamp_literal(learn_until)}")
    )
    holdout = pairs.where(f"reviewed_at >= {timestamp_literal(learn_until)}")
    return holdout.selectExpr(
        "review_id", "sale_line_id", "customer_line_id", f"{score} AS score"
    )


def learned_orphan_linking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each unmatched sale to its best match, if any, write the report and return the links."""
    reviews = read_table(spark, data_dir, "match_reviews")
    feeds = Feeds.in_folder(spark, data_dir)
    score = train_match_scorer(load_reviewed_pairs(reviews, feeds))
    return write_linked_report(feeds, score, new_folder(spark, "linked-report")).read(
        "links"
    )
