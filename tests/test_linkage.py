"""Test linkage jobs that SQL cannot express against brute-force results and held-out labels."""

import random
from collections import Counter, defaultdict
from itertools import combinations
from zlib import crc32

import pytest

from tests.support.brute_force import components, edit_distance, greedy_pairs, jaccard
from tests.support.results import area_under_roc, query_typed_views, values
from tests.support.tables import (
    MILLER_KEY,
    NOON,
    NOWAK,
    SHOP_FEED_LINES,
    add_file,
    create_shop_feeds,
    write_shop,
)
from tillworks import queries
from tillworks.linkage import learned
from tillworks.linkage.learned import (
    train_match_scorer,
    load_reviewed_pairs,
    write_linked_report,
)
from tillworks.operators import joins
from tillworks.sources.feeds import Feeds
from tillworks.sources.tables import read_table


@pytest.fixture(
    params=[("spark", "small_dir"), ("strained", "odd_dir"), ("spark", "empty_dir")],
    ids=["ordinary", "odd", "empty"],
)
def tables(request):
    return tuple(map(request.getfixturevalue, request.param))


def test_near_duplicates_have_no_false_positives_and_high_recall(tables):
    session, data_dir = tables
    texts = dict(
        query_typed_views(
            data_dir,
            """SELECT line_id, lower(concat_ws(' ', first_name, last_name, city, line_address))
               FROM customers""",
        )
    )
    true_pairs = {
        (a, b, similarity)
        for a, b in combinations(sorted(texts), 2)
        if (similarity := jaccard(texts[a], texts[b])) >= 0.8
    }
    exact_duplicates = {pair for pair in true_pairs if texts[pair[0]] == texts[pair[1]]}

    actual = values(queries.near_duplicate_customers(session, data_dir))

    assert len(actual) == len(set(actual))
    assert exact_duplicates <= set(actual) <= true_pairs
    assert len(set(actual) - exact_duplicates) >= int(
        0.95 * len(true_pairs - exact_duplicates)
    )
    assert values(queries.near_duplicate_groups(session, data_dir)) == sorted(
        (line_id, group[0], len(group))
        for group in components(pair[:2] for pair in actual)
        for line_id in group
    )


def test_payments_match_receipts_by_smallest_time_gap(tables):
    session, data_dir = tables
    payments = query_typed_views(
        data_dir, "SELECT store_id, amount, epoch_us(paid_at), message_id FROM payments"
    )
    receipts = query_typed_views(
        data_dir,
        """SELECT store_id, round(sum(quantity * price - discount), 2), epoch_us(min(sold_at)),
               tx_id
           FROM (FROM sales QUALIFY row_number() OVER (PARTITION BY store_id, tx_id, product_code
                                                       ORDER BY received_at DESC, line_id DESC) = 1)
           GROUP BY ALL""",
    )
    groups = defaultdict(lambda: ([], []))
    for side, events in enumerate((payments, receipts)):
        for store, amount, *event in filter(lambda event: None not in event, events):
            groups[store, amount][side].append(event)
    matches = {
        message_id: (tx_id, gap / 1e6)
        for sides in groups.values()
        for message_id, tx_id, gap in greedy_pairs(*sides, max_gap=300e6)
    }

    assert matches or not payments
    assert values(queries.payments_matched_to_receipts(session, data_dir)) == sorted(
        (message_id, store, *matches.get(message_id, (None, None)))
        for store, _, _, message_id in payments
    )


def test_match_scores_have_high_auc_on_held_out_reviews(spark, medium_dir):
    labels = dict(
        query_typed_views(
            medium_dir,
            """SELECT review_id, same_person FROM match_reviews
               SEMI JOIN sales ON sales.line_id = sale_line_id
               SEMI JOIN customers ON customers.line_id = customer_line_id
               WHERE reviewed_at >= '2026-03-09'""",
        )
    )
    scores = values(
        queries.learned_match_scores(spark, medium_dir), "review_id", "score"
    )

    assert [review_id for review_id, _ in scores] == sorted(labels)
    assert all(0 <= score <= 1 for _, score in scores)
    assert (
        area_under_roc((score, labels[review_id]) for review_id, score in scores)
        >= 0.95
    )


def test_match_scores_default_to_half_without_both_label_classes(spark, tmp_path):
    after_cutoff = NOON.replace(day=20)
    reviews = [
        (1, 1, 1, NOON, True),
        (2, 2, 1, NOON, None),
        (3, 3, 1, after_cutoff, False),
    ]
    orphan_reviews = [(4, 99, 1, NOON, False), (5, 1, 99, after_cutoff, True)]
    add_file(tmp_path, "match_reviews", reviews + orphan_reviews)
    assert values(queries.learned_match_scores(spark, write_shop(tmp_path))) == [
        (3, 3, 1, 0.5)
    ]


def test_links_typos_but_not_different_people(spark, medium_dir, tmp_path):
    reviews_df = read_table(spark, medium_dir, "match_reviews")
    score_expr = train_match_scorer(
        load_reviewed_pairs(reviews_df, Feeds.in_folder(spark, medium_dir))
    )
    # Synthetic typos of one customer, plus a different person with the same last name.
    typos = ["nowak, +48-000-000-001", "NOVAK, +48000000001", "NOWAK, +48000000007"]
    typos += ["NOWAK, +48000123001", "NOWAK, +4800000001", "NOVAK, +48000000007"]
    sales = [f"{buyer}, S, P, T, 1, 1, 0, EUR" for buyer in [*typos, "NOWAK, +3312345"]]
    same_last_name = "EWA, NOWAK, POL, HEL, PIER 1, +48 765 432 198"
    same_key_other_region = "ANNA, NOWAK, US, BOSTON, ELM 9, +48000000001"
    customers = [same_last_name, SHOP_FEED_LINES["customer"][1], same_key_other_region]
    feeds = create_shop_feeds(spark, tmp_path, sale=sales, customer=customers)

    result = write_linked_report(feeds, score_expr, str(tmp_path / "out"))

    assert values(result.read("links"), "line_id", "customer_key", "left_out") == [
        (2, MILLER_KEY, "repeated_key"),
        (3, None, None),
        *((line_id, NOWAK, None) for line_id in range(4, 10)),
        (10, None, None),
    ]
    nowak_df = result.read("report").where(f"match_key = '{NOWAK}'")
    assert values(nowak_df, "region", "size(sales)") == [("EU", 7), ("US", 1)]
    expected_counters = {
        "sales_unmatched": 9,
        "sales_linked": 6,
        "sales_linked_but_left_out": 1,
    }
    assert result.counters == expected_counters


def create_feeds(session, data_dir, buyers, customers):
    """Create feeds with one sale per buyer and one line per customer from (phone, name) pairs."""
    lines = {
        "sale": [f"{name}, +{phone}, S, P, T, 1, 1, 0, EUR" for phone, name in buyers],
        "customer": [
            f"EWA, {name}, POL, HEL, PIER 1, +{phone}" for phone, name in customers
        ],
    }
    return create_shop_feeds(session, data_dir, **lines)


def test_linkage_candidates_match_brute_force(strained, tmp_path):
    # Generate synthetic people from very few letters and digits to force large blocks.
    rng = random.Random(4)

    def random_person():
        phone = rng.choice(["9", "77777", "12"]) + "".join(
            rng.choices("709", k=rng.randint(0, 8))
        )
        return phone, rng.choice(
            ["xyxyxy", "".join(rng.choices("xyż", k=rng.randint(1, 7)))]
        )

    customers = sorted({random_person() for _ in range(400)})
    buyers = sorted({random_person() for _ in range(400)} - set(customers))
    value_counts = Counter(value for customer in customers for value in customer)

    def deletion_variants(phone):
        return {phone[:i] + phone[i + 1 :] for i in range(len(phone) + 1)}

    def is_candidate(buyer, customer):
        (phone, name), (known_phone, known_name) = buyer, customer
        typo_matches = (
            phone[:i] + phone[i + width :] == known_phone[:i] + known_phone[i + 3 :]
            for i in range(min(len(phone), len(known_phone)))
            for width in (2, 3, 4)
        )
        return (
            any(value_counts[value] == 1 for value in set(buyer) & set(customer))
            or (name == known_name and any(typo_matches))
            or (
                deletion_variants(phone) & deletion_variants(known_phone)
                and edit_distance(name, known_name) <= 2
            )
        )

    def find_best_key(buyer):
        candidates = [
            customer for customer in customers if is_candidate(buyer, customer)
        ]
        best = max(
            candidates,
            key=lambda candidate: crc32(";".join(buyer + candidate).encode()),
            default=None,
        )
        return best and "+" + ";".join(best)

    concat_expr = (
        "concat_ws(';', buyer_digits, buyer_name, customer_digits, customer_name)"
    )
    feeds = create_feeds(strained, tmp_path, buyers, customers)
    links_df = learned.link_unmatched_sales(feeds, f"1D + crc32({concat_expr})")
    actual = values(
        links_df.where("match_key RLIKE ';[xyż]+$'"), "match_key", "customer_key"
    )
    assert actual == sorted(
        ("+" + ";".join(buyer), find_best_key(buyer)) for buyer in buyers
    )


def test_linkage_avoids_shuffling_matched_sales_and_per_digit_customer_rows(
    strained, tmp_path, monkeypatch
):
    # Synthetic customers with five sales each, plus one sale with a typo.
    customers = [
        (f"{7**power % 10**12:012}", f"NAME{power}") for power in range(20, 120)
    ]
    feeds = create_feeds(
        strained, tmp_path, [*customers * 5, (customers[0][0], "NAMA20")], customers
    )
    shuffled_dfs, salted_join = [], joins.salted_join

    def salted_join_spy(fact_df, dimension_df, hot_keys, *args):
        # Ignore the small lookup tables, since this session does not broadcast even those.
        if hot_keys.keys not in [("store_id",), ("currency_code",)]:
            shuffled_dfs.extend([fact_df, dimension_df])
        return salted_join(fact_df, dimension_df, hot_keys, *args)

    for module in (joins, learned):
        monkeypatch.setattr(module, "salted_join", salted_join_spy)
    score_expr = "double(buyer_digits = customer_digits)"
    result = write_linked_report(feeds, score_expr, str(tmp_path / "out"))

    def count_shuffled_rows(*columns):
        return sum(df.count() for df in shuffled_dfs if set(columns) <= set(df.columns))

    assert result.counters["sales_linked"] == 1
    assert 0 < count_shuffled_rows("product_code") < 10
    assert 0 < count_shuffled_rows("customer_digits", "signature") < 3 * len(customers)


def test_links_match_held_out_labels_and_appear_in_report(spark, medium_dir, tmp_path):
    train_df = read_table(spark, medium_dir, "match_reviews").where(
        "reviewed_at < '2026-03-01'"
    )
    feeds = Feeds.in_folder(spark, medium_dir)
    result = write_linked_report(
        feeds, train_match_scorer(load_reviewed_pairs(train_df, feeds)), str(tmp_path)
    )
    links = dict(values(result.read("links"), "line_id", "customer_key"))

    unmatched = query_typed_views(
        medium_dir, "SELECT line_id FROM sales ANTI JOIN matchable USING (match_key)"
    )
    assert sorted(links) == sorted(line_id for (line_id,) in unmatched)

    held_out = query_typed_views(
        medium_dir,
        """SELECT sale_line_id, match_key, same_person
           FROM match_reviews JOIN customers ON line_id = customer_line_id
           WHERE reviewed_at >= '2026-03-01' AND same_person IS NOT NULL""",
    )
    is_correct = [
        (links[sale_id] == key) == label
        for sale_id, key, label in held_out
        if sale_id in links
    ]
    assert sum(is_correct) >= 0.9 * len(is_correct) > 100

    exact_match_counts = query_typed_views(
        medium_dir,
        """SELECT region, match_key, count(line_id)
           FROM matchable LEFT JOIN sales USING (match_key) GROUP BY ALL""",
    )
    linked = values(
        result.read("links").where("left_out IS NULL"), "region", "customer_key"
    )
    assert values(
        result.read("report"), "region", "match_key", "size(sales)"
    ) == sorted(
        (region, key, count + linked.count((region, key)))
        for region, key, count in exact_match_counts
    )


@pytest.mark.parametrize("data_dir", ["odd_dir", "empty_dir"])
def test_linkage_returns_each_unmatched_sale_once_on_edge_case_input(
    spark, request, data_dir
):
    data_dir = request.getfixturevalue(data_dir)
    unmatched = query_typed_views(
        data_dir, "SELECT line_id FROM sales ANTI JOIN matchable USING (match_key)"
    )
    assert values(queries.learned_orphan_linking(spark, data_dir), "line_id") == sorted(
        unmatched
    )
