"""Tests for the quality rules and the quality classifier."""

import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    documents,
    sort_rows,
    generate_text,
    read_table_rows,
    with_edge_case_rows,
    split_words,
)
from tests.support.results import area_under_roc, records, values
from tests.support.tables import create_df
from tillworks.llm.boosting import BoostingParams
from tillworks.llm.quality_classifier import (
    compute_document_statistics,
    quality_scores,
    score_documents,
    train_classifier,
)
from tillworks.llm.quality_rules import (
    MINIMAL_POLICY,
    STANDARD_POLICY,
    STRICT_POLICY,
    Policy,
    ablate,
    apply_policy,
    evaluate_rules,
    filter_by_policy,
    quality_verdicts,
)
from tillworks.llm.tables import store

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
GOOD_TEXT = generate_text(0, 100)

# Synthetic texts, most of them deliberately low quality, mapped to the rules they should fail.
EXPECTED_FAILURES = {
    GOOD_TEXT: [],
    generate_text(1, 50): [],
    generate_text(1, 49): ["too_short"],
    f"{GOOD_TEXT} {GOOD_TEXT}": ["repeated_phrases"],
    generate_text(2, 100_001): ["too_long"],
    GOOD_TEXT.replace("a", "aaaaaaaa"): ["odd_word_length"],
    GOOD_TEXT.replace(" ", "# "): ["many_symbols"],
    f"{GOOD_TEXT}\nmore\nmore\nmore": ["repeated_lines"],
    "\n".join(f"- {generate_text(seed, 9)}" for seed in range(9)): ["bullet_list"],
    "\n".join(f"{generate_text(seed, 9)}…" for seed in range(9)): ["cut_off_lines"],
    GOOD_TEXT.upper(): ["shouting"],
    GOOD_TEXT.upper().replace(" ", "$$$$ "): [
        "odd_word_length",
        "many_symbols",
        "shouting",
        "few_letters",
    ],
    " ".join(map(str, range(1000, 1100))): ["few_letters"],
    f"{GOOD_TEXT} Take out the trash.": [],
    f"{GOOD_TEXT} You stupid Idiot!": ["abusive"],
}


def brute_force_measurements(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated = {
        pos + n
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated),
    )


@pytest.fixture(scope="module")
def ledger(spark):
    return store(evaluate_rules(documents(spark, enumerate(EXPECTED_FAILURES))))


def test_metrics_match_brute_force(cramped):
    rows = with_edge_case_rows(
        [*EXPECTED_FAILURES, *(generate_text(seed, seed, 3) for seed in range(30))]
    )
    actual = values(evaluate_rules(documents(cramped, rows)), *BASE_COLUMNS)
    assert actual == sort_rows(brute_force_measurements(*row) for row in rows)


@pytest.mark.parametrize(
    "policy",
    [MINIMAL_POLICY, STANDARD_POLICY, STRICT_POLICY],
    ids=["minimal", "standard", "strict"],
)
def test_policy_enforces_only_enabled_rules(ledger, policy):
    reasons_by_doc = [
        [rule for rule in failed if rule in policy.rules]
        for failed in EXPECTED_FAILURES.values()
    ]
    actual = values(
        apply_policy(ledger, policy), "doc_id", "policy_version", "kept", "reasons"
    )
    assert actual == [
        (doc_id, policy.version, not reasons, reasons)
        for doc_id, reasons in enumerate(reasons_by_doc)
    ]


def test_ablation_reports_effect_of_toggling_each_rule(ledger):
    rule_results = values(ledger, "doc_id", "failures", "n_words")

    def get_accepted_docs(policy):
        return {
            (doc_id, n_words)
            for doc_id, failures, n_words in rule_results
            if not failures & policy.mask
        }

    effects = {effect["rule"]: effect for effect in records(ablate(ledger))}
    assert {rule: effect["failed"] for rule, effect in effects.items()} == Counter(
        sum(EXPECTED_FAILURES.values(), [])
    )
    for rule, effect in effects.items():
        changed = get_accepted_docs(STANDARD_POLICY) ^ get_accepted_docs(
            Policy(0, STANDARD_POLICY.rules ^ {rule})
        )
        assert (effect["decided"], effect["decided_words"]) == (
            len(changed),
            sum(dict(changed).values()),
        )
    shouting_rule_df = ablate(ledger.where("n_symbols > 200")).where(
        "rule = 'shouting'"
    )
    assert values(shouting_rule_df, "always_with") == [
        (["odd_word_length", "many_symbols", "few_letters"],)
    ]


def test_filter_keeps_accepted_rows_and_preserves_columns(spark):
    rows = with_edge_case_rows([GOOD_TEXT, GOOD_TEXT.upper()])
    docs = documents(spark, rows)
    filtered_df = filter_by_policy(docs)
    assert filtered_df.columns == docs.columns
    assert values(filtered_df, "doc_id", "text") == sort_rows([rows[0], *rows[-4:-1]])


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    labels = create_df(spark, "doc_id bigint, quality int", [])
    statistics = compute_document_statistics(docs)
    assert values(ablate(evaluate_rules(docs))) == values(filter_by_policy(docs)) == []
    assert (
        values(score_documents(statistics, train_classifier(statistics, labels))) == []
    )


def test_rules_agree_with_labels(spark, medium_dir):
    verdicts_df = quality_verdicts(spark, medium_dir)
    rows = read_table_rows(medium_dir, "documents", "doc_id", "text")
    assert values(verdicts_df, *BASE_COLUMNS) == sort_rows(
        brute_force_measurements(*row) for row in rows
    )
    assert values(verdicts_df.where("base_failed AND kept")) == []
    kept_by_id = dict(values(verdicts_df.where("n_words >= 50"), "doc_id", "kept"))
    labels = read_table_rows(medium_dir, "labels", "doc_id", "quality", "toxic")
    matches = [
        kept_by_id[doc_id] == quality
        for doc_id, quality, toxic in labels
        if doc_id in kept_by_id and not toxic
    ]
    assert np.mean(matches) > 0.95


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((3000, 4))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 2] > 0.6)).astype(float)
    model = BoostingParams().fit(features[:2000], labels[:2000])
    assert np.mean((model.predict(features[2000:]) > 0.5) == labels[2000:]) > 0.97


def test_scores_edge_case_rows_despite_duplicate_and_null_labels(cramped):
    texts = [
        generate_text(seed, 80).upper() if seed % 4 > 1 else generate_text(seed, 80)
        for seed in range(60)
    ]
    rows = with_edge_case_rows(texts)
    label_rows = [(doc_id, int(text.islower())) for doc_id, text in rows[:40]]
    labels = create_df(
        cramped, "doc_id bigint, quality int", [*label_rows * 2, (None, 1), (45, None)]
    )
    statistics = compute_document_statistics(documents(cramped, rows))
    scores = values(
        score_documents(statistics, train_classifier(statistics, labels, max_rows=30))
    )
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert all(
        (dict(scores)[doc_id] > 0.5) == text.islower() for doc_id, text in rows[40:60]
    )


def test_predicts_one_half_without_training_data():
    model = BoostingParams().fit(np.zeros((0, 2)), np.zeros(0))
    assert model.predict(np.ones((1, 2))).tolist() == [0.5]


def test_classifier_generalizes_to_held_out_documents(spark, medium_dir):
    labels = dict(read_table_rows(medium_dir, "labels", "doc_id", "quality"))
    scored = values(quality_scores(spark, medium_dir))
    for doc_id, held_out, score, predicted in scored:
        assert (held_out, predicted) == (
            zlib.crc32(str(doc_id).encode()) % 5 == 0,
            score >= 0.3,
        )
    test_set = [
        (score, labels[doc_id])
        for doc_id, held_out, score, _ in scored
        if held_out and doc_id in labels
    ]
    assert area_under_roc(test_set) > 0.95
