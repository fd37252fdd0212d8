"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import (
    documents,
    apply_random_edits,
    sort_rows,
    generate_text,
    read_table_rows,
    with_edge_case_rows,
)
from tests.support.results import values
from tests.support.tables import create_arrow_table, create_df
from tillworks.llm.decontamination import (
    BENCHMARK_BYTES,
    GAP,
    MATCH,
    MISMATCH,
    align,
    benchmark_contamination,
    drop_contaminated,
    find_leaks,
)
from tillworks.llm.tables import CORPUS_SCHEMAS
from tillworks.session import with_defaults
from tillworks.sources.tables import table_path

BENCHMARK_ITEMS = [(item_id, generate_text(item_id, 30)) for item_id in range(100, 105)]
QUESTION = BENCHMARK_ITEMS[0][1]
LEAK_COLUMNS = ("doc_id", "inline(leaks)")
ROWS = with_edge_case_rows(
    [
        f"{generate_text(0, 10)} {QUESTION} {generate_text(1, 10)} {BENCHMARK_ITEMS[1][1]}",
        generate_text(2, 300),
        f"“{QUESTION.upper().replace(' ', ' — ')}?”",
        f"{generate_text(3, 100_000)} {apply_random_edits(QUESTION, 0, 6)}",
        " ".join(QUESTION.split()[:6]),
        " ".join(reversed(QUESTION.split())),
    ]
)


def benchmark(spark, items=BENCHMARK_ITEMS):
    return create_df(
        spark,
        "item_id bigint, text string",
        [*items, *items[:1], (1, None), (2, "one")],
    )


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_detects_exact_reformatted_and_edited_copies_but_not_fragments(
    request, session
):
    spark = request.getfixturevalue(session)
    leaks_df = find_leaks(documents(spark, ROWS), benchmark(spark))
    assert values(leaks_df, "doc_id") == sort_rows(row[:1] for row in ROWS)
    *exact_matches, (doc_id, item_id, score, start, _) = values(
        leaks_df, "doc_id", "inline(leaks)"
    )
    duplicate_row_leaks = [(-3, 100, 1.0, 10, 40), (-3, 101, 1.0, 50, 80)]
    assert exact_matches == sorted([*duplicate_row_leaks * 2, (-1, 100, 1.0, 0, 30)])
    assert (doc_id, item_id, start) == (0, 100, 100_000) and 0.6 < score < 1


def test_detects_item_present_in_most_documents(spark):
    docs = documents(spark, [*enumerate([QUESTION] * 200, start=1000), *ROWS])
    clean_df = drop_contaminated(docs, benchmark(spark))
    assert clean_df.columns == docs.columns
    assert values(clean_df, "doc_id", "text") == sort_rows(
        row for row in ROWS if row[0] not in (-3, -1, 0)
    )


@pytest.mark.parametrize("sharing", [9, 3000])
def test_shared_passage_matches_every_item_containing_it(spark, sharing):
    passage = generate_text(7, 100)
    questions = {
        n: generate_text(n, 5 + n % 9, vocabulary=10**9)
        for n in range(10, 10 + sharing)
    }
    items = [
        (n, f"{passage} {q}" if n % 2 else f"{q} {passage}")
        for n, q in questions.items()
    ]
    rows = [
        (1, f"{'so ' * 40}{passage}{' on' * 40}"),
        (2, generate_text(8, 200)),
        (3, passage),
    ]
    docs = documents(spark, rows)
    items = benchmark(spark, items)
    assert values(find_leaks(docs, items), "doc_id", "inline(leaks)") == [
        (doc_id, item_id, 100 / (100 + len(question.split())), start, start + 100)
        for doc_id, start in [(1, 40), (3, 0)]
        for item_id, question in questions.items()
    ]
    assert values(drop_contaminated(docs, items), "doc_id") == [(2,)]


def test_detects_twenty_word_overlap(spark):
    overlap = generate_text(7, 20)
    items = [(10, f"{generate_text(8, 40)} {overlap} {generate_text(9, 40)}")]
    leaks_df = find_leaks(
        documents(spark, enumerate([overlap] * 50)), benchmark(spark, items)
    )
    assert values(leaks_df, "inline(leaks)") == [(10, 0.2, 0, 20)] * 50


def test_ignores_partial_overlap_with_short_item(spark):
    items = [
        (10, "Who is the mayor of Quillby?"),
        (11, "In which year was the old mill built"),
    ]
    rows = [
        (1, "She wrote to the mayor of Quillby."),
        (2, "Nobody knows in which year the old mill was sold."),
        (3, "Quiz: who is the mayor of Quillby? In which year was the old mill built?"),
    ]
    leaks_df = find_leaks(documents(spark, rows), benchmark(spark, items))
    assert values(leaks_df, "doc_id", "leaks.item_id") == [
        (1, []),
        (2, []),
        (3, [10, 11]),
    ]


@pytest.mark.parametrize("session", ["cramped", "strained"])
def test_large_benchmark_yields_same_leaks_without_collecting_to_driver(
    spark, request, monkeypatch, session
):
    passage = generate_text(7, 60)
    items = [
        *BENCHMARK_ITEMS,
        (None, QUESTION),
        *((n, f"{passage} {generate_text(n, 9)}") for n in range(10, 40)),
    ]
    rows = [
        *ROWS,
        *((n, apply_random_edits(passage, n, n % 30)) for n in range(1000, 1060)),
    ]
    expected = values(
        find_leaks(documents(spark, rows), benchmark(spark, items)), *LEAK_COLUMNS
    )

    spark = request.getfixturevalue(session)
    docs = documents(spark, rows)
    items = benchmark(spark, items)
    with monkeypatch.context() as patch, with_defaults(
        spark, {BENCHMARK_BYTES.key: "1000"}
    ):
        patch.setattr(
            type(items), "toArrow", lambda _: pytest.fail("a table was collected")
        )
        leaks_df = find_leaks(docs, items)
    assert len(expected) > 1000 and values(leaks_df, *LEAK_COLUMNS) == expected


def test_document_scans_do_not_increase_with_benchmark_size(cramped):
    def count_text_reads(n_items):
        read_count = cramped.sparkContext.accumulator(0)
        counting_udf = F.udf(lambda text: read_count.add(1) or text)
        docs = documents(cramped, [(1, QUESTION)]).withColumn(
            "text", counting_udf("text")
        )
        find_leaks(
            docs,
            benchmark(
                cramped, [(n, generate_text(n, 30)) for n in range(100, 100 + n_items)]
            ),
        )
        return read_count.value

    assert 0 < count_text_reads(40) <= count_text_reads(8)


def test_empty_tables(spark, cramped):
    assert values(find_leaks(documents(cramped, []), benchmark(cramped))) == []
    assert values(find_leaks(documents(spark, []), benchmark(spark))) == []
    assert drop_contaminated(
        documents(spark, ROWS), benchmark(spark).limit(0)
    ).count() == len(ROWS)


@settings(deadline=None)
@given(*[st.lists(st.integers(0, 3), max_size=14)] * 2)
def test_alignment_matches_smith_waterman(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, j in np.ndindex(len(item), len(passage)):
        diagonal = scores[i, j] + (MATCH if item[i] == passage[j] else -MISMATCH)
        scores[i + 1, j + 1] = max(
            0, diagonal, scores[i, j + 1] - GAP, scores[i + 1, j] - GAP
        )
    best_score, item_end, passage_end = align(np.array(item), np.array(passage))
    assert best_score == scores.max() == scores[item_end, passage_end]


def test_query_flags_documents_containing_benchmark_items(spark, medium_dir):
    items = [text for (text,) in read_table_rows(medium_dir, "benchmark", "text")]
    docs = read_table_rows(medium_dir, "documents", "doc_id", "text")
    verbatim_ids = {
        doc_id for doc_id, text in docs if any(item in text for item in items)
    }
    results = values(
        benchmark_contamination(spark, medium_dir), "doc_id", "contaminated"
    )
    flagged_ids = {doc_id for doc_id, contaminated in results if contaminated}
    assert len(results) == len(docs)
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(verbatim_ids)
    )


def test_query_reports_each_leak_with_score_and_span(spark, tmp_path):
    prefix = " ".join(QUESTION.split()[:24])
    texts = [
        f"{generate_text(0, 10)} {prefix} {generate_text(1, 10)} {BENCHMARK_ITEMS[1][1]}",
        generate_text(2, 50),
        None,
    ]
    docs = [(doc_id, text, None, "web", 0) for doc_id, text in enumerate(texts)]
    for table, rows in {
        "documents": docs,
        "benchmark": [*BENCHMARK_ITEMS, (None, QUESTION)],
    }.items():
        pq.write_table(
            create_arrow_table(rows, CORPUS_SCHEMAS[table]),
            table_path(str(tmp_path), table),
        )
    assert values(benchmark_contamination(spark, str(tmp_path))) == [
        (0, True, 3, 101, 1.0, "101:1.0:44:74,:0.8:10:34,100:0.8:10:34"),
        (1, False, 0, None, 0.0, ""),
        (2, False, 0, None, 0.0, ""),
    ]
