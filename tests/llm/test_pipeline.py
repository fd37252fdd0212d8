"""End-to-end tests for the five-stage pipeline. The texts and the credential are synthetic."""

import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    sort_rows,
    generate_text,
    with_edge_case_rows,
)
from tests.support.results import values
from tests.support.tables import create_arrow_table
from tillworks.llm.encoders import vocabulary_path
from tillworks.llm.tables import CORPUS_SCHEMAS
from tillworks.sources.tables import table_path

STORY = generate_text(0, 300)
QUESTION = generate_text(1, 30)
NOTES = generate_text(2, 80)


def write_corpus(data_dir, rows) -> str:
    tables = {
        "documents": [(*row, None, "web", 0) for row in rows],
        "benchmark": [(1, QUESTION)],
    }
    for table, table_rows in tables.items():
        pq.write_table(
            create_arrow_table(table_rows, CORPUS_SCHEMAS[table]),
            table_path(str(data_dir), table),
        )
    return str(data_dir)


def test_pipeline_applies_all_stages(spark, tmp_path):
    rejected_texts = [
        STORY.upper(),
        STORY,
        apply_random_edits(STORY, 0, 2),
        f"{generate_text(3, 80)} {QUESTION}",
    ]
    rows = with_edge_case_rows(
        [STORY, *rejected_texts, f"{NOTES} password: made-up-for-this-test"]
    )
    expected = [rows[0], (rows[5][0], f"{NOTES} password: [SECRET]"), *rows[-3:-1]]

    unpacked = []
    packed_df = corpus_pipeline.run_pipeline(spark, write_corpus(tmp_path, rows))
    for *_, doc_id, start, token_ids in values(
        packed_df, "sequence_id", "offset", "doc_id", "start", "ids"
    ):
        unpacked += [(doc_id, [])] * (start == 0)
        unpacked[-1][1].extend(np.frombuffer(token_ids, "<u4").tolist())
    tokenizer = Tokenizer.from_file(vocabulary_path("word_bpe_49k.json"))
    assert sort_rows(unpacked) == sort_rows(
        (doc_id, [*tokenizer.encode(text).ids, 1]) for doc_id, text in expected
    )


def test_masking_preserves_edge_case_rows_and_recomputes_n_chars(spark):
    rows = with_edge_case_rows([STORY, NOTES])
    docs = documents(spark, rows).selectExpr("*", "0L AS n_chars")
    masked_df = corpus_pipeline.mask_secrets(spark, docs, "")
    expected = sort_rows(
        (doc_id, text, None if text is None else len(text)) for doc_id, text in rows
    )
    assert values(masked_df, "doc_id", "text", "n_chars") == expected


def test_masking_does_not_add_columns(spark):
    docs = documents(spark, [(1, NOTES)])
    assert corpus_pipeline.mask_secrets(spark, docs, "").columns == docs.columns


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert values(corpus_pipeline.run_pipeline(spark, write_corpus(tmp_path, []))) == []
