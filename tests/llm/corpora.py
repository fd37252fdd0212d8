"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.tables import create_df
from tillworks.sources.tables import table_path

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two words\x1cjoined only",
    "null\0byte and 😀 émoji ß İ ΣΑΣ é",
    "ha " * 300,
    "x" * 5000,
    "same line\nsame line\n \n \nsame line\r\nsame line",
]

# Column names that the operators use themselves.
CONFLICTING_COLUMNS = (
    "doc row block start end size spans result part parts node count score kept failures measures"
    " n_words leaks secrets statistics label kind value ids offset"
).split()


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame of (doc_id, text) rows, with extra columns to expose name collisions."""
    docs = create_df(spark, "doc_id bigint, text string", rows)
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def with_edge_case_rows(texts: list[str]) -> list[tuple[int | None, str | None]]:
    """Assign ids to ``texts`` and the edge cases; add a duplicate row, duplicate id and null ids."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS], start=-3))
    return [
        *rows,
        rows[0],
        (rows[1][0], generate_text(1001, 60)),
        (None, generate_text(1002, 60)),
        (None, None),
    ]


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(word(rng.randrange(vocabulary)) for _ in range(n_words))


def word(word_id: int) -> str:
    return "".join(
        "ba de fi go ku lé mo na pu ri".split()[int(digit)] for digit in str(word_id)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    """Apply ``n_edits`` random word substitutions, insertions or deletions to the text."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        new_word = word(rng.randrange(10**5, 10**6))
        words[pos : pos + 1] = rng.choice([[new_word], [new_word, words[pos]], []])
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(table_path(data_dir, table_name), columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching the order returned by ``values``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
