"""Main text extraction from web pages, using a graphical model over the DOM tree.

Each node is labelled content or boilerplate, and an element is content if any descendant text is.
Nodes have their own features, and pairwise potentials link each node to its parent, so short lines
score higher in a prose-heavy container and everything in a menu scores lower. A text node is kept
if its marginal probability of being content, computed by message passing, reaches a threshold.
"""

from collections.abc import Iterator
from difflib import SequenceMatcher
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillworks.llm.arrays import (
    flatten_lists,
    make_list_array,
    list_parent_indices,
    make_struct_array,
)
from tillworks.llm.dom import TEXT_TAG, Node, extract_paragraphs, parse
from tillworks.llm.page_features import NODE_KINDS, PageTrees
from tillworks.llm.page_layouts import select_filler, generate_page
from tillworks.llm.tables import bounded_sample, read_corpus, store
from tillworks.llm.tasks import make_text_udf
from tillworks.llm.tree_model import TreeModel, Forest

BLOCK_SEPARATOR = "\n\n"

# Pages with more nodes are excluded from training to bound memory usage.
MAX_TRAINING_NODES = 2000

_EXAMPLE_TYPE = "struct<parents array<int>, kinds array<int>, features array<float>, on array<boolean>>"


def label_pages(
    pages: DataFrame, max_pages: int = 150, num_layouts: int = 750
) -> DataFrame:
    """Generate training data (``html`` and ``main_text``) from an unlabelled crawl.

    Samples up to ``max_pages`` pages and labels those with exactly one ``article`` from their
    markup. The sampled text is also used to generate about ``num_layouts`` synthetic pages.
    """
    sample = store(
        bounded_sample(pages.select("html").where("html != ''"), max_pages, "html")
    )
    layouts_per_page = -(-num_layouts // max(sample.count(), 1))

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for page in (page for batch in batches for page in batch["html"].to_pylist()):
            nodes = parse(page)
            (article_text,) = _join_selected_text(
                [nodes], PageTrees([nodes]).marked_content()
            )
            if filler := select_filler(
                _blocks(article_text) or list(extract_paragraphs(nodes).values())
            ):
                examples = [
                    generate_page(filler, f"{filler[0]} {i}")
                    for i in range(layouts_per_page)
                ]
                examples += [(page, article_text)] * bool(article_text)
                yield pa.record_batch(
                    list(zip(*examples, strict=True)), ["html", "main_text"]
                )

    return sample.mapInArrow(label_batches, "html string, main_text string")


def train_extractor(labelled_pages: DataFrame, max_pages: int = 1000) -> TreeModel:
    """Fit the model on at most ``max_pages`` rows of ``html`` and ``main_text``.

    ``main_text`` must contain the page's content blocks in order, separated by blank lines.
    """
    sample = bounded_sample(
        store(labelled_pages.select("html", "main_text")), max_pages, "html"
    )
    examples = sample.select(
        make_text_udf(_build_training_examples, _EXAMPLE_TYPE)(
            "html", "main_text"
        ).alias("page")
    )
    table = (
        examples.select("page.*")
        .where(f"size(parents) <= {MAX_TRAINING_NODES}")
        .toArrow()
    )
    # Always include an empty page so the model can be fitted even with no other examples.
    empty_example = pa.Table.from_struct_array(
        _build_training_examples(pa.array([""]), pa.array([""]))
    )
    table = pa.concat_tables([table, empty_example.cast(table.schema)])

    columns = [flatten_lists(column.combine_chunks()) for column in table.columns]
    parents, kinds, features, labels = (
        values.to_numpy(zero_copy_only=False) for values, _ in columns
    )
    offsets = columns[0][1]
    trees = Forest(
        np.where(parents < 0, -1, parents + offsets[list_parent_indices(offsets)]),
        kinds,
        len(NODE_KINDS) + 1,
    )
    return TreeModel.fit(trees, features.reshape(len(parents), -1), labels)


def extract_main_text(
    pages: DataFrame, model: TreeModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``pages`` with a ``text`` column containing the main text of ``html``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by blank lines. Null, empty and contentless pages yield an empty string. Malformed HTML is parsed
    best-effort. Rows are processed independently, and an existing ``text`` column is replaced.
    """

    def extract_batch(column: pa.Array) -> pa.Array:
        parsed_pages = list(map(parse, column.to_pylist()))
        trees = PageTrees(parsed_pages)
        is_content = model.marginals(trees, trees.features()) >= threshold
        return pa.array(_join_selected_text(parsed_pages, is_content), pa.string())

    return pages.withColumn("text", make_text_udf(extract_batch, "string")("html"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article text, dropping boilerplate such as menus, ads and comments."""
    pages = read_corpus(spark, data_dir, "pages")
    extracted = extract_main_text(pages, train_extractor(label_pages(pages)))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def _build_training_examples(pages: pa.Array, main_texts: pa.Array) -> pa.StructArray:
    parsed_pages = list(map(parse, pages.to_pylist()))
    is_content = []
    for nodes, main_text in zip(parsed_pages, main_texts.to_pylist(), strict=True):
        content_blocks = (
            _find_content_blocks(nodes, main_text)
            if len(nodes) <= MAX_TRAINING_NODES
            else ()
        )
        is_content += [
            node.tag == TEXT_TAG and node.block in content_blocks for node in nodes
        ]

    trees = PageTrees(parsed_pages)
    node_counts = np.diff(trees.offsets)
    features = trees.features()
    return make_struct_array(
        parents=make_list_array(
            np.array(
                [node.parent for nodes in parsed_pages for node in nodes], np.int32
            ),
            node_counts,
        ),
        kinds=make_list_array(trees.kinds.astype(np.int32), node_counts),
        features=make_list_array(features.ravel(), node_counts * features.shape[1]),
        on=make_list_array(trees.holds(np.array(is_content)), node_counts),
    )


def _find_content_blocks(nodes: list[Node], main_text: str | None) -> set[int]:
    paragraphs = extract_paragraphs(nodes)
    block_ids = list(paragraphs)
    matcher = SequenceMatcher(
        None, list(paragraphs.values()), _blocks(main_text), autojunk=False
    )
    return {
        block_id
        for start, _, size in matcher.get_matching_blocks()
        for block_id in block_ids[start : start + size]
    }


def _blocks(main_text: str | None) -> list[str]:
    blocks = (
        " ".join(block.split()) for block in (main_text or "").split(BLOCK_SEPARATOR)
    )
    return list(filter(None, blocks))


def _join_selected_text(pages: list[list[Node]], node_mask: np.ndarray) -> list[str]:
    spans = pairwise(np.cumsum([0, *map(len, pages)]))
    return [
        BLOCK_SEPARATOR.join(
            extract_paragraphs(
                list(compress(nodes, node_mask[start:end].tolist()))
            ).values()
        )
        for nodes, (start, end) in zip(pages, spans, strict=True)
    ]
