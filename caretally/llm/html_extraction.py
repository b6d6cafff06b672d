"""Extracts the main text of web pages using a graphical model over each page's DOM tree."""

from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretally.llm.batches import derive_columns
from caretally.llm.dom import Forest
from caretally.llm.expressions import clean_text
from caretally.llm.page_features import N_FEATURES, extract_features
from caretally.llm.starter_pages import LABEL_ATTRIBUTE, generate_starter_pages
from caretally.llm.tree_model import (
    BOILERPLATE,
    CONTENT,
    FRAME,
    TreeFeatures,
    TreeModel,
)

DEFAULT_TRAINING_PAGES = 2_000
_PAGES_PER_BATCH = 50


def extract_main_text(pages: DataFrame, model: TreeModel) -> DataFrame:
    """Return ``page_id``, ``url``, main ``text`` and ``confidence`` for each row's full ``html``.

    A text run is kept if its content probability exceeds 0.5. Character references are decoded,
    whitespace within a block is collapsed to one space, and blocks are joined in document order
    with a blank line. ``confidence`` is the length-weighted mean posterior of the keep/drop
    decisions.

    Null or empty HTML yields empty text with confidence 1. Malformed HTML is parsed best-effort,
    with no nesting limit. Duplicate rows, null ids and null URLs are processed like any other row.
    """
    html_df = pages.select("page_id", "url", clean_text("html"))

    def extract(html_batch: pa.Array) -> tuple[list[str], np.ndarray]:
        return extract_batch_texts(html_batch.to_pylist(), model)

    return derive_columns(
        html_df, "html", extract, "text string, confidence double", size=1 << 20
    )


def extract_batch_texts(
    pages: list[str], model: TreeModel
) -> tuple[list[str], np.ndarray]:
    """Return the main text and confidence of each page in a small batch."""
    forest = Forest.parse(pages)
    features = extract_features(forest)
    content_probs = model.marginals(features)[:, CONTENT]
    node_to_page = features.trees.tree_of
    content_nodes = np.flatnonzero(
        (content_probs > 0.5) & (features.text_shares > 0)
    ).tolist()
    blocks: list[list[str]] = [[] for _ in pages]
    for (page, _), nodes in groupby(
        content_nodes, lambda node: (node_to_page[node], forest.blocks[node])
    ):
        blocks[page].append(
            " ".join("".join(forest.texts[node] for node in nodes).split())
        )
    uncertainty = np.bincount(
        node_to_page,
        np.minimum(content_probs, 1 - content_probs) * features.text_shares,
    )
    return ["\n\n".join(page_blocks) for page_blocks in blocks], np.minimum(
        1 - uncertainty, 1
    )


def fit_extractor(labelled_pages: DataFrame, max_pages: int = 2_000) -> TreeModel:
    """Train on at most ``max_pages`` labelled pages, sampled by a hash of their ``html``.

    Text counts as content if its nearest enclosing block element with a ``data-label`` is labelled
    ``content``. Rows with null ``html`` are ignored.
    """
    html_df = labelled_pages.filter(F.col("html").isNotNull()).select(
        clean_text("html")
    )
    return _fit_tree_model(
        [row.html for row in html_df.orderBy(F.xxhash64("html")).take(max_pages)]
    )


@cache
def starter_extractor() -> TreeModel:
    """Return the default model, trained on the library's built-in labelled layouts."""
    return _fit_tree_model(generate_starter_pages(DEFAULT_TRAINING_PAGES))


def derive_node_labels(forest: Forest, features: TreeFeatures) -> np.ndarray:
    """Derive each node's training label from the label attributes in the HTML.

    A node with no content in its subtree is ``BOILERPLATE``. Of the remaining nodes, those within
    an element labelled as content are ``CONTENT``, and the rest are ``FRAME``.
    """
    is_content = np.zeros(len(forest.tags) + 1, bool)
    for node, (parent, attributes) in enumerate(zip(forest.parents, forest.attributes)):
        label = attributes.get(LABEL_ATTRIBUTE)
        is_content[node] = is_content[parent] if label is None else label == "content"
    content_counts = features.trees.subtree_sums(
        is_content[:-1] & (features.text_shares > 0)
    )
    is_within_content = features.trees.path_sums(is_content[:-1]) > 0
    return np.select(
        [content_counts == 0, is_within_content], [BOILERPLATE, CONTENT], FRAME
    )


def _fit_tree_model(pages: list[str]) -> TreeModel:
    batches = []
    for start in range(0, len(pages), _PAGES_PER_BATCH):
        forest = Forest.parse(pages[start : start + _PAGES_PER_BATCH])
        features = extract_features(forest)
        batches.append((features, derive_node_labels(forest, features)))
    return TreeModel.fit(batches, N_FEATURES)
