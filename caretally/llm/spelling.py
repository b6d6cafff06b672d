"""Groups spelling variants by mapping each word to a much more frequent word at edit distance 1.

Candidate pairs are found by blocking: two such words are identical outside any window that contains
the edit. Each word gets an entry for each half of its positions, both as is and as the shorter word
of a pair, and words that match outside the window form a block. The window of an oversized block is
halved repeatedly until the block is small enough or the window is one letter wide, at which point
the alphabet bounds the block size. Blocks are never truncated. Each task searches complete blocks
with the bit-sliced index from ``letter_index``.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretally.llm.batches import map_batches
from caretally.llm.expressions import select_corpus, ascii_lower
from caretally.llm.letter_index import find_one_edit_neighbours
from caretally.llm.lookups import lookup_join, skewed_join
from caretally.operators.joins import union_all
from caretally.operators.partitioning import repartition_evenly
from caretally.sources.parquet import stage

LETTERS = r"A-Za-z\u00C0-\u00FF"
MIN_WORD_LENGTH = 5

# Blocks with more words than this are split. Like INDEX_WORDS, this only affects performance.
BLOCK_WORDS = 2048
# Small blocks are indexed together in batches of roughly this many words.
INDEX_WORDS = 512


def extract_words(docs: DataFrame, min_length: int = MIN_WORD_LENGTH) -> DataFrame:
    """Return one (``doc_id``, ``word``) row per run of at least ``min_length`` Latin-1 letters.

    Only ASCII letters are lowercased. Texts are not truncated, null or empty texts produce no rows,
    and duplicate input rows are not deduplicated.
    """
    matches = F.regexp_extract_all(
        "text", F.lit(f"[{LETTERS}]{{{max(min_length, 1)},}}"), 0
    )
    return (
        select_corpus(docs)
        .select("doc_id", F.explode(matches).alias("run"))
        .select("doc_id", ascii_lower("run").alias("word"))
    )


def count_words(
    words: DataFrame, min_length: int = MIN_WORD_LENGTH, min_count: int = 3
) -> DataFrame:
    """Return each ``word`` and its count ``n``, filtered by ``min_length`` and ``min_count``."""
    filtered_words = words.select("word").filter(F.length("word") >= min_length)
    return (
        filtered_words.groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min_count)
    )


def group_variants(vocabulary: DataFrame, dominance: float = 2) -> DataFrame:
    """Map each distinct ``word``, with count ``n``, to the spelling that it is a variant of.

    Two words are neighbors if they differ by exactly one code point insertion, deletion or
    substitution. ``n_near`` is the number of neighbors. ``form`` is the most frequent neighbor, with
    ties broken by ascending code point order, provided its count ``form_n`` is at least
    ``dominance`` times ``n``. Otherwise both are null. ``root`` is the last word in the chain of
    ``form`` links, or the word itself if it has no ``form``.

    Words may have any length. Counts of duplicate words are summed. Rows with a null or empty word
    or without a positive count are dropped, as are extra columns. Empty input gives empty output.
    """
    if dominance <= 1:
        raise ValueError(
            f"dominance must be above 1 so that forms cannot loop, not {dominance}"
        )
    valid_counts = vocabulary.select("word", F.col("n").cast("long")).filter(
        "word != '' AND n > 0"
    )
    words = stage(valid_counts.groupBy("word").agg(F.sum("n").alias("n")))
    candidate = F.struct(
        (-F.col("near_n")).alias("rarity"), F.col("near").alias("word")
    )
    neighbors = _find_neighbors_in_blocks(_assign_bounded_blocks(words)).select(
        "word", "n_near", candidate.alias("rival")
    )
    candidate_count = -F.col("rival.rarity")
    is_dominant = candidate_count >= dominance * F.col("n")
    forms = stage(
        union_all([words, neighbors])
        .groupBy("word")
        .agg(
            F.max("n").alias("n"),
            F.sum("n_near").alias("n_near"),
            F.min("rival").alias("rival"),
        )
        .select(
            "word",
            F.when(is_dominant, F.col("rival.word")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_dominant, candidate_count).alias("form_n"),
        )
    )
    return forms.join(_resolve_roots(forms), "word", "left").select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def _assign_bounded_blocks(words: DataFrame) -> DataFrame:
    """Assign words to blocks so each neighbor pair shares a block whose window covers its edit."""
    entries = words.withColumn("is_short", F.explode(F.lit([False, True]))).withColumns(
        {"start": F.lit(0), "width": F.length("word") + F.col("is_short").cast("int")}
    )
    finalized_dfs = []
    while True:
        entries = _split_windows(entries)
        # A hash collision may split a block unnecessarily, which does not affect correctness.
        block_sizes = entries.filter("width > 1").groupBy("block_hash").count()
        oversized_blocks = stage(block_sizes.filter(F.col("count") > BLOCK_WORDS))
        if oversized_blocks.isEmpty():
            return union_all([*finalized_dfs, entries])
        flagged_entries = lookup_join(entries, oversized_blocks, "block_hash", "left")
        needs_split = F.isnotnull("count") & (F.col("width") > 1)
        finalized_dfs.append(flagged_entries.filter(~needs_split))
        entries = stage(
            flagged_entries.filter(needs_split).drop("count", "block", "block_hash")
        )


def _split_windows(entries: DataFrame) -> DataFrame:
    """Split each window in half and add a ``block`` key of its position and surrounding letters."""
    halves_sql = (
        "stack(2, start, width DIV 2, start + width DIV 2, width - width DIV 2)"
    )
    prefix_suffix_sql = (
        "left(word, start), substr(word, start + width + 1 - int(is_short))"
    )
    return (
        entries.withColumn("start", F.col("start").cast("long"))
        .selectExpr("word", "n", "is_short", f"{halves_sql} AS (start, width)")
        .filter("width > 0")
        .withColumns({name: F.col(name).cast("int") for name in ("start", "width")})
        .withColumn(
            "block", F.expr(f"concat_ws(' ', width, start, {prefix_suffix_sql})")
        )
        .withColumn("block_hash", F.xxhash64("block"))
    )


def _find_neighbors_in_blocks(entries: DataFrame) -> DataFrame:
    """For each entry with neighbors in its block, return their count and the most frequent one."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for rows, block_ids in _group_blocks_for_indexing(batches):
            is_short = rows["is_short"].to_numpy(zero_copy_only=False)
            width = rows["width"][0].as_py()
            counts, first_neighbors = find_one_edit_neighbours(
                rows["window"].to_pylist(), is_short, block_ids, width
            )
            matched_indices = np.flatnonzero(counts)
            top_neighbors = rows.select(["word", "n"]).take(
                first_neighbors[matched_indices]
            )
            yield [
                rows["word"].take(matched_indices),
                counts[matched_indices],
                *top_neighbors.columns,
            ]

    window = F.expr("substr(word, start + 1, width + 1)").alias("window")
    sorted_entries = (
        repartition_evenly(
            entries.select("block", "word", "n", "is_short", "start", "width"), "block"
        )
        .sortWithinPartitions("block", F.desc("n"), "word")
        .select("block", "word", "n", "is_short", "width", window)
    )
    return map_batches(
        sorted_entries,
        search_partition,
        "word string, n_near long, near string, near_n long",
    )


def _group_blocks_for_indexing(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield groups of complete, equal-width blocks with each row's block id, skipping singletons."""
    for rows in _rebatch_by_block(batches):
        block_ids = rows["block"].dictionary_encode().indices.to_numpy()
        in_multirow_block = np.bincount(block_ids)[block_ids] > 1
        rows = rows.filter(in_multirow_block)
        _, block_starts, block_ids = np.unique(
            block_ids[in_multirow_block], return_index=True, return_inverse=True
        )
        is_group_start = (
            np.diff(block_starts[block_ids] // INDEX_WORDS, prepend=-1) != 0
        )
        is_group_start |= np.diff(rows["width"].to_numpy(), prepend=0) != 0
        for start, stop in pairwise([*np.flatnonzero(is_group_start), len(rows)]):
            yield rows[start:stop], block_ids[start:stop] - block_ids[start]


def _rebatch_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that no block spans two batches."""
    carryover: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*carryover, batch])
        last_block_start = pc.index(rows["block"], rows["block"][-1]).as_py()
        carryover = [rows[last_block_start:]]
        yield rows[:last_block_start]
    yield from carryover


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each word that has a ``form``.

    Uses pointer jumping, so each self-join doubles the number of links followed.
    """
    links = forms.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        joined = skewed_join(links, links.toDF("root", "further"), "root", "left")
        root_changed = F.isnotnull("further").alias("moved")
        joined = stage(
            joined.select(
                "word", F.coalesce("further", "root").alias("root"), root_changed
            )
        )
        links = joined.drop("moved")
        if joined.filter("moved").isEmpty():
            return links
