"""Document-level language model scores: a subword lattice likelihood and a word-level baseline.

Each distinct word in the corpus is counted and scored once. Scores of the most frequent words are
broadcast for a map-side lookup, so only occurrences of rare words are shuffled and none of those
can be a hot key. Long words, such as URLs or sentences in scripts without spaces, are keyed by
their digest to bound the size of the broadcast and shuffled records.
"""

import math
from collections import Counter
from collections.abc import Iterator
from hashlib import sha256
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretally.llm.batches import derive_columns, map_batches, share, slice_batches
from caretally.llm.expressions import select_corpus
from caretally.llm.lattice import PieceModel
from caretally.sources.parquet import stage

# Limits for the broadcast lookup table: maximum number of words and maximum key size in bytes.
FREQUENT_WORDS = 300_000
KEY_BYTES = 64
COUNTER_WORDS = 500_000
LATTICE_BYTES = 1 << 16

_SUM_COLUMNS = ("n_known", "log_count", "log_prob")


def score_documents(
    docs: DataFrame,
    vocabulary: PieceModel,
    held_out: Column | None = None,
    em_steps: int = 2,
) -> DataFrame:
    """Score every row, training on the rows where ``held_out`` is false or null.

    Texts are split on ASCII whitespace, with A to Z lower-cased and one end token appended.
    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability with add-one smoothing) and ``score``
    (log10 probability summed over all subword segmentations). ``em_steps`` is the number of EM
    iterations that fit the vocabulary's scores to all training words; 0 leaves them unchanged.

    A null or empty text has only the end token. Duplicate rows are each counted and scored,
    regardless of id. Texts are never truncated, and words of any length are scored exactly, one
    window at a time. Without training data, ``base_score`` is 0 and the vocabulary is unchanged.
    """
    is_held_out = (
        F.lit(False) if held_out is None else F.coalesce(held_out, F.lit(False))
    )
    texts_df = select_corpus(docs, is_held_out.alias("held_out"))
    word_counts_df = stage(
        map_batches(texts_df, _count_words, "word binary, seen long, trained long")
        .groupBy("word")
        .agg(F.sum("seen").alias("seen"), F.sum("trained").alias("trained"))
    )
    train_words_df = word_counts_df.filter("trained > 0")
    n_train_docs = texts_df.filter("NOT held_out").count()
    word_tokens, word_types = train_words_df.agg(F.sum("trained"), F.count("*")).first()
    train_tokens = (word_tokens or 0) + n_train_docs
    log_total = math.log10(train_tokens + word_types + (n_train_docs > 0) + 1)

    model = vocabulary
    for _ in range(em_steps):
        model = vocabulary.adapted(
            _expected_piece_counts(train_words_df, model), n_train_docs
        )
    return _sum_over_words(texts_df, _score_words(word_counts_df, model)).select(
        "doc_id",
        "held_out",
        (F.col("n_words") + 1).alias("n_tokens"),
        (F.col("n_known").cast("long") + int(n_train_docs > 0)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (
            F.col("log_count")
            + math.log10(n_train_docs + 1)
            - (F.col("n_words") + 1) * log_total
        ).alias("base_score"),
        ((F.col("log_prob") + float(model.end_log_prob)) / math.log(10)).alias("score"),
    )


def _split_words(texts: pa.Array) -> Iterator[list[bytes]]:
    return (text.lower().split() for text in texts.cast(pa.large_binary()).to_pylist())


def _keys(words: list[bytes]) -> list[bytes]:
    """Return each word's lookup key: the word itself, or a space-prefixed digest if it is long.

    Words never contain spaces, so a digest key cannot collide with a word.
    """
    if max(map(len, words), default=0) <= KEY_BYTES:
        return words
    return [
        word if len(word) <= KEY_BYTES else b" " + sha256(word).digest()
        for word in words
    ]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    word_counts = Counter()
    held_out_counts = Counter()

    def flush() -> list:
        counts = np.fromiter(word_counts.values(), np.int64)
        held_out = np.fromiter(
            map(held_out_counts.get, word_counts, repeat(0)), np.int64
        )
        columns = [list(word_counts), counts, counts - held_out]
        word_counts.clear()
        held_out_counts.clear()
        return columns

    for batch in slice_batches(batches, "text"):
        for words, is_held_out in zip(
            _split_words(batch["text"]), batch["held_out"].to_pylist()
        ):
            word_counts.update(words)
            if is_held_out:
                held_out_counts.update(words)
        if len(word_counts) > COUNTER_WORDS:
            yield flush()
    yield flush()


def _expected_piece_counts(words: DataFrame, model: PieceModel) -> np.ndarray:
    model_bc = share(words.sparkSession, model)

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        counts = np.zeros(len(model_bc.value.pieces))
        for batch in slice_batches(batches, "word", LATTICE_BYTES):
            counts += model_bc.value.expected_counts(
                batch["word"], batch["trained"].to_numpy()
            )
        yield [np.flatnonzero(counts), counts[counts > 0]]

    partial_df = map_batches(
        words.select("word", "trained"), run_e_step, "piece long, uses double"
    )
    piece_ids, piece_counts = partial_df.groupBy("piece").sum("uses").toArrow().columns
    return np.bincount(piece_ids.to_numpy(), piece_counts.to_numpy(), len(model.pieces))


def _score_words(words: DataFrame, model: PieceModel) -> DataFrame:
    model_bc = share(words.sparkSession, model)
    word_stats_df = words.select(
        "word",
        "seen",
        F.signum("trained").alias("n_known"),
        F.log10(F.col("trained") + 1).alias("log_count"),
    )
    return stage(
        derive_columns(
            word_stats_df,
            "word",
            lambda batch: [
                _keys(batch.to_pylist()),
                model_bc.value.word_log_probs(batch),
            ],
            "key binary, log_prob double",
            LATTICE_BYTES,
        )
    )


def _sum_over_words(texts_df: DataFrame, words: DataFrame) -> DataFrame:
    """Replace each row's text with ``n_words`` and the sums of ``_SUM_COLUMNS`` over its words."""
    top_words = _most_frequent_words(words).toArrow()
    key_to_index = {
        key: index for index, key in enumerate(top_words["key"].to_pylist())
    }
    values = np.column_stack([top_words[name].to_numpy() for name in _SUM_COLUMNS])
    lookup_bc = texts_df.sparkSession.sparkContext.broadcast((key_to_index, values))

    def sum_frequent_words(texts: pa.Array) -> list:
        index_by_key, word_values = lookup_bc.value
        word_counts, sums, rare_keys = [], [], []
        for keys in map(_keys, _split_words(texts)):
            indices = np.fromiter(
                map(index_by_key.get, keys, repeat(-1)), np.int64, len(keys)
            )
            word_counts.append(len(keys))
            sums.append(word_values.take(indices[indices >= 0], axis=0).sum(axis=0))
            rare_keys.append([keys[i] for i in np.flatnonzero(indices < 0).tolist()])
        return [word_counts, *np.array(sums).T, rare_keys]

    schema = f"n_words long, {', '.join(f'{name} double' for name in _SUM_COLUMNS)}, rare array<binary>"
    frequent_sums_df = derive_columns(texts_df, "text", sum_frequent_words, schema)
    # Materialize so that the generated row ids stay stable across task retries.
    staged_df = stage(
        frequent_sums_df.withColumn("row", F.monotonically_increasing_id())
    )
    rare_sums_df = (
        staged_df.select("row", F.explode("rare").alias("key"))
        .join(words, "key")
        .groupBy("row")
        .agg(*(F.sum(name).alias(f"rare_{name}") for name in _SUM_COLUMNS))
    )
    totals = {
        name: F.col(name) + F.coalesce(f"rare_{name}", F.lit(0.0))
        for name in _SUM_COLUMNS
    }
    return staged_df.drop("rare").join(rare_sums_df, "row", "left").withColumns(totals)


def _most_frequent_words(words: DataFrame) -> DataFrame:
    """Return at most ``FREQUENT_WORDS`` top words, using a cutoff from a histogram of counts."""
    log_bucket = F.floor(4 * F.log2("seen"))
    total = 0
    for bucket, bucket_size in sorted(
        words.groupBy(log_bucket).count().collect(), reverse=True
    ):
        total += bucket_size
        if total > FREQUENT_WORDS:
            return words.filter(log_bucket > bucket)
    return words
