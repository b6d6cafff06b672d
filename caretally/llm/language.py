"""Language identification by compression: predict the language whose PPM model needs fewest bits."""

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caretally.llm.batches import to_byte_buffer, limit_batch_size, map_batches, share
from caretally.llm.expressions import select_corpus, clean_text
from caretally.llm.lookups import lookup_join
from caretally.llm.ppm import MAX_ORDER, SYMBOL_BITS, ContextTree, iter_ngram_windows
from caretally.sources.parquet import stage

log = logging.getLogger(__name__)

UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """One PPM context tree per language, with contexts of up to ``order`` bytes."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each full text under each language's model."""
        bits = np.zeros((len(texts), len(self.trees)))
        for ngrams, offsets in iter_ngram_windows(*to_byte_buffer(texts), self.order):
            encoded = pa.array(ngrams).dictionary_encode()
            unique_ngrams = encoded.dictionary.to_numpy()
            indices = encoded.indices.to_numpy()
            non_empty = np.flatnonzero(np.diff(offsets))
            for lang_idx, tree in enumerate(self.trees.values()):
                byte_costs = tree.code_lengths(unique_ngrams).take(indices)
                bits[non_empty, lang_idx] += np.add.reduceat(
                    byte_costs, offsets[non_empty]
                )
        return bits

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return a struct of ``lang_pred``, ``score`` and ``bits_per_byte`` for each text."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        bits_per_byte = np.full(len(texts), np.nan)
        if self.trees:
            has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
                zero_copy_only=False
            )
            bits = self.code_lengths(texts)[has_letter]
            min_bits = bits.min(axis=1)
            languages[has_letter] = np.array(list(self.trees), object)[
                bits.argmin(axis=1)
            ]
            scores[has_letter] = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
            bits_per_byte[has_letter] = (
                min_bits / pc.binary_length(texts).to_numpy()[has_letter]
            )
        return pa.StructArray.from_arrays(
            [
                pa.array(languages, pa.string()),
                scores,
                pa.array(bits_per_byte, from_pandas=True),
            ],
            ["lang_pred", "score", "bits_per_byte"],
        )


def fit_language_model(
    labelled_df: DataFrame,
    order: int = 4,
    documents_per_language: int = 3_000,
    bytes_per_language: int = 16 << 20,
) -> LanguageModel:
    """Train a model on the rows with a non-null ``lang`` and non-empty text.

    Each language uses at most ``documents_per_language`` full texts, sampled by a hash of their
    id, and sampling stops once it reaches ``bytes_per_language``. N-grams are not pruned, so only
    the sample size bounds the model size. If there are no usable rows, this logs a warning and
    returns a model with no languages.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 0 and {MAX_ORDER}, not {order}")

    def count_max_order_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for ngrams, _ in iter_ngram_windows(*to_byte_buffer(texts), order):
                    unique_ngrams, counts = np.unique(ngrams, return_counts=True)
                    yield [
                        pa.repeat(language, len(unique_ngrams)),
                        unique_ngrams,
                        counts,
                    ]

    sample_df = _sample_per_language(
        labelled_df, documents_per_language, bytes_per_language
    )
    masks = [(1 << SYMBOL_BITS * length) - 1 for length in range(1, order + 2)]
    suffixes = F.array_distinct(
        F.array(*(F.col("gram").bitwiseAND(mask) for mask in masks))
    )
    ngram_counts = (
        map_batches(
            sample_df, count_max_order_ngrams, "lang string, gram long, seen long"
        )
        .select("lang", F.explode(suffixes).alias("gram"), "seen")
        .groupBy("lang", "gram")
        .agg(F.sum("seen").alias("seen"))
        .toArrow()
        .sort_by("gram")
    )
    trees = {}
    for language in sorted(ngram_counts["lang"].unique().to_pylist()):
        group = ngram_counts.filter(pc.equal(ngram_counts["lang"], language))
        trees[language] = ContextTree(
            group["gram"].to_numpy(), group["seen"].to_numpy()
        )
    if not trees:
        log.warning("No text has a language label, so every text will be undetermined")
    return LanguageModel(order, trees)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``bits_per_byte`` for each row's full text.

    ``score`` is the language's posterior under a uniform prior; ties are broken by language name.
    A text that is null or has no letters gets ``und``, score 0 and null ``bits_per_byte``, as does
    every text if the model has no languages. Duplicate rows and null ids are preserved.
    """
    prediction = _predict_language_column(docs.sparkSession, model).alias("found")
    return docs.select("doc_id", prediction).select("doc_id", "found.*")


def filter_by_language_confidence(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Keep the rows whose language is identified with high confidence, preserving all columns.

    This drops ``und``, texts that are ambiguous between two languages, and texts that even the
    best-matching model cannot compress, such as those in an unknown script.
    """
    pred = _predict_language_column(docs.sparkSession, model)
    return docs.where(
        (pred.score >= min_score) & (pred.bits_per_byte <= max_bits_per_byte)
    )


def _predict_language_column(spark: SparkSession, model: LanguageModel) -> Column:
    limit_batch_size(spark)
    broadcast_model = share(spark, model)

    @F.arrow_udf("lang_pred string, score double, bits_per_byte double")
    def predict_language(texts: pa.Array) -> pa.Array:
        return broadcast_model.value.predict(texts)

    return predict_language(clean_text())


def _sample_per_language(
    labelled_df: DataFrame, max_docs: int, byte_budget: int
) -> DataFrame:
    """Sample 1 to ``max_docs`` texts per language, pre-filtering rows to keep ranking cheap."""
    rand = F.pmod(
        F.xxhash64(F.coalesce("doc_id", F.xxhash64("text"))), F.lit(1 << 52)
    ) / (1 << 52)
    valid_df = labelled_df.where("lang IS NOT NULL AND octet_length(text) > 0")
    docs = select_corpus(valid_df, F.col("lang").cast("string")).withColumn("lot", rand)
    stats_df = docs.groupBy("lang").agg(
        F.count("*").alias("total"), F.min("lot").alias("lowest")
    )
    window = Window.partitionBy("lang").orderBy("lot", "text")
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    prior_bytes = F.sum(F.octet_length("text")).over(preceding_rows)
    return (
        lookup_join(docs, stage(stats_df), "lang")
        .where((F.col("lot") - F.col("lowest")) * F.col("total") <= 1.1 * max_docs)
        .withColumns(
            {"place": F.row_number().over(window), "earlier": F.zeroifnull(prior_bytes)}
        )
        .where((F.col("place") <= max_docs) & (F.col("earlier") < byte_budget))
        .select("lang", "text")
    )
