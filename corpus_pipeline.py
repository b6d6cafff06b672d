"""Build a sequence packing plan from raw documents: filter by language, deduplicate, pack.

Each stage takes the Spark session, the previous stage's output and the data directory.
All stages except the last preserve the input schema.

Texts are never truncated. Columns other than ``doc_id``, ``text`` and ``lang`` are passed through
unchanged, regardless of their names and values. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from caretally.llm.exact_dedup import drop_exact_duplicates
from caretally.llm.language import fit_language_model, filter_by_language_confidence
from caretally.llm.near_dedup import drop_near_duplicates
from caretally.llm.packing import build_packing_plan
from caretally.llm.tokenization import WORD_VOCABULARY, get_vocabulary_path
from caretally.sources.parquet import read_stored_table, stage


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are confidently classified as one of the corpus's labelled languages.

    A text is dropped if it is null, has no letters, ties between two languages or is not compressed
    by any language's model. Duplicate rows and rows with no label or ID are scored like any others.
    If the corpus has no labels, this emits a warning and drops all documents.
    """
    return filter_by_language_confidence(docs, fit_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text match, keeping the one with the largest ID.

    Null and empty texts compare equal, null IDs rank lowest, and duplicate rows are kept at most
    once. Rows that share an ID, including null, count as one document and are all kept if any is.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate documents, keeping the one with the smallest ID in each cluster.

    Documents match if they share at least 80% of their five-word shingles. Rows with a null or
    blank text or a null ID never match and are kept. Duplicate rows are kept at most once.
    """
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens.

    Longer texts are split into chunks, and a null or empty text yields only its end token. Duplicate
    rows are each packed. Chunks of equal length are packed in ID order, nulls last.
    """
    return build_packing_plan(docs, get_vocabulary_path(WORD_VOCABULARY))


STAGES = [
    ("language_id", filter_by_language),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_stored_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
