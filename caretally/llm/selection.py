"""Filters documents using the results of deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretally.llm.lookups import lookup_join
from caretally.sources.parquet import stage


def filter_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is marked ``kept``, preserving all columns.

    ``decisions`` must have one row per row of ``docs``. Rows that share an id (including null) are
    retained if any of them is marked ``kept``, and are then deduplicated by text.
    """
    dropped_or_duplicate_ids = stage(
        decisions.groupBy("doc_id")
        .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("rows"))
        .filter("NOT kept OR rows > 1")
    )
    keyed_docs = docs.select("doc_id", F.struct("*").alias("document"))
    unique_id_docs = lookup_join(
        keyed_docs, dropped_or_duplicate_ids, "doc_id", "left_anti"
    ).select("document.*")
    duplicate_ids = dropped_or_duplicate_ids.filter("kept")
    if duplicate_ids.isEmpty():
        return unique_id_docs
    duplicate_id_docs = lookup_join(
        keyed_docs, duplicate_ids, "doc_id", "left_semi"
    ).select("document.*")
    return unique_id_docs.union(duplicate_id_docs.dropDuplicates(["doc_id", "text"]))
