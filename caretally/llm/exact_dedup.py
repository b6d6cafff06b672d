"""Exact deduplication of batches against immutable snapshots.

Texts are duplicates if they are byte-identical after ASCII lower-casing. A snapshot indexes the
digests of an immutable table and has one binary fuse filter per shard. A batch's digests are
pre-filtered with these, and only the positives are joined with the index. Duplicates within the
batch are found by a separate aggregation. A digest match only identifies candidates: texts are then
fetched and compared for those candidates alone.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretally.llm.expressions import select_corpus, ascii_lower
from caretally.llm.fuse_filter import FuseFilter
from caretally.llm.lookups import lookup_join
from caretally.llm.selection import filter_documents
from caretally.operators.joins import union_all
from caretally.sources.folders import Folder
from caretally.sources.parquet import read_stored_table, stage, write_table

KEYS_PER_SHARD = 500_000


@dataclass(frozen=True)
class Snapshot:
    """An immutable set of documents with its digest index and fuse filters."""

    docs: DataFrame
    index: DataFrame
    filters: DataFrame

    @classmethod
    def create(cls, docs: DataFrame, matched: DataFrame, path: str) -> "Snapshot":
        """Index the documents retained by ``match_batch`` in a new folder. No text is copied."""
        canonical_digests = (
            matched.filter("doc_id = keep_id").select("digest", "doc_id").distinct()
        )
        index = write_table(canonical_digests, path, "index")
        num_shards = max(1, math.ceil(index.count() / KEYS_PER_SHARD))
        filters = (
            _assign_shards(index, num_shards)
            .select("shard", "key")
            .groupBy("shard")
            .applyInArrow(
                _build_filter,
                "shard long, seed long, segment_length long, slots binary",
            )
        )
        return cls(docs, index, write_table(filters, path, "filters"))

    @classmethod
    def open(cls, docs: DataFrame, path: str) -> "Snapshot":
        """Load the snapshot that ``create`` wrote for these documents."""
        spark = docs.sparkSession
        return cls(
            docs,
            read_stored_table(spark, path, "index"),
            read_stored_table(spark, path, "filters"),
        )

    def screen(self, digests: DataFrame) -> DataFrame:
        """Filter distinct digests to those in the snapshot, with a ~0.4% false positive rate."""
        num_shards = max(1, self.filters.count())
        # A batch can be far larger than the snapshot, so salt each shard and replicate its filter.
        num_salts = max(1, math.ceil(digests.count() / num_shards / KEYS_PER_SHARD))
        salted_digests = _assign_shards(digests, num_shards).withColumn(
            "part", F.pmod(F.hash("digest"), num_salts)
        )
        filters = self.filters.withColumn(
            "part", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
        )
        return (
            salted_digests.groupBy("shard", "part")
            .cogroup(filters.groupBy("shard", "part"))
            .applyInArrow(_probe_filter, "digest binary")
        )


def match_batch(batch: DataFrame, snapshots: Sequence[Snapshot] = ()) -> DataFrame:
    """Return ``doc_id``, ``digest`` and ``keep_id`` (the canonical document) for each batch row.

    The canonical document is a matching snapshot document if one exists, otherwise the matching
    batch document with the largest id.
    """
    digests = stage(
        select_corpus(batch).select(
            "doc_id", digest_of(ascii_lower("text")).alias("digest")
        )
    )
    digest_counts = stage(digests.groupBy("digest").count())
    snapshot_matches = [
        stage(
            lookup_join(
                snapshot.index,
                stage(snapshot.screen(digest_counts)),
                "digest",
                "left_semi",
            )
        )
        for snapshot in snapshots
    ]
    candidates = stage(
        union_all([digest_counts.filter("count > 1"), *snapshot_matches])
        .select("digest")
        .distinct()
    )
    batch_texts = _fetch_texts(
        batch, lookup_join(digests, candidates, "digest", "left_semi")
    )
    snapshot_texts = [
        _fetch_texts(snapshot.docs, matches)
        for snapshot, matches in zip(snapshots, snapshot_matches)
    ]
    candidate_texts = union_all(
        df.withColumn("is_stored", F.lit(df is not batch_texts))
        for df in [batch_texts, *snapshot_texts]
    )
    # Grouping by text verifies byte equality. Partial aggregation shrinks hot keys pre-shuffle.
    keep_id = F.coalesce(
        F.max(F.when(F.col("is_stored"), F.col("doc_id"))), F.max("doc_id")
    )
    text_groups = stage(
        candidate_texts.groupBy("digest", "text").agg(keep_id.alias("keep_id"))
    )
    digest_groups = stage(
        text_groups.groupBy("digest").agg(
            F.max("keep_id").alias("keep_id"), (F.count("*") > 1).alias("collides")
        )
    )
    joined = lookup_join(digests, digest_groups, "digest", "left")
    matched = joined.filter("collides IS NOT TRUE")
    if not digest_groups.filter("collides").isEmpty():
        collisions = lookup_join(
            batch_texts, digest_groups.filter("collides"), "digest", "left_semi"
        )
        matched = union_all([matched, collisions.join(text_groups, ["digest", "text"])])
    return matched.select(
        "doc_id", "digest", F.coalesce("keep_id", "doc_id").alias("keep_id")
    )


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` (SHA-256) per row.

    Each duplicate group keeps its largest id, so the upper half of the ids becomes the snapshot and
    the lower half is matched against it. Null and empty texts are equal, and there is no length
    limit. Repeated rows each count towards the group size and get the same result. A null id ranks
    lowest and is kept only if no duplicate has a non-null id.
    """
    median_id = (
        select_corpus(docs).agg(F.percentile_approx("doc_id", 0.5, 100)).first()[0]
    )
    is_upper = F.col("doc_id") > (median_id or 0)
    upper_docs = docs.filter(is_upper)
    lower_docs = docs.filter(~is_upper | F.col("doc_id").isNull())
    upper_matched = match_batch(upper_docs)
    snapshot = Snapshot.create(
        upper_docs, upper_matched, Folder.scratch(docs.sparkSession).path
    )
    matched = stage(upper_matched.union(match_batch(lower_docs, [snapshot])))
    keep_id_bytes = F.concat_ws("", "keep_id").cast("binary")
    keyed = matched.withColumn("group", F.concat("digest", keep_id_bytes))
    group_sizes = stage(keyed.groupBy("group").count().filter("count > 1"))
    return lookup_join(keyed, group_sizes, "group", "left").select(
        "doc_id",
        "keep_id",
        F.coalesce("count", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one row per group of duplicate texts, preserving all columns."""
    return filter_documents(docs, find_exact_duplicates(docs))


def digest_of(lowercased_text: Column) -> Column:
    """Return the binary SHA-256 digest used as the index key of a lower-cased text."""
    return F.unhex(F.sha2(lowercased_text, 256))


def _fetch_texts(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    doc_ids = stage(candidates.select("doc_id").distinct())
    texts = lookup_join(select_corpus(docs), doc_ids, "doc_id", "left_semi").withColumn(
        "text", ascii_lower("text")
    )
    return texts.withColumn("digest", digest_of(F.col("text")))


def _assign_shards(digests: DataFrame, num_shards: int) -> DataFrame:
    key = F.xxhash64("digest")
    return digests.select(
        "digest", key.alias("key"), F.pmod(key, num_shards).alias("shard")
    )


def _build_filter(keys: pa.Table) -> pa.Table:
    fuse_filter = FuseFilter.build(keys["key"].to_numpy())
    return pa.table(
        {
            "shard": keys["shard"][:1],
            "seed": [fuse_filter.seed],
            "segment_length": [fuse_filter.segment_length],
            "slots": [fuse_filter.slots.tobytes()],
        }
    )


def _probe_filter(digests: pa.Table, filters: pa.Table) -> pa.Table:
    is_candidate = np.zeros(len(digests), bool)
    for row in filters.to_pylist():
        fuse_filter = FuseFilter(
            row["seed"], row["segment_length"], np.frombuffer(row["slots"], np.uint8)
        )
        is_candidate |= fuse_filter.may_hold(digests["key"].to_numpy())
    return digests.select(["digest"]).filter(is_candidate)
