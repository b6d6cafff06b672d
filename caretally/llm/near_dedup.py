"""Near-duplicate detection with HyperMinHash, verified against full shingle sets.

Documents that match on a band of registers share an LSH bucket. Buckets can be huge, so candidate
pairs are never materialized. The first pass, linear in the number of documents, compares each
document within two small blocks of likely matches, which connects most of each duplicate cluster.
The second pass compares the remaining unconnected documents in each bucket, block by block. Both
passes estimate similarity from the sketches first and shuffle a text only if it is a likely match.
Texts with identical word sequences are deduplicated by SHA-256 beforehand, so only one is compared.
"""

from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretally.llm import tiles
from caretally.llm.batches import derive_columns, map_batches
from caretally.llm.components import connected_components
from caretally.llm.expressions import select_corpus
from caretally.llm.hyperminhash import BUCKETS, REGISTER_BYTES, shingle_hashes, sketch
from caretally.llm.lookups import lookup_join, skewed_join
from caretally.llm.selection import filter_documents
from caretally.llm.tiles import TILE_SCHEMA, TILE_KEY, SimilarityConfig
from caretally.operators.partitioning import repartition_evenly
from caretally.sources.parquet import stage

# Target bytes of text per block. Each text counts as at least MIN_TEXT_BYTES.
BLOCK_BYTES = 1 << 20
MIN_TEXT_BYTES = 1 << 12
# Sketch-only blocks carry no text, so they hold this many times as many documents.
SKETCH_BLOCKS = 16


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (its minimum id) and ``kept`` per row.

    Texts are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than the
    shingle size yields a single shingle of all its words. A null or blank text has no shingles and
    matches nothing. A row with a null id also matches nothing and gets a null component. Rows that
    share an id are treated as one document with several texts. Texts are never truncated.
    """
    texts = select_corpus(docs).withColumn("text", F.col("text").cast("binary"))
    weighted = texts.withColumn(
        "weight", F.greatest(F.length("text"), F.lit(MIN_TEXT_BYTES))
    )
    sketch_schema = "n_shingles long, digest binary, sketch binary"
    sketched = stage(
        derive_columns(
            weighted, "text", partial(_sketch_texts, similarity), sketch_schema
        )
    )

    eligible = sketched.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    duplicate_digests = _find_duplicate_digests(eligible)
    distinct_texts = lookup_join(eligible, duplicate_digests, "digest", "left").filter(
        "original IS NULL OR original = doc_id"
    )
    members = _bucket_members(distinct_texts, similarity)
    candidates = _Candidates(members, distinct_texts, texts, similarity)
    initial_components = connected_components(
        candidates.links(_build_leader_tiles(members))
    )
    unresolved = candidates.without_loners(
        _unresolved_bucket_members(_labelled(members, initial_components))
    )
    unresolved = candidates.without_strangers(unresolved)
    edges = (
        lookup_join(eligible, duplicate_digests, "digest")
        .select("doc_id", "original")
        .union(initial_components)
        .union(candidates.links(_build_bucket_tiles(unresolved)))
    )
    labelled = _labelled(
        sketched.select("doc_id", "n_shingles"), connected_components(edges)
    )
    return labelled.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, with all its columns."""
    return filter_documents(docs, find_near_duplicates(docs, similarity))


def _words(texts: pa.Array) -> Iterator[list[bytes]]:
    return (text.lower().split() for text in texts.to_pylist())


def _sketch_texts(similarity: SimilarityConfig, texts: pa.Array) -> list:
    def sketch_words(words: list[bytes]) -> tuple:
        hashes = shingle_hashes(words, similarity.shingle_words)
        return len(hashes), sha256(b" ".join(words)).digest(), sketch(hashes)

    return list(
        zip(
            *(
                sketch_words(words) if words else (0, None, None)
                for words in _words(texts)
            )
        )
    )


def _hash_shingles(similarity: SimilarityConfig, texts: pa.Array) -> list:
    shingle_size = similarity.shingle_words
    return [
        [shingle_hashes(words, shingle_size).view("int64") for words in _words(texts)]
    ]


def _find_duplicate_digests(sketched: DataFrame) -> DataFrame:
    """Return each digest shared by multiple documents, with their minimum id as ``original``."""
    id_ranges = sketched.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.max("doc_id").alias("latest")
    )
    return stage(id_ranges.filter("original < latest").drop("latest"))


def _labelled(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = lookup_join(rows, components, "doc_id", "left")
    return joined.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def _bucket_members(sketched: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per document and shared LSH bucket; ``leader`` is the bucket's minimum id."""
    band_bytes = REGISTER_BYTES * similarity.band_width
    band_indices = F.sequence(F.lit(0), F.lit(BUCKETS // similarity.band_width - 1))
    registers = F.substring("sketch", F.col("band") * band_bytes + 1, band_bytes)
    bands = sketched.withColumn("band", F.explode(band_indices)).select(
        F.xxhash64("band", registers).alias("bucket"), "band", "doc_id", "weight"
    )
    shared_buckets = (
        bands.groupBy("bucket")
        .agg(F.min("doc_id").alias("leader"), F.count("*").alias("members"))
        .filter("members > 1")
    )
    return stage(skewed_join(bands, stage(shared_buckets.drop("members")), "bucket"))


def _block_count(weight: Column, scale: int = 1) -> Column:
    return F.ceil(weight / (scale * BLOCK_BYTES))


def _build_leader_tiles(members: DataFrame) -> DataFrame:
    """Assign each document to one block for each of the two leaders it shares the most bands with.

    A document with only one leader is hashed into that leader's blocks twice, which connects the
    blocks of a large cluster.
    """
    ranked_leaders = F.sort_array(
        F.collect_list(F.struct(-F.col("count"), "leader"))
    ).leader
    top_leaders = F.array(
        ranked_leaders[0], F.coalesce(F.get(ranked_leaders, 1), ranked_leaders[0])
    )
    assignments = stage(
        members.groupBy("doc_id", "weight", "leader")
        .count()
        .groupBy("doc_id", "weight")
        .agg(top_leaders.alias("favourites"))
        .select(
            "doc_id", "weight", F.posexplode("favourites").alias("choice", "bucket")
        )
    )
    block_counts = assignments.groupBy("bucket").agg(
        _block_count(F.sum("weight")).alias("blocks")
    )
    block = F.pmod(F.xxhash64("doc_id", "choice"), F.coalesce("blocks", F.lit(1)))
    return lookup_join(
        assignments, stage(block_counts.filter("blocks > 1")), "bucket", "left"
    ).select(
        "bucket",
        block.alias("low_block"),
        block.alias("high_block"),
        F.lit(None).cast("int").alias("band"),
        block.alias("block"),
        "doc_id",
        F.col("doc_id").alias("component_id"),
    )


def _unresolved_bucket_members(members: DataFrame) -> DataFrame:
    """Return members of multi-component buckets, with ``total`` weight and ``largest`` component."""
    members = members.select("bucket", "band", "doc_id", "weight", "component_id")
    buckets = (
        members.groupBy("bucket", "component_id")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("bucket")
        .agg(
            F.sum("weight").alias("total"),
            F.max(F.struct("weight", "component_id")).alias("largest"),
        )
        .filter("largest.weight < total")
    )
    return stage(lookup_join(members, stage(buckets), "bucket"))


def _is_oversized_bucket() -> Column:
    return F.col("total") > 2 * BLOCK_BYTES


def _weight_outside_largest() -> Column:
    return F.col("total") - F.col("largest.weight")


def _build_bucket_tiles(unresolved: DataFrame, scale: int = 1) -> DataFrame:
    """Build tiles covering every pair in a bucket, except pairs within its largest component.

    A small bucket is a single tile. An oversized bucket is split into blocks, with the largest
    component's blocks numbered last, and each of the remaining blocks is paired with every block.
    ``scale`` multiplies the block size.
    """
    in_largest = _is_oversized_bucket() & (
        F.col("component_id") == F.col("largest.component_id")
    )
    other_blocks = F.when(
        _is_oversized_bucket(), _block_count(_weight_outside_largest(), scale)
    ).otherwise(1)
    largest_blocks = F.when(
        _is_oversized_bucket(), _block_count(F.col("largest.weight"), scale)
    ).otherwise(0)
    doc_hash = F.xxhash64("doc_id")
    block = F.when(
        in_largest, other_blocks + F.pmod(doc_hash, largest_blocks)
    ).otherwise(F.pmod(doc_hash, other_blocks))
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(in_largest, other_blocks).otherwise(other_blocks + largest_blocks) - 1,
    )
    paired = unresolved.select(
        "*", block.alias("block"), F.explode(paired_blocks).alias("opposite")
    )
    return paired.select(
        "bucket",
        F.least("block", "opposite").alias("low_block"),
        F.greatest("block", "opposite").alias("high_block"),
        "band",
        "block",
        "doc_id",
        "component_id",
    )


def _by_tile(rows: DataFrame, payload: DataFrame) -> DataFrame:
    joined = rows.join(payload.repartition("doc_id").distinct(), "doc_id")
    projected = joined.select(*rows.columns, *payload.drop("doc_id").columns)
    # Sort deterministically so that a retried task produces the same edges.
    return repartition_evenly(projected, *TILE_KEY).sortWithinPartitions(
        *TILE_KEY, "doc_id"
    )


class _Candidates:
    """Sketches and texts of the documents that share a bucket, staged once for both passes."""

    def __init__(
        self,
        members: DataFrame,
        sketched: DataFrame,
        texts: DataFrame,
        similarity: SimilarityConfig,
    ) -> None:
        doc_ids = stage(members.select("doc_id").distinct())
        sketches = sketched.select("doc_id", "n_shingles", "sketch")
        self._sketches = stage(lookup_join(sketches, doc_ids, "doc_id", "left_semi"))
        self._texts = stage(lookup_join(texts, doc_ids, "doc_id", "left_semi"))
        self._similarity = similarity

    def links(self, tiled: DataFrame) -> DataFrame:
        """Return verified near-duplicate edges between components that share a tile."""
        confirm = partial(tiles.confirm, similarity=self._similarity)
        with_texts = _by_tile(self._promising(tiled), self._texts)
        return map_batches(with_texts, confirm, "high long, low long")

    def without_strangers(self, unresolved: DataFrame) -> DataFrame:
        """Prefilter buckets with very many components by comparing only sketches, in large tiles.

        Only documents with a likely match in the bucket proceed to the smaller full-text tiles.
        """
        needs_prefilter = _weight_outside_largest() > 2 * BLOCK_BYTES
        to_prefilter = unresolved.filter(needs_prefilter)
        if to_prefilter.isEmpty():
            return unresolved
        likely_matches = self._promising(
            _build_bucket_tiles(to_prefilter, SKETCH_BLOCKS)
        ).select("bucket", "doc_id")
        filtered = to_prefilter.join(
            stage(likely_matches), ["bucket", "doc_id"], "left_semi"
        )
        return _unresolved_bucket_members(
            unresolved.filter(~needs_prefilter).unionByName(filtered)
        )

    def without_loners(self, unresolved: DataFrame) -> DataFrame:
        """Prune documents from oversized buckets when they provably cannot add an edge there.

        Pages generated from one template inflate buckets without being near duplicates. A document
        is kept only if the fraction of its shingles that also occur in other components of
        oversized buckets meets the similarity threshold.
        """
        oversized_members = stage(
            unresolved.filter(_is_oversized_bucket())
            .select("doc_id", "component_id")
            .distinct()
        )
        if oversized_members.isEmpty():
            return unresolved
        shingle_sets = derive_columns(
            lookup_join(self._texts, oversized_members, "doc_id"),
            "text",
            partial(_hash_shingles, self._similarity),
            "shingles array<long>",
        )
        doc_shingles = stage(
            shingle_sets.select(
                "doc_id", "component_id", F.size("shingles").alias("size"), "shingles"
            ).withColumn("shingles", F.explode("shingles"))
        )
        shared_shingles = (
            doc_shingles.groupBy("shingles")
            .agg((F.min("component_id") < F.max("component_id")).alias("is_shared"))
            .filter("is_shared")
        )
        threshold = self._similarity.ratio
        scaled_min_overlap = F.col("size").cast("long") * threshold.numerator
        candidate_docs = (
            lookup_join(doc_shingles, stage(shared_shingles), "shingles", "left_semi")
            .groupBy("doc_id", "size")
            .count()
            .filter(F.col("count") * threshold.denominator >= scaled_min_overlap)
            .select("doc_id", F.lit(True).alias("is_hopeful"))
            .distinct()
        )
        flagged = lookup_join(unresolved, stage(candidate_docs), "doc_id", "left")
        return _unresolved_bucket_members(
            flagged.filter(~_is_oversized_bucket() | F.col("is_hopeful"))
        )

    def _promising(self, tiled: DataFrame) -> DataFrame:
        screen = partial(tiles.screen, similarity=self._similarity)
        assignments = tiled.repartition("doc_id").distinct()
        return map_batches(_by_tile(assignments, self._sketches), screen, TILE_SCHEMA)
