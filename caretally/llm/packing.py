"""Packs documents into fixed-length training sequences, splitting only documents that are too long."""

import math
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretally.llm.batches import (
    from_byte_buffer,
    map_batches,
    lengths_to_offsets,
    share,
    slice_batches,
)
from caretally.llm.bin_search import best_fit_decreasing, improve_packing
from caretally.llm.expressions import select_corpus, with_checksum
from caretally.llm.tokenization import (
    ENCODING_SLICE_BYTES,
    build_library_encoder,
    flatten_with_end_id,
)
from caretally.operators.partitioning import repartition_evenly
from caretally.sources.parquet import stage


def build_packing_plan(
    docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1
) -> DataFrame:
    """Tokenize, split and pack documents, returning pieces with ``ids_crc32`` instead of token ids."""
    return pack(
        with_checksum(tokenize_and_split(docs, tokenizer_path, capacity, end_id)),
        capacity,
    )


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids``, which holds the
    token ids as little-endian uint32. A null or empty text yields one piece containing only
    ``end_id``. Rows are not deduplicated: each yields its own pieces, regardless of its id.
    """
    encoder = share(docs.sparkSession, build_library_encoder(tokenizer_path))

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in slice_batches(batches, "text", ENCODING_SLICE_BYTES):
            token_ids, offsets = flatten_with_end_id(
                encoder.value.encode(batch["text"]), end_id
            )
            piece_counts = -(-np.diff(offsets) // capacity)
            doc_index = np.arange(len(batch)).repeat(piece_counts)
            piece_index = (
                np.arange(len(doc_index)) - lengths_to_offsets(piece_counts)[doc_index]
            )
            boundaries = np.append(
                offsets[doc_index] + piece_index * capacity, len(token_ids)
            )
            doc_ids = batch["doc_id"].take(doc_index)
            yield [
                doc_ids,
                piece_index,
                piece_index * capacity,
                np.diff(boundaries),
                from_byte_buffer(token_ids, boundaries),
            ]

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(select_corpus(docs), tokenize_batches, schema)


def pack(pieces: DataFrame, capacity: int, pieces_per_shard: int = 50_000) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, aiming for the fewest sequences.

    Pieces require ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; other columns are
    passed through. Pieces are hash-partitioned into shards of about ``pieces_per_shard``, so each
    shard reflects the corpus's length distribution. Each shard is packed with best-fit decreasing
    and then improved by swapping pieces. Pieces of equal length are placed in id order, nulls last.
    """
    # Materialize so that the row ids are stable across task retries.
    indexed_pieces = stage(
        pieces.drop("sequence_id", "offset").select(
            F.monotonically_increasing_id().alias("row"), F.struct("*").alias("item")
        )
    )
    num_shards = max(1, math.ceil(indexed_pieces.count() / pieces_per_shard))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [(key, "ascending") for key in ("length", "doc_id", "piece", "row")]
        )
        lengths = shard["length"].to_pylist()
        if shard["length"].null_count or not 0 < lengths[0] <= lengths[-1] <= capacity:
            raise ValueError(f"every piece needs a length from 1 to {capacity}")
        bins = improve_packing(best_fit_decreasing(lengths, capacity), capacity)
        slots = sorted(
            (length, bin_index, end - length)
            for bin_index, items in enumerate(bins)
            for length, end in zip(items, accumulate(items))
        )
        _, bin_indices, offsets = np.array(slots).T
        sequence_ids = bin_indices * num_shards + shard["shard"][0].as_py()
        return pa.table(
            {"row": shard["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    piece_metadata = indexed_pieces.select(
        "row", "item.doc_id", "item.piece", "item.length"
    ).withColumn(
        "shard",
        F.pmod(F.xxhash64(F.coalesce("doc_id", "row"), "piece", "length"), num_shards),
    )
    assignments = (
        repartition_evenly(piece_metadata, "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, "row long, sequence_id long, offset long")
    )
    return indexed_pieces.join(assignments, "row").select(
        "item.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return concatenated ``ids``, ``doc_ids`` and ``lengths`` per ``sequence_id``, in offset order."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
                "ids"
            ),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )
