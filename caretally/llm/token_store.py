"""Sharded storage for a tokenized corpus, supporting full reads, random access and search.

``shards.parquet`` holds one Zstandard-compressed file per shard. Its single row has the shard's
wavelet matrix, the ids and lengths of its documents, and its offset within its partition, a range of
document ids written by one task. ``parts.parquet`` holds each partition's start offset in the corpus
and is written last. Spark's own writer commits the files, so any file system works and task retries
do not produce duplicates.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally.llm.batches import (
    from_byte_buffer,
    map_batches,
    lengths_to_offsets,
    share,
    slice_batches,
)
from caretally.llm.chunks import ChunkEncoder
from caretally.llm.expressions import select_corpus, clean_text
from caretally.llm.tokenization import (
    ENCODING_SLICE_BYTES,
    build_library_encoder,
    flatten_with_end_id,
)
from caretally.llm.wavelet import WaveletMatrix
from caretally.operators.partitioning import shuffle_partitions
from caretally.sources.parquet import write_table, table_path

_SHARD_SCHEMA = (
    "part int, start_in_part long, n_tokens long, doc_ids array<long>, lengths array<long>, "
    "matrix binary"
)
_PART_SCHEMA = "part int, part_start long"


@dataclass(frozen=True)
class _Shard:
    start: int
    doc_ids: pa.Array
    offsets: np.ndarray
    matrix: WaveletMatrix


class TokenStore:
    """The token ids of a corpus, in ascending order of ``doc_id``. Positions are zero-based."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        shards_df = spark.read.schema(_SHARD_SCHEMA).parquet(table_path(path, "shards"))
        parts_df = spark.read.schema(_PART_SCHEMA).parquet(table_path(path, "parts"))
        # Safe to broadcast: there is one row per shuffle partition of the writing job.
        self._shards = shards_df.join(F.broadcast(parts_df), "part").withColumn(
            "start", F.col("part_start") + F.col("start_in_part")
        )

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        tokenizer_path: str,
        end_id: int,
        shard_tokens: int = 1 << 22,
    ) -> "TokenStore":
        """Encode every text, append ``end_id``, and write a new store. Fails if one already exists.

        A shard is filled with whole documents until it reaches ``shard_tokens``; only the last shard
        of a partition can have fewer. A null or empty text is stored as just the end id. Null ids
        sort first, and rows with duplicate ids are ordered by text hash. Texts are never split, so
        a long one can grow its shard beyond ``shard_tokens``.
        """
        if shard_tokens < 1:
            raise ValueError(f"shard_tokens must be positive, not {shard_tokens}")
        spark = docs.sparkSession
        encoder = share(spark, build_library_encoder(tokenizer_path))

        def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            partition_id = TaskContext.get().partitionId()
            tokens_written = 0
            for doc_ids, lengths, ids in _build_shards(
                batches, encoder.value, end_id, shard_tokens
            ):
                matrix = WaveletMatrix.build(np.frombuffer(ids, "<u4"))
                row = (
                    partition_id,
                    tokens_written,
                    matrix.length,
                    doc_ids,
                    lengths,
                    matrix.to_bytes(),
                )
                yield [[value] for value in row]
                tokens_written += matrix.length

        sort_keys = "doc_id", "tie"
        sorted_df = (
            select_corpus(docs, F.xxhash64(clean_text()).alias("tie"))
            .repartitionByRange(shuffle_partitions(docs), *sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        shards_path = table_path(path, "shards")
        writer = map_batches(sorted_df, encode_partition, _SHARD_SCHEMA).write
        writer.option("maxRecordsPerFile", 1).parquet(shards_path, compression="zstd")
        shards_df = spark.read.schema(_SHARD_SCHEMA).parquet(shards_path)
        part_sizes = dict(sorted(shards_df.groupBy("part").sum("n_tokens").collect()))
        part_starts = list(accumulate(part_sizes.values(), initial=0))[:-1]
        parts_table = pa.table({"part": list(part_sizes), "part_start": part_starts})
        write_table(
            spark.createDataFrame(parts_table, _PART_SCHEMA).coalesce(1), path, "parts"
        )
        return cls(spark, path)

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian 32-bit integers)."""

        def read_shard(shard: _Shard) -> list:
            ids = from_byte_buffer(shard.matrix.decode(), shard.offsets)
            return [
                shard.doc_ids,
                shard.start + shard.offsets[:-1],
                np.diff(shard.offsets),
                ids,
            ]

        return _scan_shards(
            self._shards,
            read_shard,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def tokens_between(self, start: int, stop: int) -> DataFrame:
        """Return ``position`` and ``token`` in ``[start, stop)``, without decoding whole shards."""

        def read_shard(shard: _Shard) -> list:
            positions = np.arange(
                *np.clip(np.array([start, stop]) - shard.start, 0, shard.matrix.length)
            )
            return [shard.start + positions, shard.matrix.access(positions)]

        overlaps = (F.col("start") < stop) & (
            F.col("start") + F.col("n_tokens") > start
        )
        return _scan_shards(
            self._shards.filter(overlaps), read_shard, "position long, token long"
        )

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Return each given ``token`` and its ``count`` in the corpus, using the rank directories."""
        distinct_tokens = sorted(set(tokens))

        def read_shard(shard: _Shard) -> list:
            return [
                distinct_tokens,
                [shard.matrix.count(token) for token in distinct_tokens],
            ]

        shard_counts_df = _scan_shards(
            self._shards, read_shard, "token long, count long"
        )
        return shard_counts_df.groupBy("token").agg(F.sum("count").alias("count"))

    def occurrences(self, token: int) -> DataFrame:
        """Return each ``position`` of a token, with its ``doc_id`` and ``offset`` in that document."""

        def read_shard(shard: _Shard) -> list:
            positions = shard.matrix.occurrences(token)
            doc_indices = shard.offsets.searchsorted(positions, "right") - 1
            return [
                shard.start + positions,
                shard.doc_ids.take(doc_indices),
                positions - shard.offsets[doc_indices],
            ]

        return _scan_shards(
            self._shards, read_shard, "position long, doc_id long, offset long"
        )


def _build_shards(
    batches: Iterator[pa.RecordBatch],
    encoder: ChunkEncoder,
    end_id: int,
    shard_tokens: int,
) -> Iterator[tuple[list, list[int], bytearray]]:
    """Yield each shard's document ids, lengths and token ids, regardless of batch boundaries."""
    doc_ids = []
    lengths = []
    buffer = bytearray()
    remaining = shard_tokens
    for batch in slice_batches(batches, "text", ENCODING_SLICE_BYTES):
        ids, offsets = flatten_with_end_id(encoder.encode(batch["text"]), end_id)
        start = 0
        while start < len(batch):
            stop = min(offsets.searchsorted(offsets[start] + remaining), len(batch))
            doc_ids += batch["doc_id"][start:stop].to_pylist()
            lengths += np.diff(offsets[start : stop + 1]).tolist()
            buffer += ids[offsets[start] : offsets[stop]].data
            remaining -= offsets[stop] - offsets[start]
            start = stop
            if remaining <= 0:
                yield doc_ids, lengths, buffer
                doc_ids = []
                lengths = []
                buffer = bytearray()
                remaining = shard_tokens
    if doc_ids:
        yield doc_ids, lengths, buffer


def _scan_shards(
    shards_df: DataFrame, read_shard: Callable[[_Shard], list], schema: str
) -> DataFrame:
    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for start, doc_ids, lengths, serialized_matrix in zip(*batch.columns):
                offsets = lengths_to_offsets(lengths.values.to_numpy())
                matrix = WaveletMatrix.from_bytes(serialized_matrix.as_buffer())
                yield read_shard(_Shard(start.as_py(), doc_ids.values, offsets, matrix))

    return map_batches(
        shards_df.select("start", "doc_ids", "lengths", "matrix"),
        scan_partition,
        schema,
    )
