"""Python worker utilities for size-bounded Arrow batches and broadcast models."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_SIZE = 2 << 20
# No operator processes more at once, so larger batches would only waste JVM and Python memory.
BATCH_BYTES = 7 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batches at ``BATCH_BYTES``, unless a limit is already configured."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated value, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of all the strings' bytes, and each string's offset into it."""
    binary_values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary_values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary_values.offset : binary_values.offset + len(binary_values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the slices of ``data`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split batches so that ``column`` holds at most ``size`` bytes or items, or a single row."""
    for batch in batches:
        values = batch[column]
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        offsets = lengths_to_offsets(length_fn(values).fill_null(0).to_numpy())
        start = 0
        while start < len(batch):
            stop = max(
                start + 1, np.searchsorted(offsets, offsets[start] + size, "right") - 1
            )
            yield batch.slice(start, stop - start)
            start = stop


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    output_ddl: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields lists of columns, cast to the output schema."""
    limit_batch_size(df.sparkSession)
    schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for values in func(batches):
            yield pa.record_batch(list(values), schema=arrow_schema)
        # Python workers are reused, so release this task's buffers before later stages run.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def derive_columns(
    df: DataFrame,
    input_column: str,
    func: Callable[[pa.Array], Sequence],
    output_ddl: str,
    size: int = SLICE_SIZE,
) -> DataFrame:
    """Replace a column with the columns that ``func`` derives from it, one slice at a time."""
    passthrough_schema = df.drop(input_column).schema
    passthrough_columns = passthrough_schema.names

    def transform_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in slice_batches(batches, input_column, size):
            yield [
                *(batch[name] for name in passthrough_columns),
                *func(batch[input_column]),
            ]

    return map_batches(
        df,
        transform_batches,
        f"{passthrough_schema.toNullable().toDDL()}, {output_ddl}",
    )


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size with its code. Each Python worker deserializes it once."""
    return spark.sparkContext.broadcast(_PickledByValue(model))


class _PickledByValue:
    def __init__(self, model: object) -> None:
        self.pickled = cloudpickle.dumps(model)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.pickled,)
