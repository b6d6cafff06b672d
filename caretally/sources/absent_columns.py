"""Find Parquet files with missing columns, in a single scan on any Spark-readable file system.

Spark fills a missing column with its default value if the schema defines one. Each column is given
a sentinel default, and the scan keeps only rows containing a sentinel. With predicate pushdown,
complete files are skipped based on their footer statistics, without reading any rows. Only
TIMESTAMP_NTZ and legacy INT96 timestamp columns prevent this and force the columns to be read.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from operator import or_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from caretally.sources.schemas import quoted

# For each type, a SQL literal near the upper bound of its range.
_SENTINELS = {
    "string": "'\U0010ffff'",
    "date": "DATE'9999-12-30'",
    "timestamp": "TIMESTAMP'9999-12-30 00:00:00Z'",
    "timestamp_ntz": "TIMESTAMP_NTZ'9999-12-30 00:00:00'",
    "int": "2147483646",
    "bigint": "9223372036854775806L",
    "float": "3.4E38F",
    "double": "1.7E308D",
}


def find_suspect_files(
    spark: SparkSession, path: str, fields: Sequence[StructField]
) -> Iterator[str]:
    """Return the sorted paths of non-empty files that may be missing one of the given columns.

    False positives include files that actually contain a sentinel, and all files if a column's type
    has no sentinel. The caller must therefore check each file's schema. Paths are fetched lazily.
    """
    files_df = (
        read_sentinel_rows(spark, path, fields).select("_metadata.file_path").distinct()
    )
    return (
        unquote(file) for (file,) in files_df.orderBy("file_path").toLocalIterator()
    )


def read_sentinel_rows(
    spark: SparkSession, path: str, fields: Sequence[StructField]
) -> DataFrame:
    """Read the rows in which any of the given columns may have defaulted to its sentinel."""
    df = spark.read.schema(
        StructType([_with_sentinel_default(field) for field in fields])
    ).parquet(path)
    return df.filter(reduce(or_, map(_may_be_sentinel, fields), F.lit(False)))


def _with_sentinel_default(field: StructField) -> StructField:
    sentinel = _SENTINELS.get(field.dataType.simpleString())
    defaults = (
        {"EXISTS_DEFAULT": sentinel, "CURRENT_DEFAULT": sentinel} if sentinel else {}
    )
    return StructField(field.name, field.dataType, metadata=defaults)


def _may_be_sentinel(field: StructField) -> Column:
    sentinel = _SENTINELS.get(field.dataType.simpleString())
    return F.col(quoted(field.name)) == F.expr(sentinel) if sentinel else F.lit(True)
