"""Read a table whose Parquet files have conflicting column types (schema drift).

Exporters infer types from the data: whole minutes become integers, a date becomes a timestamp, and
an all-null column gets an arbitrary type. Spark applies one file's schema to all files and fails on
those that differ. This module groups files by their column types and scans each group separately.
"""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally.operators.joins import union_all
from caretally.sources.footers import FILE, list_files, read_columns
from caretally.sources.schemas import quoted

METADATA = "_metadata"

# Within each of these groups, a union widens the types implicitly.
_TYPE_FAMILIES = (
    {"tinyint", "smallint", "int", "bigint", "float", "double"},
    {"date", "timestamp_ntz", "timestamp"},
)


def stored_type(name: str) -> Column:
    """Return a column's type from a ``read_columns`` row, or null if the file lacks the column."""
    return F.try_element_at("columns", F.lit(name))


def read_by_layout(
    spark: SparkSession,
    path: str,
    declared_types: Mapping[str, str],
    merge_schema: bool = False,
) -> DataFrame:
    """Read all files, selecting ``_metadata`` explicitly because a union would drop it.

    A layout is a file's types for the columns in ``declared_types``, whose keys are lower case.
    Conflicting columns are widened to a common numeric or datetime type, or else cast to string.
    Each scan takes explicit file paths, so the driver holds them as it does for any file listing.
    """
    layout = F.to_json(F.array(*map(stored_type, declared_types)))
    files_by_layout = defaultdict(list)
    for types, file in (
        read_columns(list_files(spark, path)).select(layout, FILE).collect()
    ):
        files_by_layout[types].append(file)
    reader = spark.read.options(basePath=path, mergeSchema=merge_schema)
    layout_dfs = [
        reader.parquet(*files) for _, files in sorted(files_by_layout.items())
    ]

    types_by_column = defaultdict(set)
    for df in layout_dfs:
        for name, sql_type in df.dtypes:
            types_by_column[name.lower()].add(sql_type)

    def reconcile_type(name: str) -> Column:
        column = F.col(quoted(name))
        types = types_by_column[name.lower()]
        can_widen = declared_types.get(name.lower()) != "string" and any(
            map(types.issubset, _TYPE_FAMILIES)
        )
        return (
            column
            if len(types) == 1 or can_widen
            else column.cast("string").alias(name)
        )

    return union_all(
        df.select(*map(reconcile_type, df.columns), METADATA) for df in layout_dfs
    )
