"""Control totals for reconciling a loaded table with its source."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretally.operators.joins import union_all


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, non-null count and exact distinct count per table and column."""
    value_counts = union_all(
        _count_values(df).withColumn("table_name", F.lit(name))
        for name, df in tables.items()
    )
    return value_counts.groupBy("table_name", "column_name").agg(
        F.sum("count").alias("row_count"),
        F.sum(F.when(F.col("filled"), F.col("count")).otherwise(0)).alias(
            "filled_count"
        ),
        F.count_if("filled").alias("distinct_count"),
    )


def _count_values(df: DataFrame) -> DataFrame:
    """Return one row per column and distinct value, with its frequency and a non-null flag.

    Columns of the same type are unpivoted and aggregated together, which is far cheaper than one
    distinct count per column. Each column also gets a zero-count row in case the table is empty.
    """
    column_names_df = df.sparkSession.tvf.explode(F.lit(df.columns))
    count_dfs = [
        column_names_df.select(
            F.col("col").alias("column_name"), F.lit(0).alias("count")
        )
    ]
    for sql_type in sorted({sql_type for _, sql_type in df.dtypes}):
        columns = [name for name, dtype in df.dtypes if dtype == sql_type]
        unpivoted_df = df.unpivot([], columns, "column_name", "value")
        counts = unpivoted_df.groupBy("column_name", "value").count()
        count_dfs.append(
            counts.select("column_name", "count", F.isnotnull("value").alias("filled"))
        )
    return union_all(count_dfs)
