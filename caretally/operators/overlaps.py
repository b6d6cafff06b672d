"""Merges overlapping date ranges into islands (the gaps-and-islands problem).

Within each key, ranges are ordered by ``start`` (nulls last) and ``tiebreak``. A range starts a new
island if it is the first or starts after every preceding ``end``. Ranges with a null start share
one unnumbered island, except for one that is the key's first range. An inverted range (one that
ends before it starts) covers no days, so it is the only member of any island that it starts.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from caretally.operators.hot_keys import HotKeys, Transform
from caretally.operators.joins import join_null_safe
from caretally.operators.partitioning import repartition_evenly

START = "start"
END = "end"
TIEBREAK = "tiebreak"
POSITION = "position"
ISLAND = "island"
EPISODE_START = "merged_start_date"
EPISODE_END = "merged_end_date"


def first_range_value(column: Column | str) -> Column:
    """Aggregate to the value from the group's first range, even if it is null."""
    return F.min_by(column, POSITION)


def last_range_value(column: Column | str) -> Column:
    """Aggregate to the value from the group's last range, even if it is null."""
    return F.max_by(column, POSITION)


def merge_overlaps(
    ranges_df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Column],
    hot_keys: HotKeys,
    *,
    split_by: Sequence[str] = (),
    numbered: bool = False,
    lists: Sequence[str] = (),
    expand: Transform | None = None,
) -> DataFrame:
    """Merge overlapping ranges into one row per key and island, with the given aggregates.

    Args:
        ranges_df: Rows with the keys, ``start``, a non-null ``end`` and a unique ``tiebreak``.
        keys: Only ranges with the same keys are merged. Must include the ``hot_keys`` column.
        measures: Aggregate expressions by output name. They may order by ``position``.
        hot_keys: Skewed keys whose ranges must not be sorted in a single task.
        split_by: Columns that split an island into several rows without changing its boundaries.
        numbered: Whether to add ``island``, the zero-based index of each island within its key.
        lists: Non-null string columns to concatenate with commas, in range order. For hot keys,
            values are concatenated per day in parallel, and one task combines the partial results.
        expand: Optional transform that expands each row of ``ranges_df`` into several ranges. The
            rows must have the ``hot_keys`` column. It runs after the shuffle, so each input row
            is shuffled only once.
    """
    group_cols = [*keys, *split_by, ISLAND]
    agg_exprs = [aggregate.alias(name) for name, aggregate in measures.items()]
    output_cols = [*(group_cols if numbered else group_cols[:-1]), *measures, *lists]

    def merge_sorted(df: DataFrame) -> DataFrame:
        grouped = _label_islands_sequentially(df, keys).groupBy(*group_cols)
        return _aggregate_with_lists(grouped, lists, *agg_exprs).select(*output_cols)

    def merge_by_day(df: DataFrame) -> DataFrame:
        labelled_df = _label_islands_by_day(df, keys)
        labelled_df = (
            _rank_island_labels(labelled_df, keys) if numbered else labelled_df
        )
        # A struct join key is null-safe and avoids reshuffling the concatenated lists.
        labelled_df = labelled_df.withColumn("group", F.struct(*group_cols))
        islands_df = labelled_df.groupBy("group", *group_cols).agg(*agg_exprs)
        if lists:
            daily_df = _aggregate_with_lists(labelled_df.groupBy("group", START), lists)
            positioned_df = daily_df.withColumn(
                POSITION, F.struct(F.isnull(START), START)
            )
            islands_df = _aggregate_with_lists(
                positioned_df.groupBy("group"), lists
            ).join(islands_df, "group", "left")
        return islands_df.select(*output_cols)

    if expand is None:
        return hot_keys.route(ranges_df, usual=merge_sorted, hot=merge_by_day)
    return hot_keys.route(
        ranges_df,
        usual=lambda df: merge_sorted(expand(repartition_evenly(df, hot_keys.column))),
        hot=lambda df: merge_by_day(expand(df)),
    )


def _aggregate_with_lists(
    grouped: GroupedData, lists: Sequence[str], *measures: Column
) -> DataFrame:
    """Aggregate each group and concatenate its ``lists`` columns in ``position`` order."""
    if not lists:
        return grouped.agg(*measures)
    entries = F.sort_array(F.collect_list(F.struct(POSITION, *lists))).alias("entries")
    concatenated = {name: F.array_join(F.col("entries")[name], ", ") for name in lists}
    return grouped.agg(*measures, entries).withColumns(concatenated).drop("entries")


def _label_islands_sequentially(ranges_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Number the islands in a single pass over each key's sorted ranges."""
    window = Window.partitionBy(*keys).orderBy(F.asc_nulls_last(START), TIEBREAK)
    prev_max_end = F.max(END).over(window.rowsBetween(Window.unboundedPreceding, -1))
    island_count = F.count_if("opens").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    # "opens" is null exactly when a range has a null start and is not the key's first.
    return ranges_df.withColumns(
        {
            POSITION: F.row_number().over(window),
            "opens": prev_max_end.isNull() | (F.col(START) > prev_max_end),
        }
    ).withColumn(
        ISLAND, F.when(F.col("opens").isNotNull(), (island_count - 1).cast("int"))
    )


def _label_islands_by_day(ranges_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Assign labels that sort in island order, using a window over one row per start date.

    For each start date, the first non-inverted range and all ranges after it share an island.
    Only the inverted ranges before it can form singleton islands, and only if no range with an
    earlier start overlaps that date.
    """
    is_not_inverted = F.col(START).isNull() | (F.col(END) >= F.col(START))
    daily_df = ranges_df.groupBy(*keys, START).agg(
        F.max(END).alias(END),
        F.min(F.when(is_not_inverted, F.col(TIEBREAK))).alias(TIEBREAK),
    )
    daily_df = _label_islands_sequentially(daily_df, keys).select(
        *keys, START, "opens", ISLAND, F.col(TIEBREAK).alias("first_cover")
    )

    tiebreak = F.col(TIEBREAK)
    first_cover = F.col("first_cover")
    is_singleton = F.col("opens") & (first_cover.isNull() | (tiebreak < first_cover))
    is_numbered = F.col(START).isNotNull() | (
        F.col("opens") & (tiebreak == first_cover)
    )
    label = F.struct(
        ISLAND,
        (~is_singleton).alias("shared"),
        F.when(is_singleton, tiebreak).alias("own"),
    )
    return join_null_safe(ranges_df, daily_df, [*keys, START], "left").withColumns(
        {ISLAND: F.when(is_numbered, label), POSITION: F.struct(START, TIEBREAK)}
    )


def _rank_island_labels(labelled_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace each island label with its rank within its day plus the earlier days' island count.

    One window processes a row per day, and the other only the islands that start on the same day.
    """
    labelled_df = labelled_df.withColumnRenamed(ISLAND, "label")
    labels_df = (
        labelled_df.filter("label IS NOT NULL").select(*keys, "label").distinct()
    )
    labels_df = labels_df.withColumn("opening", F.col("label")[ISLAND])
    day_keys = [*keys, "opening"]
    running_total = F.sum("count").over(Window.partitionBy(*keys).orderBy("opening"))
    offsets_df = (
        labels_df.groupBy(*day_keys)
        .count()
        .select(*day_keys, (running_total - F.col("count")).alias("earlier"))
    )
    rank = (
        F.col("earlier")
        + F.row_number().over(Window.partitionBy(*day_keys).orderBy("label"))
        - 1
    )
    ranks_df = join_null_safe(labels_df, offsets_df, day_keys, "left").select(
        *keys, "label", rank.cast("int").alias(ISLAND)
    )
    return join_null_safe(labelled_df, ranks_df, [*keys, "label"], "left")
