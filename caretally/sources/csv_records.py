"""Split a large multiline CSV file into records, processing its blocks in parallel.

A task that starts in the middle of such a file cannot tell whether it is inside a quoted field.
Only a line with an odd number of quotes (a "toggle") changes that state, so each block counts its
toggles, and its records for both possible initial states. A running sum over one row per block then
determines whether each line starts a record, and at what position. No task holds more than a block.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caretally.sources.parquet import stage
from caretally.sources.positions import EXPORT_FILE, PLACE_IN_FILE

RECORD, MODIFIED = "record", "file_modified"

_BLOCK_KEYS = [EXPORT_FILE, "block_start"]
_HEADER_POSITION = -1

_OPEN_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:{_OPEN_FIELD_PATTERN}"|[^",\r]*+)'
_REGULAR_LINE_PATTERN = (
    rf"\A(?:{_FIELD_PATTERN},)*+(?:{_FIELD_PATTERN}\r?|{_OPEN_FIELD_PATTERN})\z"
)


def split_records(spark: SparkSession, path: str) -> DataFrame | None:
    """Return each non-header ``record`` as text, with its file, modification time and position.

    Counting quotes is valid only if every quote belongs to a quoted field. Returns None if a quote
    is misplaced or unclosed, or if the files' headers differ.
    """
    lines_df = stage(_read_lines_with_block_counts(spark, path))
    offsets_df = stage(_compute_block_offsets(lines_df))
    lines_df = lines_df.join(offsets_df, _BLOCK_KEYS, "left").withColumns(
        {
            "toggles": F.col("toggles") + F.col("earlier_toggles"),
            PLACE_IN_FILE: F.col("records")
            + F.col("earlier_records")
            + _HEADER_POSITION,
        }
    )
    is_continuation = _is_odd("toggles")
    lines_df = lines_df.filter(is_continuation | F.col("is_filled"))

    requoted_line = F.when(is_continuation, F.concat(F.lit('"'), "line")).otherwise(
        F.col("line")
    )
    is_header = ~is_continuation & (F.col(PLACE_IN_FILE) == _HEADER_POSITION)
    header = F.when(is_header, _strip_carriage_return("line"))
    is_irregular = (
        ~requoted_line.rlike(_REGULAR_LINE_PATTERN)
        | F.col("ends_open")
        | is_header & F.col("toggle")
    )
    if lines_df.agg(F.bool_or(is_irregular) | (F.min(header) != F.max(header))).first()[
        0
    ]:
        return None
    return _assemble_records(lines_df.filter(~is_header))


def _read_lines_with_block_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with the counts of preceding ``toggles`` and ``records`` in their block.

    The ``records`` count is only meaningful for lines that start a record.
    """
    line = F.col("value")
    lines_df = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias(EXPORT_FILE),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("_metadata.file_modification_time").alias(MODIFIED),
        F.monotonically_increasing_id().alias("order"),
        line.alias("line"),
        (~line.isin("", "\r")).alias("is_filled"),
        _is_odd(
            F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
        ).alias("toggle"),
    )
    preceding_window = (
        Window.partitionBy(*_BLOCK_KEYS)
        .orderBy("order")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    count_if_open, count_if_closed = (
        count.over(preceding_window) for count in _record_counts()
    )
    return lines_df.withColumn(
        "toggles", F.count_if("toggle").over(preceding_window)
    ).withColumn(
        "records", F.when(_is_odd("toggles"), count_if_open).otherwise(count_if_closed)
    )


def _compute_block_offsets(lines_df: DataFrame) -> DataFrame:
    """Compute each block's toggle and record offsets, and its file's open-quote and CRLF flags."""
    count_if_open, count_if_closed = _record_counts()
    blocks_df = lines_df.groupBy(*_BLOCK_KEYS).agg(
        F.count_if("toggle").alias("toggles"),
        count_if_open.alias("if_open"),
        count_if_closed.alias("if_closed"),
        F.min_by(F.col("line").endswith("\r"), "order").alias("has_returns"),
    )
    file_window = Window.partitionBy(EXPORT_FILE)
    ordered_window = file_window.orderBy("block_start")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    record_count = F.when(_is_odd("earlier_toggles"), F.col("if_open")).otherwise(
        F.col("if_closed")
    )
    return blocks_df.withColumn(
        "earlier_toggles", F.zeroifnull(F.sum("toggles").over(preceding_window))
    ).select(
        *_BLOCK_KEYS,
        "earlier_toggles",
        F.zeroifnull(F.sum(record_count).over(preceding_window)).alias(
            "earlier_records"
        ),
        _is_odd(F.sum("toggles").over(file_window)).alias("ends_open"),
        F.first("has_returns").over(ordered_window).alias("has_returns"),
    )


def _assemble_records(lines_df: DataFrame) -> DataFrame:
    """Assemble lines into records. Only the lines of multiline records are shuffled."""
    file_columns = [EXPORT_FILE, MODIFIED]
    is_continuation = _is_odd("toggles")
    is_fragment = is_continuation | F.col("toggle")
    # Like Spark's own reader, normalize the file's line ending to a line feed inside a field.
    text = F.when(F.col("has_returns"), _strip_carriage_return("line")).otherwise(
        F.col("line")
    )
    fragments = F.sort_array(
        F.collect_list(F.struct("block_start", "order", text.alias("text")))
    )
    multiline_df = (
        lines_df.filter(is_fragment)
        .groupBy(*file_columns, F.expr("toggles DIV 2"))
        .agg(
            F.max(F.when(~is_continuation, F.col(PLACE_IN_FILE))).alias(PLACE_IN_FILE),
            F.array_join(fragments["text"], "\n").alias("line"),
        )
    )
    columns = [
        *file_columns,
        PLACE_IN_FILE,
        _strip_carriage_return("line").alias(RECORD),
    ]
    return (
        lines_df.filter(~is_fragment)
        .select(columns)
        .union(multiline_df.select(columns))
    )


def _record_counts() -> tuple[Column, Column]:
    """Return the record counts for a block that begins inside, and outside, a quoted field."""
    is_non_empty = F.col("is_filled")
    is_toggled = _is_odd("toggles")
    return F.count_if(is_non_empty & is_toggled), F.count_if(is_non_empty & ~is_toggled)


def _is_odd(count: Column | str) -> Column:
    return F.pmod(count, 2) == 1


def _strip_carriage_return(column_name: str) -> Column:
    return F.regexp_replace(column_name, r"\r\z", "")
