"""CSV I/O in the dashboard's dialect: UTF-8, a header, doubled quotes and nulls as empty fields."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caretally.columns import ENTERED_AT, ROW_SEQ
from caretally.sources.csv_records import MODIFIED, RECORD, split_records
from caretally.sources.parquet import stage
from caretally.sources.positions import (
    EXPORT_FILE,
    PLACE_IN_FILE,
    assign_row_seq,
    with_export_position,
)
from caretally.sources.schemas import TableSchema, quoted

# A Unicode noncharacter: it is reserved for internal use, so it never appears in exchanged data.
UNUSED_CHARACTER = chr(0xFDD0)

DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
WRITE_OPTIONS = {
    **DIALECT,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    # Cap the file size, because multiline CSV is not splittable across read tasks.
    "maxRecordsPerFile": "1000000",
}
# Records are highly repetitive, so the fastest compression level already gives most of the gain.
GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
READ_OPTIONS = {
    **DIALECT,
    "multiLine": "true",
    "mode": "FAILFAST",
    "enforceSchema": "false",
    # This option defaults to the NUL character, which would then be dropped from quoted fields.
    "charToEscapeQuoteEscaping": UNUSED_CHARACTER,
}

# Up to this size, it is cheaper to read a multiline file in a single task than to split it.
WHOLE_FILE_BYTES = 2**30

_RECORD_OPTIONS = {**READ_OPTIONS, "header": "false", "multiLine": "false"}
_POSITION_COLUMNS = (EXPORT_FILE, PLACE_IN_FILE)
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_COMPLETE_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def write_csv(rows: DataFrame, path: str, *, compressed: bool = False) -> None:
    """Write rows to a new folder of ``.csv`` or ``.csv.gz`` part files, each with a header."""
    rows.write.options(**WRITE_OPTIONS, **(GZIP_OPTIONS if compressed else {})).csv(
        path
    )


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_csv`` losslessly, distinguishing empty strings from nulls."""
    # Spark reads a quoted empty string as null unless nullValue is set to something else.
    return (
        spark.read.options(**READ_OPTIONS, nullValue=UNUSED_CHARACTER)
        .schema(schema)
        .csv(path)
    )


def read_csv_table(spark: SparkSession, csv_dir: str, schema: TableSchema) -> DataFrame:
    """Read ``<name>.csv``, a file or a folder of files, with its columns in any order.

    Empty fields become null. A record that does not match the declared types fails the job.
    """
    export = CsvExport(spark, f"{csv_dir}/{schema.name}.csv")
    needs_row_seq = ROW_SEQ in schema.types and ROW_SEQ not in export.columns
    return schema.conform(export.read(schema.types, numbered=needs_row_seq))


class CsvExport:
    """Reader for a CSV file or folder of files. ``columns`` holds the header's column names.

    Large files are read in parallel. If every line is a complete record, Spark splits the file
    natively. If fields contain line breaks, record boundaries are detected first. Irregular quoting
    falls back to one task per file. Rows and row numbers are the same in every case.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path
        self._options = options_for(spark, path)
        self.columns = spark.read.options(**self._options).csv(path).columns

    def read(
        self, types: Mapping[str, str], *, numbered: bool = False, dated: bool = False
    ) -> DataFrame:
        """Read the rows, defaulting undeclared columns to string. A malformed row fails the job.

        ``numbered`` adds ``row_seq``; ``dated`` adds the file modification time as ``entered_at``.
        """
        ddl = ", ".join(
            f"{quoted(name)} {types.get(name, 'string')}" for name in self.columns
        )
        df = self._spark.read.options(**self._options).schema(ddl).csv(self._path)
        records_df = (
            split_records(self._spark, self._path)
            if self._is_too_large_whole()
            else None
        )
        if records_df is None:
            if dated:
                df = df.withColumn(
                    ENTERED_AT, F.col("_metadata.file_modification_time")
                )
            return with_export_position(df, _with_position_by_block) if numbered else df

        # Wrap from_csv in a generator so each record is parsed once, however many filters follow.
        fields = [F.inline(F.array(F.from_csv(RECORD, ddl, _RECORD_OPTIONS)))]
        if dated:
            fields.append(F.col(MODIFIED).alias(ENTERED_AT))
        if not numbered:
            return records_df.select(fields)
        return assign_row_seq(
            records_df.select(*fields, *_POSITION_COLUMNS), df.inputFiles()
        )

    def _is_too_large_whole(self) -> bool:
        """Return whether the export is multiline and contains a large, uncompressed file."""
        if self._options["multiLine"] == "false":
            return False
        is_large = F.col("_metadata.file_size") > WHOLE_FILE_BYTES
        is_split = F.col("_metadata.file_block_start") > 0
        return (
            not self._spark.read.text(self._path).filter(is_large & is_split).isEmpty()
        )


def options_for(spark: SparkSession, path: str) -> dict[str, str]:
    """Return read options, disabling ``multiLine`` to allow splits if every line is a full record.

    The check is itself a splittable scan, and stops at the first line with an unclosed quote.
    """
    line = F.col("value")
    incomplete_df = spark.read.text(path).filter(
        line.contains('"') & ~line.rlike(_COMPLETE_RECORD_PATTERN)
    )
    return (
        {**READ_OPTIONS, "multiLine": "false"}
        if incomplete_df.isEmpty()
        else READ_OPTIONS
    )


def _with_position_by_block(rows: DataFrame) -> DataFrame:
    """Add each record's position in its file: its index in the block plus all earlier blocks' rows.

    Only one count per block is shuffled. The records are staged first, so that they are parsed once
    and their positions stay stable across task retries.
    """
    block_keys = [EXPORT_FILE, "block_start"]
    block_start = F.col("_metadata.file_block_start")
    row_id = F.monotonically_increasing_id()
    indexed_df = stage(
        rows.withColumns({"block_start": block_start, PLACE_IN_FILE: row_id})
    )
    counts_df = indexed_df.groupBy(*block_keys).agg(
        F.count("*").alias("n"), F.max(PLACE_IN_FILE).alias("last")
    )
    running_count = F.sum("n").over(
        Window.partitionBy(EXPORT_FILE).orderBy("block_start")
    )
    offsets_df = stage(
        counts_df.select(
            *block_keys, (running_count - 1 - F.col("last")).alias("block_shift")
        )
    )
    return (
        indexed_df.join(offsets_df, block_keys, "left")
        .withColumn(PLACE_IN_FILE, F.col(PLACE_IN_FILE) + F.col("block_shift"))
        .drop("block_start", "block_shift")
    )
