"""Converts a client management system's raw exports to the four standard-format tables.

The statistics use exact string matching, so a padded centre code or a lowercase status would be
silently excluded. Standardization applies only unambiguous corrections and never drops a row.
Each stored row lists the columns that were corrected and those that could not be parsed.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally.columns import (
    ACTIVITY_TYPE,
    CENTRE,
    ENROLLMENT,
    ENTERED_AT,
    LANGUAGE,
    NEED,
    PARTICIPANT,
    ROW_SEQ,
    SERVICE,
    SETTING,
    STATUS,
)
from caretally.functions.accounts import NEED_CODES
from caretally.functions.cases import concat_matching_names
from caretally.operators.joins import join_null_safe, union_all
from caretally.sources.csv_files import CsvExport
from caretally.sources.folders import Folder
from caretally.sources.parquet import open_checked, publish_tables
from caretally.sources.positions import with_export_position
from caretally.sources.schemas import (
    ACTIVITIES,
    CENTRE_MAPPING,
    EXPORTS,
    PARTICIPANTS,
    SERVICES,
    TableSchema,
)
from caretally.tables.contacts import (
    COMPLETED,
    GROUP,
    INDIVIDUAL,
    UNREGISTERED,
    VISIT_TYPES,
)
from caretally.tables.history import KNOWN_STATUSES
from caretally.tables.people import FRENCH

CORRECTED = "corrected_columns"
UNREADABLE = "unreadable_columns"

# Columns that must be non-null for downstream jobs to identify and order a row.
IDENTIFYING_COLUMNS = {
    PARTICIPANTS.name: (ROW_SEQ, PARTICIPANT),
    SERVICES.name: (ROW_SEQ, ENROLLMENT, ENTERED_AT),
    ACTIVITIES.name: (ROW_SEQ, ENTERED_AT),
}

PADDING = " \t\r\n\N{NO-BREAK SPACE}"

# Canonical spellings of the values that the statistics match on.
VOCABULARY = {
    PARTICIPANT: (UNREGISTERED,),
    NEED: tuple(NEED_CODES),
    LANGUAGE: (FRENCH,),
    STATUS: KNOWN_STATUSES,
    "activity_status": (COMPLETED,),
    ACTIVITY_TYPE: VISIT_TYPES,
    SETTING: (INDIVIDUAL, GROUP),
}


@dataclass(frozen=True)
class RawLayout:
    """Mapping from a source system's exports to the standard format. Unlisted names are unchanged.

    Attributes:
        files: File name for each standard table. A name ending in ``.csv`` is read as CSV.
        columns: For each standard table, a mapping from raw to standard column names.
        synonyms: For each standard column, a mapping from source to canonical values.
        date_formats: Spark datetime patterns to try in order before falling back to ISO dates.
    """

    files: Mapping[str, str] = field(default_factory=dict)
    columns: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    synonyms: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    date_formats: tuple[str, ...] = ()


# Default layout, for exports with standard names but manually entered values.
STANDARD_LAYOUT = RawLayout(synonyms={LANGUAGE: {"Français": FRENCH}})


def standardize_exports(
    spark: SparkSession,
    raw_dir: str,
    output: Folder,
    layout: RawLayout = STANDARD_LAYOUT,
) -> dict[str, DataFrame]:
    """Write the four exports in the standard format, overwriting existing tables, and return them.

    Rows with a null identifying column are written and returned as ``<table>_rejected``.
    """
    raw_dfs = {
        schema.name: _read_raw(spark, raw_dir, schema, layout) for schema in EXPORTS
    }
    service_lookup = _build_service_name_lookup(raw_dfs[CENTRE_MAPPING.name])
    standardized_dfs = {
        schema.name: _standardize(raw_dfs[schema.name], schema, layout, service_lookup)
        for schema in EXPORTS
    }
    reject_conditions = {
        name: reduce(or_, map(F.isnull, columns))
        for name, columns in IDENTIFYING_COLUMNS.items()
    }
    return publish_tables(standardized_dfs, output, rejecting=reject_conditions)


def summarize_repairs(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return total, corrected and unparseable row counts per standardized table and column."""

    def summarize_table(table_name: str, df: DataFrame) -> DataFrame:
        columns = F.lit(df.drop(CORRECTED, UNREADABLE).columns)
        return (
            df.groupBy(CORRECTED, UNREADABLE)
            .count()
            .withColumns(
                {"table_name": F.lit(table_name), "column_name": F.explode(columns)}
            )
        )

    def count_flagged_rows(audit_column: str) -> Column:
        return F.sum(
            F.when(
                F.find_in_set("column_name", audit_column) > 0, F.col("count")
            ).otherwise(0)
        )

    return (
        union_all(summarize_table(table_name, df) for table_name, df in tables.items())
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            count_flagged_rows(CORRECTED).alias("corrected_count"),
            count_flagged_rows(UNREADABLE).alias("unreadable_count"),
        )
    )


def _read_raw(
    spark: SparkSession, raw_dir: str, schema: TableSchema, layout: RawLayout
) -> DataFrame:
    """Read an export with standard column names, deriving ``row_seq`` and ``entered_at`` if absent."""
    path = f"{raw_dir}/{layout.files.get(schema.name, f'{schema.name}.parquet')}"
    renames = dict(layout.columns.get(schema.name, {}))
    if path.endswith(".csv"):
        export = CsvExport(spark, path)
        lowercase_renames = {k.lower(): v for k, v in renames.items()}
        missing_in_csv = set(schema.optional) - {
            lowercase_renames.get(c.lower(), c) for c in export.columns
        }
        raw_df = export.read(
            {}, numbered=ROW_SEQ in missing_in_csv, dated=ENTERED_AT in missing_in_csv
        )
        raw_df = raw_df.withColumnsRenamed(renames)
        schema.require_columns(raw_df.columns, path)
    else:
        raw_df = open_checked(spark, path, schema, merge=True, renamed=renames)
    missing_columns = [name for name in schema.optional if name not in raw_df.columns]
    raw_df = raw_df.withColumns(
        {name: F.lit(None).cast(schema.types[name]) for name in missing_columns}
    )
    if ENTERED_AT in missing_columns:
        raw_df = raw_df.withColumn(
            ENTERED_AT, F.col("_metadata.file_modification_time")
        )
    if ROW_SEQ in missing_columns:
        raw_df = with_export_position(raw_df)
    return raw_df.select(*schema.types)


def _standardize(
    raw_df: DataFrame, schema: TableSchema, layout: RawLayout, service_lookup: DataFrame
) -> DataFrame:
    """Clean string columns, parse columns with mismatched types, and add the audit columns."""
    raw_types = dict(raw_df.dtypes)
    string_columns = [
        name for name, sql_type in schema.types.items() if sql_type == "string"
    ]
    mistyped = {
        name: sql_type
        for name, sql_type in schema.types.items()
        if sql_type not in ("string", raw_types[name])
    }
    df = (
        raw_df.withColumns(
            {
                f"raw_{name}": F.col(name).cast("string")
                for name in [*string_columns, *mistyped]
            }
        )
        .withColumns({name: _trim_to_null(f"raw_{name}") for name in string_columns})
        .withColumns(
            {name: _normalize_spelling(name, layout) for name in string_columns}
        )
        .withColumns(
            {
                name: _parse_column(name, sql_type, layout)
                for name, sql_type in mistyped.items()
            }
        )
    )
    if SERVICE in string_columns:
        df = _normalize_service_names(df, service_lookup)

    corrected = {
        name: ~F.col(name).eqNullSafe(F.col(f"raw_{name}")) for name in string_columns
    }
    unreadable = {
        name: F.isnull(name) & _trim_to_null(f"raw_{name}").isNotNull()
        for name in mistyped
    }
    audit_columns = {
        CORRECTED: concat_matching_names(corrected),
        UNREADABLE: concat_matching_names(unreadable),
    }
    return df.withColumns(audit_columns).select(*schema.types, *audit_columns)


def _trim_to_null(column: str) -> Column:
    return F.nullif(F.btrim(column, F.lit(PADDING)), F.lit(""))


def _normalize_spelling(column: str, layout: RawLayout) -> Column:
    """Format centre codes and map known values to their canonical spelling. Others are unchanged."""
    if column == CENTRE:
        return _format_centre_code()
    value_map = {value: value for value in VOCABULARY.get(column, ())}
    value_map.update(layout.synonyms.get(column, {}))
    if not value_map:
        return F.col(column)
    lowercase_map = {
        spelling.lower(): canonical for spelling, canonical in value_map.items()
    }
    lookup = F.map_from_arrays(
        F.lit(list(lowercase_map)), F.lit(list(lowercase_map.values()))
    )
    return F.coalesce(lookup[F.lower(column)], column)


def _format_centre_code() -> Column:
    """Group a centre code's digits in the funder's format: two digits, one digit, then pairs."""
    digits = F.translate(CENTRE, f"{PADDING}.-", "")
    grouped = F.regexp_replace(digits, r"(?<=^..)|(?<=...)(?=(..)+$)", " ")
    return F.when(digits.rlike(r"^\d{3}(\d\d)+$"), grouped).otherwise(F.col(CENTRE))


def _parse_column(column: str, sql_type: str, layout: RawLayout) -> Column:
    """Cast a column to its standard type, returning null for unparseable values."""
    text = _trim_to_null(f"raw_{column}")
    patterns = layout.date_formats if sql_type in ("date", "timestamp") else ()
    attempts = [
        F.try_to_timestamp(text, F.lit(pattern)).cast(sql_type) for pattern in patterns
    ]
    return F.coalesce(*attempts, F.col(column).try_cast(sql_type))


def _build_service_name_lookup(mapping_df: DataFrame) -> DataFrame:
    """Build a lookup from each lowercase service name to its spelling in the centre mapping."""
    name = _trim_to_null(SERVICE)
    return mapping_df.groupBy(F.lower(name).alias("lower_name")).agg(
        F.max(name).alias("spelling")
    )


def _normalize_service_names(df: DataFrame, service_lookup: DataFrame) -> DataFrame:
    keyed_df = df.withColumn("lower_name", F.lower(SERVICE))
    df = join_null_safe(keyed_df, service_lookup, ["lower_name"], "left")
    return df.withColumn(SERVICE, F.coalesce("spelling", SERVICE))
