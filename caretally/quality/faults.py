"""Detect export rows that the statistics would drop, misclassify or double-count.

Checks run on a narrow projection with a hash in place of the row content. Full rows are fetched
only for flagged records, which keeps long free-text notes out of full-table shuffles.
"""

from collections.abc import Sequence
from operator import call

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretally.columns import (
    ACTIVITY_DATE,
    CENTRE,
    ENTERED_AT,
    MINUTES,
    PARTICIPANT,
    ROW_SEQ,
    STAFF,
    STATUS,
    STATUS_START,
    UNITS,
)
from caretally.concurrency import run_concurrently
from caretally.functions.cases import concat_matching_names
from caretally.operators.hot_keys import HotKeys, find_hot_keys
from caretally.operators.joins import join_null_safe, union_all
from caretally.sources.parquet import stage
from caretally.tables.contacts import UNREGISTERED
from caretally.tables.history import KNOWN_STATUSES
from caretally.tables.report_tables import ReportTables

RULES = "rules"

# Maximum number of 64-bit words in the bitmap used to prefilter scans. Caps the broadcast size.
BITMAP_WORDS = 1 << 22


def find_invalid_rows(tables: ReportTables) -> dict[str, DataFrame]:
    """Return each export's invalid rows in full, with the violated ``rules`` as an array."""
    is_unknown_participant = F.isnull("has_file")
    is_unknown_centre = F.isnull("has_code")
    checks = {
        "participants": lambda: _find_violations(
            tables.participants,
            _with_hash(tables.participants, [PARTICIPANT]),
            [PARTICIPANT],
        ),
        "services": lambda: _check_against_files_and_codes(
            tables.services,
            tables,
            missing_date=F.isnull(STATUS_START),
            unknown_status=F.isnull(STATUS) | ~F.col(STATUS).isin(*KNOWN_STATUSES),
            unknown_participant=is_unknown_participant,
            unknown_centre=is_unknown_centre,
        ),
        "activities": lambda: _check_against_files_and_codes(
            tables.activities,
            tables,
            missing_date=F.isnull(ACTIVITY_DATE),
            negative_number=F.least(MINUTES, UNITS, STAFF) < 0,
            unknown_participant=is_unknown_participant
            & ~F.col(PARTICIPANT).eqNullSafe(UNREGISTERED),
            unknown_centre=is_unknown_centre,
        ),
    }
    return dict(
        zip(checks, run_concurrently(tables.spark, call, checks.values()), strict=True)
    )


def list_violations(invalid_rows: dict[str, DataFrame]) -> DataFrame:
    """Return one row per table, invalid row and violated rule."""
    return union_all(
        df.select(
            F.lit(name).alias("table_name"), ROW_SEQ, F.explode(RULES).alias("rule")
        )
        for name, df in invalid_rows.items()
    )


def drop_repeated_rows(df: DataFrame) -> DataFrame:
    """Drop ``repeated_row`` duplicates from an export. Only candidate rows are shuffled in full."""
    content_cols = _content(df)
    duplicate_ids = stage(
        _find_violations(df, _with_hash(df, content_cols), content_cols).select(ROW_SEQ)
    )
    false_positives = _filter_by_bitmap(df, duplicate_ids, "left_semi").join(
        duplicate_ids, ROW_SEQ, "left_anti"
    )
    return _filter_by_bitmap(df, duplicate_ids, "left_anti").unionByName(
        false_positives
    )


def _content(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name not in (ROW_SEQ, ENTERED_AT)]


def _check_against_files_and_codes(
    df: DataFrame, tables: ReportTables, **rules: Column
) -> DataFrame:
    content_cols = _content(df)
    hot_keys = find_hot_keys(df, PARTICIPANT, CENTRE)
    annotated_df = _flag_matches(
        _with_hash(df, content_cols), tables.codes, hot_keys[CENTRE], "has_code"
    )
    annotated_df = _flag_matches(
        annotated_df, tables.participants, hot_keys[PARTICIPANT], "has_file"
    )
    return _find_violations(df, annotated_df, content_cols, "repeated_row", **rules)


def _find_violations(
    df: DataFrame,
    annotated_df: DataFrame,
    dedup_keys: Sequence[str],
    duplicate_rule: str = "repeated_id",
    **rules: Column,
) -> DataFrame:
    """Return rows that violate a rule or duplicate an earlier row on ``dedup_keys``.

    Rules are evaluated on ``annotated_df``, which is ``df`` with its hash and any lookup flags.
    """
    duplicate_hashes = (
        _with_hash(df, dedup_keys).groupBy("hash").count().filter("count > 1")
    )
    narrow_df = annotated_df.select(
        ROW_SEQ, "hash", concat_matching_names(rules).alias(RULES)
    )
    findings = (
        join_null_safe(narrow_df, duplicate_hashes, ["hash"], "left")
        .select(ROW_SEQ, RULES, F.isnotnull("count").alias("may_repeat"))
        .filter(f"may_repeat OR {RULES} != ''")
    )
    candidates = stage(_fetch_full_rows(df, stage(findings)))
    first_occurrences = (
        candidates.filter("may_repeat")
        .groupBy(*dedup_keys)
        .agg(F.min(ROW_SEQ).alias(ROW_SEQ))
    )
    first_flags = first_occurrences.select(ROW_SEQ, F.lit(True).alias("is_first"))
    duplicate_violation = F.when(
        F.col("may_repeat") & F.isnull("is_first"), duplicate_rule
    )
    return (
        candidates.join(first_flags, ROW_SEQ, "left")
        .withColumn(
            RULES,
            F.array_remove(
                F.split(F.concat_ws(",", RULES, duplicate_violation), ","), ""
            ),
        )
        .filter(F.size(RULES) > 0)
        .select(*df.columns, RULES)
    )


def _with_hash(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.withColumn("hash", F.xxhash64(*columns))


def _flag_matches(
    df: DataFrame, lookup_df: DataFrame, hot_keys: HotKeys, flag_col: str
) -> DataFrame:
    lookup_keys = (
        lookup_df.select(hot_keys.column)
        .dropna()
        .distinct()
        .withColumn(flag_col, F.lit(True))
    )
    return hot_keys.join(df, lookup_keys, "left")


def _fetch_full_rows(df: DataFrame, findings: DataFrame) -> DataFrame:
    """Join findings back to their full rows, prefiltering the scan with a ``row_seq`` bitmap."""
    return _filter_by_bitmap(df, findings, "left_semi").join(findings, ROW_SEQ)


def _filter_by_bitmap(df: DataFrame, findings: DataFrame, how: str) -> DataFrame:
    """Keep rows that may be in ``findings`` (``left_semi``) or definitely are not (``left_anti``).

    Positions beyond the bitmap wrap around, which can cause false positives but no false negatives.
    """
    word_index = F.pmod(F.shiftright(ROW_SEQ, 6), F.lit(BITMAP_WORDS - 1))
    bit_mask = F.expr(f"shiftleft(1L, int({ROW_SEQ} & 63))")
    bitmap = findings.groupBy(word_index.alias("word")).agg(
        F.bit_or(bit_mask).alias("bits")
    )
    is_set = (word_index == F.col("word")) & (F.col("bits").bitwiseAND(bit_mask) != 0)
    return df.join(F.broadcast(bitmap), is_set, how)
