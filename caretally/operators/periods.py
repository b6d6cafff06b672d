"""High-level API for merging overlapping participant periods into episodes (gaps and islands).

The input requires ``participant_id``, ``funder_service_code`` and, for the service grain,
``service_name``. Periods are sorted by start date within each participant and grain key. A period
begins a new ``island`` if it starts after all earlier periods have ended, so periods that share a
boundary date are merged. A null end date defaults to the day after the report date. Periods with a
null start date sort last and share a null island, unless one is the participant's first period.

Each function returns one row per ``grain``, ``participant_id``, ``sr_code``, centre, service, input
age code and ``island``, with ``merged_start_date``, ``merged_end_date`` and a ``periods`` count.
Centre and service are null if they are not part of the grain, and the age code is null if the input
lacks that column. ``grain`` is ``service``, ``centre`` or ``organization``. Multiple grains can be
passed and are computed in a single shuffle.

Ties on start date are broken by enrollment, status start and ``row_seq``, where those columns
exist. Without ``row_seq``, remaining ties are broken by the earliest end date.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretally.columns import (
    AGE_CODE,
    CENTRE,
    ENROLLMENT,
    GRAIN,
    PARTICIPANT,
    RECIPIENT,
    ROW_SEQ,
    SERVICE,
    STATUS_START,
)
from caretally.functions.accounts import recipient_code
from caretally.operators.grains import (
    BY_ORGANIZATION,
    BY_SERVICE,
    Grains,
    explode_grains,
    validate_grains,
)
from caretally.operators.hot_keys import find_hot_keys
from caretally.operators.overlaps import (
    END,
    EPISODE_END,
    EPISODE_START,
    ISLAND,
    START,
    TIEBREAK,
    merge_overlaps,
    first_range_value,
    last_range_value,
)
from caretally.sources.parquet import stage


def merge_periods(
    periods: DataFrame,
    start_col: str,
    end_col: str,
    report_date: date,
    grain: str | Grains,
) -> DataFrame:
    """Merge periods into episodes from the earliest start to the last-starting period's end."""
    return _build_episodes(
        periods,
        start_col,
        end_col,
        report_date,
        grain,
        (F.min(START), last_range_value(END)),
    )


def intersect_periods(
    periods: DataFrame,
    start_col: str,
    end_col: str,
    report_date: date,
    grain: str | Grains,
) -> DataFrame:
    """Build episodes from the latest start to the first period's end, as used for discharges."""
    return _build_episodes(
        periods,
        start_col,
        end_col,
        report_date,
        grain,
        (F.max(START), first_range_value(END)),
    )


def merge_waits(
    periods: DataFrame,
    start_col: str,
    end_col: str,
    report_date: date,
    grain: str | Grains,
) -> DataFrame:
    """Apply ``merge_periods`` and add each episode's duration as ``days_waited``."""
    waits = merge_periods(periods, start_col, end_col, report_date, grain)
    return waits.withColumn(
        "days_waited", F.datediff(EPISODE_END, EPISODE_START).cast("double")
    )


def _build_episodes(
    periods: DataFrame,
    start_col: str,
    end_col: str,
    report_date: date,
    grain: str | Grains,
    date_aggs: tuple[Column, Column],
) -> DataFrame:
    grains = validate_grains([grain] if isinstance(grain, str) else grain)
    ranges = _to_ranges(
        periods,
        start_col,
        end_col,
        report_date + timedelta(days=1),
        BY_SERVICE in grains,
    )
    hot_keys = find_hot_keys(ranges, PARTICIPANT)[PARTICIPANT]
    keys = [GRAIN, PARTICIPANT, RECIPIENT, CENTRE, SERVICE]
    measures = {
        EPISODE_START: date_aggs[0],
        EPISODE_END: date_aggs[1],
        "periods": F.count("*"),
    }
    episodes = merge_overlaps(
        explode_grains(ranges, grains),
        keys,
        measures,
        hot_keys,
        split_by=[AGE_CODE],
        numbered=True,
    )
    centre = F.when(F.col(GRAIN) != BY_ORGANIZATION, F.col(CENTRE))
    return episodes.withColumn(CENTRE, centre).select(
        *keys, AGE_CODE, ISLAND, *measures
    )


def _to_ranges(
    periods: DataFrame,
    start_col: str,
    end_col: str,
    open_end: date,
    needs_service: bool,
) -> DataFrame:
    """Select only the columns needed for merging, to avoid name collisions with other columns."""
    input_cols = periods.columns
    null_string = F.lit(None).cast("string")
    end_date = F.coalesce(periods[end_col].cast("date"), F.lit(open_end))
    age_code = F.col(AGE_CODE) if AGE_CODE in input_cols else null_string
    sort_keys = [
        F.col(name)
        for name in (ENROLLMENT, STATUS_START, ROW_SEQ)
        if name in input_cols
    ]
    if ROW_SEQ not in input_cols:
        sort_keys += [end_date, age_code, F.monotonically_increasing_id()]
    nulls_last = [expr for key in sort_keys[:-1] for expr in (key.isNull(), key)]
    ranges = periods.select(
        PARTICIPANT,
        recipient_code().alias(RECIPIENT),
        CENTRE,
        (F.col(SERVICE) if needs_service else null_string).alias(SERVICE),
        age_code.alias(AGE_CODE),
        periods[start_col].cast("date").alias(START),
        end_date.alias(END),
        F.struct(*nulls_last, sort_keys[-1]).alias(TIEBREAK),
    )
    # Materialize the generated IDs so that they stay stable across task retries.
    return ranges if ROW_SEQ in input_cols else stage(ranges)
