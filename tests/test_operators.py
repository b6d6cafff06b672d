"""Compare the operators with brute-force reference implementations on random synthetic rows."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from caretally.operators import day_sets
from caretally.operators.as_of import with_nearest_events
from caretally.operators.hot_keys import HotKeys, find_hot_keys
from caretally.operators.joins import join_null_safe
from caretally.operators.overlaps import (
    merge_overlaps,
    first_range_value,
    last_range_value,
)
from tests.support import values

KEYS = [None, "", *(f"K{number}" for number in range(150))]

parametrize_hot_keys = pytest.mark.parametrize(
    "hot_keys",
    [HotKeys("key"), HotKeys("key", (None,)), HotKeys("key", tuple(KEYS[1:]))],
    ids=["none hot", "null hot", "others hot"],
)


def nth_day(offset):
    return date(2024, 1, 1) + timedelta(days=offset)


def make_random_day_sets(spark, seed):
    """Return day sets built from random ranges, and the (key, date) pairs they contain."""
    rng = random.Random(seed)
    starts = [(rng.choice(KEYS[:12]), rng.randrange(430)) for _ in range(60)]
    ranges = [(key, start, start + rng.choice([0, 1, 30, 70])) for key, start in starts]
    rows = [(key, nth_day(first), nth_day(last)) for key, first, last in ranges]
    ranges_df = spark.createDataFrame(rows, "key string, first date, last date")
    key_dates = {
        (key, nth_day(n)) for key, first, last in ranges for n in range(first, last + 1)
    }
    return day_sets.from_ranges(ranges_df, "first", "last"), key_dates


def count_key_dates(day_sets_df):
    return Counter(values(day_sets.explode_to_dates(day_sets_df), "key", "date"))


def test_day_set_union_intersect_and_between_match_python_sets(spark):
    (left_df, left_pairs), (right_df, right_pairs) = make_random_day_sets(
        spark, 1
    ), make_random_day_sets(spark, 2)
    union_df = day_sets.union_by_key(left_df, ["key"])
    first = date(2024, 2, 29)
    last = date(2024, 12, 30)

    assert count_key_dates(union_df) == Counter(left_pairs)
    assert count_key_dates(day_sets.intersect(left_df, right_df, ["key"])) == Counter(
        left_pairs & right_pairs
    )
    assert count_key_dates(day_sets.between(union_df, first, last)) == Counter(
        (key, day) for key, day in left_pairs if first <= day <= last
    )


def test_day_sets_are_counted_per_date(spark):
    day_sets_df, key_dates = make_random_day_sets(spark, 3)
    counts_df = day_sets.count_per_date(
        day_sets.union_by_key(day_sets_df, ["key"]), [], keys_present="days"
    )
    assert dict(values(counts_df)) == Counter(day for _, day in key_dates)


def test_single_day_set_has_that_day_as_earliest_and_latest_date(spark):
    days = [None, *map(nth_day, range(62))]
    day_sets_df = day_sets.from_dates(
        spark.createDataFrame([(day,) for day in days], "day date"), "day"
    )
    bounds_df = day_sets_df.withColumns(
        {"first": day_sets.earliest_date(), "last": day_sets.latest_date()}
    )
    assert values(
        day_sets.explode_to_dates(bounds_df), "day", "first", "last", "date"
    ) == [(day,) * 4 for day in days]


@parametrize_hot_keys
def test_merge_overlaps_matches_sequential_scan_of_sorted_ranges(spark, hot_keys):
    rng = random.Random(4)
    ranges = [(KEYS[-1], "a", None, nth_day(n), -n) for n in (1, 2, 3)]
    for tiebreak in range(1200):
        start = rng.randrange(12)
        end = nth_day(start + rng.choice([-3, -1, -1, 0, 0, 1, 4]))
        start_date = None if rng.random() < 0.1 else nth_day(start)
        ranges.append(
            (rng.choice(KEYS[:-1]), rng.choice("aab"), start_date, end, tiebreak)
        )

    tiebreaks_by_group = defaultdict(list)
    island_by_key = {}
    max_end_by_key = {}
    for key, part, start, end, tiebreak in sorted(
        ranges, key=lambda r: (r[2] or date.max, r[4])
    ):
        if key not in max_end_by_key:
            island_by_key[key] = 0
        elif start is None:
            island_by_key[key] = None
        elif start > max_end_by_key[key]:
            island_by_key[key] += 1
        max_end_by_key[key] = max(end, max_end_by_key.get(key, end))
        tiebreaks_by_group[key, part, island_by_key[key]].append(tiebreak)

    schema = "key string, part string, start date, end date, tiebreak int"
    merged_df = merge_overlaps(
        spark.createDataFrame(ranges, schema),
        ["key"],
        {
            "n": F.count("*"),
            "first": first_range_value("tiebreak"),
            "last": last_range_value("tiebreak"),
        },
        hot_keys,
        split_by=["part"],
        numbered=True,
    )
    assert Counter(values(merged_df)) == Counter(
        (*group, len(tiebreaks), tiebreaks[0], tiebreaks[-1])
        for group, tiebreaks in tiebreaks_by_group.items()
    )


@parametrize_hot_keys
def test_nearest_events_match_brute_force_search(spark, hot_keys):
    rng = random.Random(5)
    rows = [(rng.choice(KEYS[:30]), nth_day(rng.randrange(15))) for _ in range(400)]
    events = {(rng.choice(KEYS[:25]), nth_day(rng.randrange(15))) for _ in range(90)}

    def find_nearest_events(key, day):
        event_dates = [
            event_date for event_key, event_date in events if event_key == key
        ]
        previous = max((d for d in event_dates if d <= day), default=None)
        return (
            key,
            day,
            previous,
            min((d for d in event_dates if d > day), default=None),
        )

    input_dfs = (
        spark.createDataFrame(list(side), "key string, day date")
        for side in (rows, events)
    )
    result_df = with_nearest_events(*input_dfs, ["key"], "day", hot_keys)
    assert Counter(
        values(result_df, "key", "day", "previous.day", "next.day")
    ) == Counter(find_nearest_events(*row) for row in rows)


def test_null_safe_join_matches_null_to_null_but_not_empty_string(spark):
    left_df = spark.createDataFrame([(None,), ("",), ("a",)], "key string")
    right_df = spark.createDataFrame([(None, 1), ("a", 2)], "key string, found int")
    assert values(join_null_safe(left_df, right_df, ["key"], "left")) == [
        (None, 1),
        ("", None),
        ("a", 2),
    ]


def test_keys_with_a_third_of_the_rows_are_detected_as_hot(spark):
    df = spark.range(300_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'shared' WHEN 1 THEN NULL ELSE string(id % 500) END AS person",
        "string(id) AS enrollment",
        "string(id % 12) AS centre",
    )
    hot_keys_by_column = find_hot_keys(df, "person", "enrollment", "centre")
    assert set(hot_keys_by_column["person"].values) == {"shared", None}
    assert not hot_keys_by_column["enrollment"] and not hot_keys_by_column["centre"]
