from functools import reduce
from itertools import groupby, pairwise, product
from operator import xor
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from caretally.llm import line_dedup
from caretally.llm.line_dedup import remove_repeated_chunks
from caretally.llm.queries import texts_without_repeats
from tests.llm.corpora import make_docs_df, sort_rows, make_edge_case_rows, prose
from tests.support import session_settings, values


def make_random_lines(seed, count):
    rng = Random(seed)
    return [prose(rng, 6) for _ in range(count)]


def get_chunk_ranges(lines, min_lines, window):
    hashes = [xxh64_intdigest(line.encode(), seed=42) for line in lines]
    rolling_hashes = []
    for i in range(len(lines)):
        window_hashes = enumerate(reversed(hashes[max(i + 1 - window, 0) : i + 1]))
        rolling_hashes.append(
            reduce(
                xor, ((h << lag | h >> 64 - lag) % 2**64 for lag, h in window_hashes)
            )
        )
    signed_hashes = np.array(rolling_hashes, np.uint64).view(np.int64)
    candidates = range(min_lines, len(lines) - min_lines + 1)
    radius = min_lines - 1
    boundaries = [
        pos
        for pos in candidates
        if signed_hashes[pos - min_lines : pos + radius].argmin() == radius
    ]
    return pairwise([0, *boundaries, len(lines)])


def reference_line_dedup(rows, min_lines=2, window=2):
    seen = set()
    for doc_id, text in sort_rows(rows):
        all_lines, duplicates, anchors, removed = text.split("\n"), set(), set(), set()
        line_numbers = [i for i, line in enumerate(all_lines) if line.encode().strip()]
        lines = [all_lines[i] for i in line_numbers]
        word_counts = [len(line.encode().split()) for line in lines]
        chunks = {
            (a, b)
            for a, b in get_chunk_ranges(lines, min_lines, window)
            if b - a >= min_lines
        }
        windows = {(i, i + min_lines) for i in range(len(lines) - min_lines + 1)}
        long_lines = {(i, i + 1) for i, count in enumerate(word_counts) if count > 50}
        for start, stop in sorted(chunks | windows | long_lines):
            if tuple(lines[start:stop]) in seen:
                duplicates.update(range(start, stop))
                anchors.update([start] * ((start, stop) in chunks))
            seen.add(tuple(lines[start:stop]))
        for is_duplicate, (*run,) in groupby(
            range(len(lines)), duplicates.__contains__
        ):
            if is_duplicate and (
                anchors.intersection(run) or sum(word_counts[i] for i in run) > 50
            ):
                removed.update(range(line_numbers[run[0]], line_numbers[run[-1]] + 1))
        remaining_lines = [line for i, line in enumerate(all_lines) if i not in removed]
        yield doc_id, "\n".join(remaining_lines), len(removed)


def collect_dedup_results(result_df):
    return values(result_df, "doc_id", "text", "n_removed_lines")


def make_shifted_duplicates(count):
    passage = make_random_lines(-1, 30)
    return [
        (
            n,
            "\n".join(
                make_random_lines(n, n % 7)
                + passage
                + make_random_lines(10_000 + n, n % 5)
            ),
        )
        for n in range(2, count + 2)
    ]


@pytest.mark.parametrize(("min_lines", "window"), [(2, 2), (3, 4)])
def test_removes_frequent_passage_at_any_offset(spark, min_lines, window):
    rows = make_shifted_duplicates(400) + [
        (900, "\n".join(make_random_lines(900, 20) * 500))
    ]
    actual = collect_dedup_results(
        remove_repeated_chunks(make_docs_df(spark, rows), min_lines, window)
    )
    assert actual == list(reference_line_dedup(rows, min_lines, window))
    assert actual[0] == (*rows[0], 0)
    assert all(num_removed == 30 for _, _, num_removed in actual[1:-1])


def test_removes_entire_short_passage_regardless_of_surrounding_lines(spark):
    rng, rows, expected = Random(0), [], []
    for length in range(2, 7):
        passage = [prose(rng, 50 // length + 1) for _ in range(length)]
        for copy_index, (num_before, num_after) in enumerate(
            [(2, 2), *product(range(4), repeat=2)]
        ):
            unique_lines = [prose(rng, 27) for _ in range(num_before + num_after)]
            doc_id = len(rows)
            text = "\n".join(
                unique_lines[:num_before] + passage + unique_lines[num_before:]
            )
            rows.append((doc_id, text))
            deduped_row = (
                doc_id,
                "\n".join(unique_lines),
                length,
                [(num_before, num_before + length)],
            )
            expected.append(deduped_row if copy_index else (doc_id, text, 0, []))
    result_df = remove_repeated_chunks(make_docs_df(spark, rows))
    assert values(result_df, "doc_id", "text", "n_removed_lines", "removed") == expected


@pytest.mark.parametrize("min_lines", [2, 3])
def test_deduplicates_single_lines_over_fifty_words(spark, min_lines):
    at_limit, over_limit, huge = (
        prose(Random(num_words), num_words) for num_words in (50, 51, 40_000)
    )
    padded = f" {at_limit.replace(' ', '  ')} \r"
    tabbed = over_limit.replace(" ", "\t")
    cases = [
        (over_limit, over_limit, 0),
        (over_limit, "", 1),
        (f"a\n{over_limit}\nb", "a\nb", 1),
        (f"{over_limit}.", f"{over_limit}.", 0),
        (f"c\n{huge}\nd\n{huge}", f"c\n{huge}\nd", 1),
        (huge, "", 1),
        (f"{tabbed}\n{tabbed}", tabbed, 1),
        *[(at_limit, at_limit, 0), (padded, padded, 0)] * 2,
    ]
    rows = [(n, text) for n, (text, _, _) in enumerate(cases)]
    actual = collect_dedup_results(
        remove_repeated_chunks(make_docs_df(spark, rows), min_lines)
    )
    assert actual == [(n, *expected) for n, (_, *expected) in enumerate(cases)]


def test_merges_overlapping_and_adjacent_duplicate_spans(spark):
    texts = ["abc", "de", "abcdexab", "zzzzz", "pqpqp", "cba"]
    docs_df = make_docs_df(spark, list(enumerate(map("\n".join, texts))))
    # Pad each single-letter line to 30 words.
    docs_df = docs_df.withColumn("text", F.regexp_replace("text", "(?m)$", " +" * 29))
    result_df = remove_repeated_chunks(docs_df).withColumn(
        "text", F.replace("text", F.lit(" +"))
    )
    assert values(result_df, "doc_id", "text", "n_removed_lines", "removed") == [
        (0, "a\nb\nc", 0, []),
        (1, "d\ne", 0, []),
        (2, "x", 7, [(0, 5), (6, 8)]),
        (3, "z", 4, [(1, 5)]),
        (4, "p\nq", 3, [(2, 5)]),
        (5, "c\nb\na", 0, []),
    ]


def test_rolling_hash_detects_short_line_menu_and_match_is_extended(spark, monkeypatch):
    menu = prose(Random(0), 20).split()
    unique_lines = [
        (make_random_lines(n, 1 + n % 4), make_random_lines(100 + n, 1 + n % 3))
        for n in range(12)
    ]
    rows = [
        (n, "\n".join(prefix + menu + suffix))
        for n, (prefix, suffix) in enumerate(unique_lines)
    ]
    expected = [
        (n, "\n".join(prefix + suffix), 20)
        for n, (prefix, suffix) in enumerate(unique_lines)
    ]
    assert collect_dedup_results(remove_repeated_chunks(make_docs_df(spark, rows))) == [
        (*rows[0], 0),
        *expected[1:],
    ]

    monkeypatch.setattr(
        line_dedup, "_rolling_hashes", lambda h, _: F.transform(h, lambda x: x - x)
    )
    assert collect_dedup_results(remove_repeated_chunks(make_docs_df(spark, rows))) == [
        (*row, 0) for row in rows
    ]


def test_ignores_blank_lines_when_matching_and_preserves_paragraph_breaks(spark):
    first_line = prose(Random(1), 30)
    second_line = prose(Random(2), 30)
    unchanged_texts = [
        "Poem one\n\nNotes\n\nfirst",
        "Poem two\n\nNotes\n\nsecond",
        "def f(x):\n \n    return x\n\n",
        "def g(x):\n \n    return x\n\n",
        f"{first_line}\n{second_line}",
    ]
    rows = list(
        enumerate(
            [*unchanged_texts, f"Above\n\n{first_line}\n\t\r\n{second_line}\nBelow"]
        )
    )
    actual = collect_dedup_results(remove_repeated_chunks(make_docs_df(spark, rows)))
    assert actual == [*((*row, 0) for row in rows[:-1]), (5, "Above\n\nBelow", 3)]
    low_threshold_df = remove_repeated_chunks(
        make_docs_df(spark, rows[:4]), short_words=1
    )
    assert [count for *_, count in collect_dedup_results(low_threshold_df)] == [
        0,
        0,
        0,
        1,
    ]


def test_replicates_first_occurrence_to_bounded_number_of_groups(spark):
    chunks_df = spark.range(50_000).selectExpr(
        "id AS doc_id",
        "id AS doc",
        "0 AS start",
        "2 AS stop",
        "true AS is_chunk",
        "7L AS hash",
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        candidates_df = line_dedup._find_duplicate_candidates(chunks_df).select(
            F.inline("suspects")
        )
        groups_df = candidates_df.select(
            F.explode(F.sequence("first_group", "last_group")).alias("group")
        )
        group_sizes = dict(values(groups_df.groupBy("group").count()))
    assert len(group_sizes) == 2 * line_dedup.GROUPS_PER_PARTITION
    assert sum(group_sizes.values()) == 50_000 - 1 + len(group_sizes)
    assert max(group_sizes.values()) < 1.2 * min(group_sizes.values())


def test_hash_collisions_do_not_cause_false_duplicates(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "chunk_hash", lambda text: F.xxhash64(text) % 2)
    rows = make_shifted_duplicates(4) + [(50, "\n".join(make_random_lines(50, 20)))]
    assert collect_dedup_results(
        remove_repeated_chunks(make_docs_df(spark, rows))
    ) == list(reference_line_dedup(rows))


def test_handles_edge_case_rows(spark):
    extra_rows = [
        (None, "a\nb"),
        (300, "a\nb"),
        *[(301, "c\nd")] * 2,
        (302, "\n\n"),
        (303, "\n\n"),
    ]
    result_df = remove_repeated_chunks(
        make_docs_df(spark, make_edge_case_rows() + extra_rows)
    )
    expected = [
        (n, "" if n == 300 else text or "")
        for n, text in make_edge_case_rows() + extra_rows
    ]
    assert values(result_df, "doc_id", "text") == sort_rows(expected)
    assert remove_repeated_chunks(make_docs_df(spark, [])).count() == 0


def test_sample_documents_match_reference_with_single_scan_and_no_python_udfs(
    spark, sample_dir, documents
):
    rows = list(zip(documents["doc_id"].to_pylist(), documents["text"].to_pylist()))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = texts_without_repeats(spark, sample_dir)
        actual = sorted(
            (row.doc_id, row.text, row.n_removed_lines) for row in result_df.collect()
        )
    assert actual == list(reference_line_dedup(rows))
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan")[0]
    )
    assert plan.count("documents.parquet") == 1
    assert "Python" not in plan and "Arrow" not in plan
