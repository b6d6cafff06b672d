import math
import struct
from collections import Counter
from itertools import chain, islice
from random import Random
from statistics import mean, stdev
from textwrap import wrap

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from caretally.llm.fingerprints import OrderMinHash
from tests.llm.corpora import make_docs_df, make_edge_case_rows, prose
from tests.support import values


def spark_hash(*parts):
    hash_value = 42
    for part in parts:
        hash_value = xxh64_intdigest(part, seed=hash_value)
    return hash_value


def reference_fingerprint(words, hasher):
    padded = [" "] * (hasher.k - 1) + words + [" "] * (hasher.k - 1)
    kmer_counts, elements = Counter(), []
    for pos in range(len(padded) - hasher.k + 1):
        reversed_words = reversed(padded[pos : pos + hasher.k])
        kmer = struct.pack("<q", spark_hash(*map(str.encode, reversed_words)) >> 32)
        occurrence_hash = spark_hash(kmer, struct.pack("<i", kmer_counts[kmer]))
        elements.append((occurrence_hash >> 32 << 31 | pos, pos, kmer))
        kmer_counts[kmer] += 1
    num_slots = hasher.slots
    shift = 63 - math.ceil(math.log2(hasher.slots**2))
    strides = [
        stride for stride in range(num_slots) if math.gcd(stride, num_slots) == 1
    ]
    queues, hex_digits = [[] for _ in range(num_slots)], ""
    for step in range(math.ceil(3 * hasher.tuple_size * num_slots / len(elements)))[
        :num_slots
    ]:
        for element in sorted(elements, key=lambda e: e[0] % 2**shift):
            start, stride_index = divmod(element[0] >> shift, num_slots)
            queues[
                (start + step * strides[stride_index % len(strides)]) % num_slots
            ].append(element)
    queues = [[*queue, None] for queue in queues]
    for slot in range(num_slots):
        min_elements = filter(
            None, islice(chain(*queues[slot:], *queues), hasher.tuple_size)
        )
        in_text_order = sorted(min_elements, key=lambda e: e[1])
        hex_digits += f"{spark_hash(*(kmer for _, _, kmer in in_text_order)) >> 48:04x}"
    return hex_digits


@pytest.mark.parametrize(
    "hasher", [OrderMinHash(), OrderMinHash(k=1, tuple_size=3, slots=20)]
)
def test_fingerprints_match_reference_implementation(spark, hasher):
    texts = [
        "a b c",
        "a a a a a b a a",
        prose(Random(1), 300, "ab"),
        prose(Random(2), 64),
    ]
    result_df = hasher.fingerprints(make_docs_df(spark, list(enumerate(texts))))
    expected = [reference_fingerprint(text.split(), hasher) for text in texts]
    assert values(result_df) == list(enumerate(expected))
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_similarity_decreases_with_edits_reordering_and_repetition(spark):
    words = prose(Random(1), 900).split()
    other_words = prose(Random(2), 900).split()
    variants = {
        "same": words,
        "few edits": words[:850] + other_words[:50],
        "many edits": words[:600] + other_words[:300],
        "unrelated": other_words,
        "reordered": [
            word
            for start in range(800, -1, -100)
            for word in words[start : start + 100]
        ],
        "repeated": words * 4,
    }
    variants_df = spark.createDataFrame(
        [(name, " ".join(variant)) for name, variant in variants.items()]
    )
    hasher = OrderMinHash()
    fingerprint_cols = hasher.fingerprint(F.lit(" ".join(words))), hasher.fingerprint(
        F.col("_2")
    )
    similarity = dict(
        variants_df.select("_1", hasher.likeness(*fingerprint_cols)).collect()
    )
    assert (
        1
        == similarity["same"]
        > similarity["few edits"]
        > 0.75
        > similarity["many edits"]
        > 0.35
    )
    assert similarity["unrelated"] < 0.1
    assert similarity["reordered"] < 0.5 and similarity["repeated"] < 0.5


@pytest.mark.parametrize("length", [10, 30, 300])
def test_similarity_estimates_jaccard_from_matching_slots_at_any_length(spark, length):
    rng = Random(length)
    hasher = OrderMinHash()
    prefix_len = length - length // 3
    prefixes = [prose(rng, prefix_len) for _ in range(150)]
    rows = [
        [f"{prefix} {prose(rng, length - prefix_len)}" for _ in range(2)]
        for prefix in prefixes
    ]
    pairs_df = spark.createDataFrame(rows).select(
        *map(hasher.fingerprint, map(F.col, ["_1", "_2"]))
    )
    pairs_df = pairs_df.toDF("one", "other")
    actual = values(
        pairs_df.withColumn("near", hasher.likeness(pairs_df.one, pairs_df.other))
    )

    for left, right, similarity in actual:
        matching_slots = sum(
            a == b for a, b in zip(wrap(left, 4), wrap(right, 4), strict=True)
        )
        assert similarity == pytest.approx(math.sqrt(matching_slots / 128))
    jaccard = prefix_len / (2 * (length + 1) - prefix_len)
    assert mean(similarity for *_, similarity in actual) == pytest.approx(
        jaccard, abs=0.06
    )
    assert stdev(similarity for *_, similarity in actual) < 0.06


def test_fingerprints_every_edge_case_row(spark):
    actual = values(
        OrderMinHash().fingerprints(make_docs_df(spark, make_edge_case_rows()))
    )
    assert [len(fingerprint) for _, fingerprint in actual] == [512] * len(
        make_edge_case_rows()
    )
    counts = Counter(fingerprint for _, fingerprint in actual)
    assert [doc_id for doc_id, fingerprint in actual if counts[fingerprint] > 1] == [
        None,
        0,
        1,
        2,
        101,
        101,
    ]
    assert OrderMinHash().fingerprints(make_docs_df(spark, [])).count() == 0
