from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from caretally.llm.queries import stored_tokens
from caretally.llm.token_store import TokenStore
from caretally.llm.tokenization import BYTE_VOCABULARY, get_vocabulary_path
from caretally.llm.wavelet import WaveletMatrix
from tests.llm.corpora import make_docs_df, sort_rows, make_edge_case_rows
from tests.support import session_settings, values


@pytest.fixture(scope="module")
def packed_ids():
    tokenizer = Tokenizer.from_file(get_vocabulary_path(BYTE_VOCABULARY))
    return lambda text: np.array(
        tokenizer.encode(text or "").ids + [2], "<u4"
    ).tobytes()


@pytest.mark.parametrize(
    ("length", "symbols"),
    [(0, 1), (1, 1), (9, 1), (512, 2), (5000, 256), (300_000, 100_000)],
)
def test_wavelet_matrix_queries_match_numpy_array(length, symbols):
    ids = np.random.default_rng(length).integers(0, symbols, length).astype("<u4") * 3
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.build(ids).to_bytes())
    assert np.array_equal(matrix.decode(), ids)
    positions = np.arange(length)[::7]
    assert np.array_equal(matrix.access(positions), ids[positions])
    for token in [*ids[:5], 1]:
        assert np.array_equal(matrix.occurrences(token), np.flatnonzero(ids == token))
        assert matrix.count(token) == (ids == token).sum()
        assert matrix.count(token, 3, 700) == (ids[3:700] == token).sum()


def test_edge_case_rows_round_trip_and_are_searchable(spark, tmp_path, packed_ids):
    docs_df = make_docs_df(spark, make_edge_case_rows())
    path = get_vocabulary_path(BYTE_VOCABULARY)
    TokenStore.write(docs_df, str(tmp_path), path, end_id=2, shard_tokens=4)
    store = TokenStore(spark, str(tmp_path))
    actual = sorted(store.documents().collect(), key=lambda row: row.start)
    expected = sort_rows(
        (doc_id, packed_ids(text)) for doc_id, text in make_edge_case_rows()
    )
    assert sort_rows((row.doc_id, row.ids) for row in actual) == expected
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in expected]
    duplicate_id_rows = values(
        docs_df.filter("doc_id = 102").selectExpr("xxhash64(text)", "text")
    )
    assert [row.ids for row in actual if row.doc_id == 102] == [
        packed_ids(text) for _, text in duplicate_id_rows
    ]
    assert [row.start for row in actual[1:]] == [
        row.start + row.n_tokens for row in actual[:-1]
    ]

    ids = np.frombuffer(b"".join(row.ids for row in actual), "<u4").tolist()
    assert values(store.tokens_between(0, 300)) == list(enumerate(ids[:300]))
    assert values(store.counts([2, 64, 49_000])) == [
        (n, ids.count(n)) for n in (2, 64, 49_000)
    ]
    eos_occurrences = [
        (row.start + row.n_tokens - 1, row.doc_id, row.n_tokens - 1) for row in actual
    ]
    assert values(store.occurrences(2)) == eos_occurrences


def test_sample_documents_round_trip_in_under_two_bytes_per_token(
    spark, sample_dir, documents, tmp_path, packed_ids
):
    expected, offset = [], 0
    for document in documents.sort_by("doc_id").to_pylist():
        ids = packed_ids(document["text"])
        expected.append((document["doc_id"], offset, len(ids) // 4, crc32(ids)))
        offset += len(ids) // 4
    assert (
        values(stored_tokens(spark, sample_dir, output_dir=str(tmp_path))) == expected
    )
    assert (
        sum(file.stat().st_size for file in tmp_path.glob("shards.parquet/part-*"))
        < 2 * offset
    )


def test_shards_span_arrow_batches(spark, tmp_path, packed_ids):
    docs_df = make_docs_df(spark, [(n, "a b") for n in range(25)])
    path = get_vocabulary_path(BYTE_VOCABULARY)
    single_partition_small_batch_conf = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "4",
    }
    with session_settings(spark, single_partition_small_batch_conf):
        store = TokenStore.write(
            docs_df, str(tmp_path), path, end_id=2, shard_tokens=29
        )
    shards_df = spark.read.parquet(f"{tmp_path}/shards.parquet")
    assert values(shards_df, "start_in_part", "n_tokens") == [
        (0, 30),
        (30, 30),
        (60, 15),
    ]
    assert values(store.documents()) == [
        (n, 3 * n, 3, packed_ids("a b")) for n in range(25)
    ]


def test_empty_input_creates_empty_store(spark, tmp_path):
    path = get_vocabulary_path(BYTE_VOCABULARY)
    assert (
        TokenStore.write(make_docs_df(spark, []), str(tmp_path), path, 2)
        .documents()
        .count()
        == 0
    )
