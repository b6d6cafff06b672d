from functools import cache
from hashlib import sha256
from random import Random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from caretally.llm import chunks
from caretally.llm.bpe import BytePairCodec, MergeTable
from caretally.llm.plain_words import PlainWordSplitter, with_plain_word_fast_path
from caretally.llm.queries import token_digests
from caretally.llm.tokenization import (
    BYTE_VOCABULARY,
    WORD_VOCABULARY,
    decode,
    encode,
    build_library_encoder,
    get_vocabulary_path,
)
from tests.llm.corpora import make_docs_df, sort_rows, make_edge_case_rows
from tests.support import values

parametrize_vocabularies = pytest.mark.parametrize(
    "name", [WORD_VOCABULARY, BYTE_VOCABULARY]
)
EDGE_CASE_FRAGMENTS = [
    *"  \n\t\r\x0b\x1c\x85\xa0 　́'sdaaΣİé1!",
    "'ll",
    "<|endoftext|>",
]


@cache
def tools(name):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(name))
    return (
        tokenizer,
        BytePairCodec(tokenizer),
        build_library_encoder(get_vocabulary_path(name)),
    )


def reference_tokenize(name, text):
    tokenizer = tools(name)[0]
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


@parametrize_vocabularies
@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2)).map(
            "".join
        ),
        max_size=4,
    )
)
def test_arbitrary_text_matches_reference_tokenizer(name, texts):
    _, codec, library_encoder = tools(name)
    expected = [reference_tokenize(name, text) for text in texts]
    ids = chunks.ChunkEncoder(codec.encode_chunks).encode(pa.array(texts, pa.string()))
    assert list(zip(ids.to_pylist(), codec.decode(ids))) == expected
    assert library_encoder.encode(pa.array(texts, pa.string())).equals(ids)


@parametrize_vocabularies
def test_splitting_matches_reference_tokenizer_next_to_each_character_class(name):
    tokenizer, codec, library_encoder = tools(name)
    code_points = [*range(0x500), *range(0x2000, 0x2030)]
    texts = [
        f"{adjacent}{chr(code) * 2}{adjacent}"
        for code in code_points
        for adjacent in "Aé.7½ \n"
    ]
    expected = [reference_tokenize(name, text)[0] for text in texts]
    encode_with_fast_path = with_plain_word_fast_path(
        tokenizer, codec.encode_words, codec.encode_chunks
    )
    for encoder in (library_encoder, chunks.ChunkEncoder(encode_with_fast_path)):
        assert encoder.encode(pa.array(texts)).to_pylist() == expected


@parametrize_vocabularies
@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.text(st.characters(max_codepoint=0x490) | st.sampled_from(" \n.1a’")))
)
def test_mostly_plain_text_matches_reference_tokenizer(name, texts):
    actual = tools(name)[2].encode(pa.array(texts, pa.string()))
    assert actual.to_pylist() == [reference_tokenize(name, text)[0] for text in texts]


def test_chunks_with_context_dependent_characters_are_not_plain():
    splitter = PlainWordSplitter(tools(WORD_VOCABULARY)[0])
    non_plain_chunks = [" it's", " e\u0301", " <|endoftext|>", " two  ", " 中"]
    is_plain, words, offsets = splitter.split(
        [" Room12,", *non_plain_chunks, "\n", "\n(A)."]
    )
    assert is_plain.tolist() == [True, *[False] * len(non_plain_chunks), True, True]
    assert words == ["room", "1", "2", ",", "(", "a", ")."]
    assert offsets.tolist() == [0, 4, 4, 7]


def test_unsupported_normalizer_disables_fast_path(tmp_path):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(BYTE_VOCABULARY))
    tokenizer.normalizer = normalizers.Replace("ph", "f")
    tokenizer.save(path := str(tmp_path / "respelling.json"))
    [ids] = build_library_encoder(path).encode(pa.array(["a photo"])).to_pylist()
    assert tokenizer.decode(ids) == "a foto"


@parametrize_vocabularies
def test_very_long_words_match_reference_tokenizer(name):
    rng = Random(0)
    alphabets = [
        ascii_lowercase,
        "ab",
        "-=.",
        ["a" * 301, "the", "n"],
        ["ation", "inter", "é"],
    ]
    words = [
        "".join(rng.choices(alphabet, k=20_000))[:20_000] for alphabet in alphabets
    ]
    actual = chunks.ChunkEncoder(tools(name)[1].encode_chunks).encode(pa.array(words))
    assert actual.to_pylist() == [reference_tokenize(name, word)[0] for word in words]


def test_batched_bpe_merges_match_sequential_merges():
    for seed in range(300):
        rng, merges = Random(seed), {}
        while len(merges) < 6:
            merges.setdefault(
                tuple(rng.choices(range(3 + len(merges)), k=2)), 3 + len(merges)
            )
        word = [
            n for _ in range(80) for n in [rng.randrange(3)] * rng.choice([1, 1, 2, 23])
        ]
        expected = bytes(word)
        for pair, merged_id in merges.items():
            expected = expected.replace(bytes(pair), bytes([merged_id]))
        table = MergeTable(
            np.array([[*pair, merged_id] for pair, merged_id in merges.items()])
        )
        actual, _ = table.merge(np.array(word, np.int32), np.zeros(len(word), np.int32))
        assert actual.tolist() == list(expected)


def test_full_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(chunks, "REMEMBERED_BYTES", 12)
    monkeypatch.setattr(chunks, "CHUNKS_AT_ONCE", 2)
    encoder = chunks.ChunkEncoder(tools(BYTE_VOCABULARY)[1].encode_chunks)
    for text in ["one two three four five", "five six one two", "seven three"]:
        assert (
            encoder.encode(pa.array([text]))[0].as_py()
            == reference_tokenize(BYTE_VOCABULARY, text)[0]
        )


@parametrize_vocabularies
def test_edge_case_rows_encode_and_decode_like_reference_tokenizer(spark, name):
    path = get_vocabulary_path(name)
    result_df = decode(encode(make_docs_df(spark, make_edge_case_rows()), path), path)
    assert values(result_df) == sort_rows(
        (n, *reference_tokenize(name, text)) for n, text in make_edge_case_rows()
    )
    assert decode(encode(make_docs_df(spark, []), path), path).count() == 0


def test_decode_skips_invalid_ids_and_replaces_incomplete_utf8():
    tokenizer, codec, _ = tools(BYTE_VOCABULARY)
    partial_char_ids = tokenizer.encode("🎉").ids[:1]
    id_lists = pa.array(
        [None, [64, None, -1, 10**6, 65], partial_char_ids], pa.list_(pa.int32())
    )
    assert codec.decode(id_lists) == ["", "ab", tokenizer.decode(partial_char_ids)]


def test_sample_document_digests_match_reference_tokenizer(
    spark, sample_dir, documents
):
    expected = []
    for document in documents.to_pylist():
        ids, text = reference_tokenize(WORD_VOCABULARY, document["text"])
        digests = (
            sha256(part.encode()).hexdigest()
            for part in (" ".join(map(str, ids)), text)
        )
        expected.append((document["doc_id"], len(ids), *digests))
    assert values(token_digests(spark, sample_dir)) == sorted(expected)
