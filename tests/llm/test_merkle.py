from collections import defaultdict
from hashlib import sha256
from random import Random

import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from caretally.llm.merkle import DOCUMENT_FIELDS, Manifest, compute_root_from_proof
from caretally.llm.numbering import with_position
from caretally.llm.queries import document_proofs
from tests.llm.corpora import CONFLICTING_COLUMNS, sort_rows, make_edge_case_rows

FIELD_TYPES = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]
SCHEMA = pa.schema(zip(DOCUMENT_FIELDS, FIELD_TYPES, strict=True))
INTERNAL_COLUMNS = "position tree width index node run slot siblings steps origin leaf root proof".split()


def digest(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def compute_leaf_hash(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def build_reference_tree(nodes, arity):
    """Return the Merkle root and the proof path for each input node."""
    paths, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        for path, pos in zip(paths, positions, strict=True):
            start = pos - pos % arity
            path.append(
                ("".join(nodes[start:pos]), "".join(nodes[pos + 1 : start + arity]))
            )
        nodes = [
            digest(*nodes[pos : pos + arity]) for pos in range(0, len(nodes), arity)
        ]
        positions = [pos // arity for pos in positions]
    return nodes[0], paths


def expected_proofs(rows, arity=16):
    """Return (doc_id, source, leaf, subroot, root, proof) per row, building each tree sequentially."""
    by_source = defaultdict(list)
    for source, doc_id, leaf in sort_rows(
        (row[1], row[0], compute_leaf_hash(row)) for row in rows
    ):
        by_source[source].append((doc_id, leaf))
    trees = [
        build_reference_tree([leaf for _, leaf in leaves], arity)
        for leaves in by_source.values()
    ]
    root, subroot_paths = build_reference_tree([subroot for subroot, _ in trees], arity)
    return sort_rows(
        (doc_id, source, leaf, subroot, root, path + subroot_path)
        for source, (subroot, paths), subroot_path in zip(
            by_source, trees, subroot_paths, strict=True
        )
        for (doc_id, leaf), path in zip(by_source[source], paths, strict=True)
    )


def make_merkle_docs_df(spark, rows):
    records = [dict(zip(SCHEMA.names, row, strict=True)) for row in rows]
    docs_df = spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA)).repartition(
        3
    )
    return docs_df.withColumns(
        {name: F.lit("extra") for name in [*CONFLICTING_COLUMNS, *INTERNAL_COLUMNS]}
    )


def test_sample_proofs_match_reference(spark, sample_dir, documents):
    rows = [
        tuple(row.values()) for row in documents.select(DOCUMENT_FIELDS).to_pylist()
    ]
    assert sort_rows(document_proofs(spark, sample_dir).collect()) == expected_proofs(
        rows
    )


def test_deep_trees_with_edge_case_rows_match_reference(spark, tmp_path):
    # The last two sources sort in opposite order in UTF-8 and UTF-16.
    sizes = {"hot": 100, "": 1, "full": 9, "one more": 10, "two": 2, "￿": 3, "🎉": 1}
    sources = [source for source, size in sizes.items() for _ in range(size)]
    ids = Random(0).sample(range(200, 2000), len(sources))
    rows = [
        (n, source, "en", n, f"text {n}")
        for n, source in zip(ids, sources, strict=True)
    ]
    rows += [(doc_id, None, None, None, text) for doc_id, text in make_edge_case_rows()]
    proofs_df = Manifest.write(
        make_merkle_docs_df(spark, rows), str(tmp_path), arity=3
    ).proofs()
    assert sort_rows(proofs_df.collect()) == expected_proofs(rows, arity=3)
    assert proofs_df.filter(
        compute_root_from_proof("leaf", "proof") == F.col("root")
    ).count() == len(rows)


@pytest.mark.parametrize("sources", ["a", "aa", "ab"])
def test_single_node_tree_is_not_rehashed(spark, tmp_path, sources):
    rows = [(n, source, "en", 1, "x") for n, source in enumerate(sources)]
    proofs_df = Manifest.write(make_merkle_docs_df(spark, rows), str(tmp_path)).proofs()
    assert sort_rows(proofs_df.collect()) == expected_proofs(rows)


def test_detects_changed_missing_and_added_rows(spark, tmp_path):
    rows = [(n, "a", "en", 4, "Text") for n in range(6)] + [
        (5, "b", "de", 0, ""),
        (None,) * 5,
    ]
    Manifest.write(make_merkle_docs_df(spark, rows), str(tmp_path))
    changed_rows = [
        (0, "a", "en", 4, "text"),
        (1, "a", None, 4, "Text"),
        (5, "b", "de", 0, None),
    ]
    modified_df = make_merkle_docs_df(
        spark, [*changed_rows, *rows[3:6], rows[-1], (9, "a", "en", 3, "new")]
    )
    manifest = Manifest(spark, str(tmp_path))
    failed_df = manifest.verify(modified_df).filter("NOT verified")
    assert sort_rows(
        failed_df.select("doc_id", "source", F.isnull("folded_root")).collect()
    ) == [
        (0, "a", False),
        (1, "a", False),
        (2, "a", True),
        (5, "b", False),
    ]
    assert sort_rows(manifest.unlisted(modified_df).collect()) == [
        (0,),
        (1,),
        (5,),
        (9,),
    ]


def test_empty_corpus_has_no_root_and_manifest_is_never_overwritten(spark, tmp_path):
    docs_df = make_merkle_docs_df(spark, [])
    manifest = Manifest.write(docs_df, str(tmp_path))
    assert manifest.root is None
    assert manifest.verify(docs_df).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        Manifest.write(docs_df, str(tmp_path))
    with pytest.raises(ValueError, match="arity"):
        Manifest.write(docs_df, str(tmp_path), arity=1)


def test_with_position_spreads_skewed_keys_across_tasks(spark):
    skewed_df = spark.range(4000).select((F.col("id") % 10 == 0).alias("key"))
    numbered_df = with_position(skewed_df, "key")
    assert sort_rows(numbered_df.collect()) == [(n >= 3600, n) for n in range(4000)]
    assert (
        numbered_df.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
        < 1000
    )
