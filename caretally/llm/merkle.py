"""Merkle manifest for a corpus: one root hash for all rows and an inclusion proof for each row.

Each row is a leaf. Within a source, leaves are sorted by ``doc_id``, and each run of ``arity``
consecutive nodes is hashed into a parent until one node remains, the source's subroot. The subroots
are sorted by source and hashed the same way to produce the root. A parent is the SHA-256 of its
children's concatenated hex digests. The last run of a level is hashed even if it has only one node.

Proofs are built by pointer jumping. Each inner node starts with the proof step to its parent. Each
self-join appends the ancestor's steps and advances the pointer, doubling the distance covered.
Leaves are joined last, so the full per-leaf proofs are never shuffled or stored.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally.llm.lookups import skewed_join
from caretally.llm.numbering import with_position
from caretally.operators.joins import join_null_safe, union_all
from caretally.sources.parquet import read_stored_table, stage, write_table

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_DIGEST_BYTES = 32
_PROOF_STEPS_TYPE = "array<struct<left: binary, right: binary>>"
_ORIGIN_TYPE = "struct<source: string, subroot: binary>"


def leaf_digest(fields: Sequence[str] = DOCUMENT_FIELDS) -> Column:
    """Return a row's SHA-256, encoding each field as ``<byte length>:<text>``, or ``-`` if null."""
    values = [F.col(field).cast("string") for field in fields]
    prefixed = [
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    ]
    return F.sha2(F.concat(*(F.coalesce(value, F.lit("-")) for value in prefixed)), 256)


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the root hash from a leaf and its proof. Returns null for a null leaf."""
    return F.aggregate(
        proof,
        leaf,
        lambda acc, step: F.sha2(F.concat(step["left"], acc, step["right"]), 256),
    )


class Manifest:
    """A Merkle manifest stored in a directory. ``root`` is None if the corpus was empty."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.root, self.fields = read_stored_table(spark, path, "root").first()
        self._leaves = read_stored_table(spark, path, "leaves")
        self._runs = read_stored_table(spark, path, "runs")

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        fields: Sequence[str] = DOCUMENT_FIELDS,
        arity: int = 16,
    ) -> "Manifest":
        """Hash the ``fields`` of every row and write a new manifest. Fails if one already exists.

        Texts are never truncated, and null hashes differently from empty in every field. Null
        sources and null ids sort first. Rows with the same id are ordered by digest, and each
        duplicate row gets its own leaf. Other columns are ignored.
        """
        if arity < 2:
            raise ValueError(f"arity must be at least 2, not {arity}")
        source_trees = _build_forest(_leaves_by_source(docs, fields), arity, height=0)
        root_tree = _build_forest(
            _subroots_as_leaves(source_trees.tops), arity, source_trees.height
        )
        parents = union_all([source_trees.parents, root_tree.parents])
        root_node = root_tree.tops.select("node")
        nodes = _explode_children(parents, root_node)

        leaves = nodes.filter("node.level = 0").select("node.*", "run", "slot")
        write_table(leaves.drop("level", "name"), path, "leaves")
        paths = _paths_to_root(nodes.filter("node.level > 0"), root_tree.height)
        runs = parents.filter(F.array_contains("children.level", 0)).select(
            "node.name", "siblings"
        )
        runs = runs.join(paths.hint("merge"), "name")
        write_table(
            runs.select(F.col("name").alias("run"), "siblings", "steps", "origin"),
            path,
            "runs",
        )
        # Write the root last as a commit marker, so an incomplete manifest cannot be opened.
        root = root_node.agg(_to_hex(F.max("node.digest")).alias("root"))
        write_table(root.withColumn("fields", F.lit(list(fields))), path, "root")
        return cls(docs.sparkSession, path)

    def proofs(self) -> DataFrame:
        """Return ``doc_id``, ``source``, ``leaf``, ``subroot``, ``root`` and ``proof`` per leaf.

        A proof has one step per level, from the leaf up. Each step holds the concatenated sibling
        digests to the ``left`` and ``right`` of the node in its run. All digests are lowercase hex.
        """
        return self._with_proofs(self._leaves)

    def verify(self, docs: DataFrame) -> DataFrame:
        """Return the proofs with ``folded_root``, recomputed from ``docs``, and a ``verified`` flag.

        Rows are matched to leaves by ``doc_id``. If several rows share an id, an unchanged one is
        preferred. A leaf whose id is missing has a null ``folded_root`` and fails verification.
        """
        doc_digests = stage(_compute_leaf_digests(docs, self.fields))
        distinct_digests = doc_digests.select(
            "digest", F.col("digest").alias("unchanged")
        ).distinct()
        digest_by_id = doc_digests.groupBy("doc_id").agg(
            F.min("digest").alias("namesake")
        )
        matched = join_null_safe(self._leaves, distinct_digests, ["digest"], "left")
        matched = join_null_safe(matched, digest_by_id, ["doc_id"], "left")
        matched_digest = _to_hex(F.coalesce("unchanged", "namesake")).alias("found")
        return (
            self._with_proofs(matched, matched_digest)
            .withColumn("folded_root", compute_root_from_proof("found", "proof"))
            .withColumn("verified", F.col("folded_root").eqNullSafe(F.col("root")))
            .drop("found")
        )

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return the ``doc_id`` of each row added or modified since the manifest was written."""
        doc_digests = _compute_leaf_digests(docs, self.fields)
        return doc_digests.join(
            self._leaves.select("digest"), "digest", "left_anti"
        ).select("doc_id")

    def _with_proofs(self, leaves: DataFrame, *extra_cols: Column) -> DataFrame:
        runs = self._runs.withColumnRenamed("origin", "origin_above")
        origin = F.coalesce("origin", "origin_above")
        steps = F.concat(_step_to_parent(), F.coalesce("steps", _empty_path()))

        def hex_encode_step(step: Column) -> Column:
            return F.struct(
                *(_to_hex(step[side]).alias(side) for side in ("left", "right"))
            )

        # Force a sort-merge join: paths compress well, so file size understates in-memory size.
        return leaves.join(runs.hint("merge"), "run", "left").select(
            "doc_id",
            origin["source"].alias("source"),
            _to_hex("digest").alias("leaf"),
            _to_hex(origin["subroot"]).alias("subroot"),
            F.lit(self.root).cast("string").alias("root"),
            F.transform(steps, hex_encode_step).alias("proof"),
            *extra_cols,
        )


class _Forest(NamedTuple):
    """A set of Merkle trees: inner nodes with their children, tree roots, and the highest level."""

    parents: DataFrame
    tops: DataFrame
    height: int


def _compute_leaf_digests(
    docs: DataFrame, fields: Sequence[str], *extra_cols: Column
) -> DataFrame:
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return docs.select(
        doc_id, F.unhex(leaf_digest(fields)).alias("digest"), *extra_cols
    )


def _leaves_by_source(docs: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return each leaf with its source's ``tree`` id, the tree's ``width`` and its ``index``."""
    digests = _compute_leaf_digests(
        docs, fields, F.col("source").cast("string").alias("source")
    )
    leaves = with_position(digests, "source", "doc_id", "digest")
    tree_aggs = F.min("position").alias("tree"), F.count("*").alias("width")
    trees = leaves.groupBy("source").agg(*tree_aggs)
    return skewed_join(leaves, stage(trees), "source").select(
        "source",
        "tree",
        "width",
        (F.col("position") - F.col("tree")).alias("index"),
        _make_node(0, F.col("digest"), doc_id=F.col("doc_id")),
    )


def _subroots_as_leaves(subroots: DataFrame) -> DataFrame:
    """Arrange the subroots as the bottom level of a single tree, tagging each with its ``origin``."""
    ordered = with_position(subroots.select("source", "tree", "node"), "tree")
    origin = F.struct("source", F.col("node.digest").alias("subroot"))
    return ordered.select(
        F.lit(None).cast("string").alias("source"),
        F.lit(0).cast("long").alias("tree"),
        F.lit(ordered.count()).cast("long").alias("width"),
        F.col("position").alias("index"),
        F.col("node").withField("origin", origin).alias("node"),
    )


def _build_forest(nodes: DataFrame, arity: int, height: int) -> _Forest:
    """Build all trees together, level by level. No aggregation group exceeds ``arity`` nodes."""
    max_width = nodes.agg(F.max("width")).first()[0] or 1
    parents = [_build_parent_level(nodes.limit(0), arity, height)]
    roots = [nodes.filter("width = 1")]
    while max_width > 1:
        height = height + 1
        max_width = -(-max_width // arity)
        parents.append(
            stage(_build_parent_level(nodes.filter("width > 1"), arity, height))
        )
        nodes = parents[-1].drop("children", "siblings")
        roots.append(nodes.filter("width = 1"))
    return _Forest(union_all(parents), union_all(roots), height)


def _build_parent_level(nodes: DataFrame, arity: int, level: int) -> DataFrame:
    """Build parent nodes with their ``children`` and concatenated child digests (``siblings``)."""
    run = F.expr(f"index DIV {arity}").alias("run")
    width = F.expr(f"(width + {arity - 1}) DIV {arity}").alias("width")
    children = F.sort_array(F.collect_list(F.struct("index", "node")))["node"]
    siblings = F.array_join(F.transform("children.digest", _to_hex), "")
    name = F.concat_ws("/", F.lit(str(level)), "tree", "run")
    return (
        nodes.groupBy("source", "tree", width, run)
        .agg(children.alias("children"))
        .withColumn("siblings", siblings)
        .select(
            "source",
            "tree",
            "width",
            F.col("run").alias("index"),
            _make_node(level, F.unhex(F.sha2("siblings", 256)), name=name),
            "children",
            F.unhex("siblings").alias("siblings"),
        )
    )


def _explode_children(parents: DataFrame, root: DataFrame) -> DataFrame:
    """Return each node with its parent's name (``run``) and its ``slot``, both null for the root."""
    children = F.posexplode("children").alias("slot", "node")
    return union_all(
        [parents.select(F.col("node.name").alias("run"), "siblings", children), root]
    )


def _paths_to_root(inner_nodes: DataFrame, height: int) -> DataFrame:
    """Return each inner node's ``name``, its ``steps`` to the root and the ``origin`` on that path.

    The join key grows more skewed each iteration as pointers converge on the few nodes near the
    root, so those ancestors are broadcast and the rows pointing at them are not shuffled. A node
    with a complete path has a null ancestor and is not shuffled either.
    """
    paths = inner_nodes.select(
        "node.name",
        "node.level",
        "node.origin",
        F.col("run").alias("ancestor"),
        _step_to_parent().alias("steps"),
    )
    distance = 1
    while distance < height:
        ancestors = paths.filter(F.col("level") > distance).select(
            F.col("name").alias("ancestor"),
            F.struct("origin", "ancestor", "steps").alias("above"),
        )
        paths = stage(
            skewed_join(paths, ancestors, "ancestor", "left").select(
                "name",
                "level",
                F.coalesce("origin", "above.origin").alias("origin"),
                "above.ancestor",
                F.concat("steps", F.coalesce("above.steps", _empty_path())).alias(
                    "steps"
                ),
            )
        )
        distance *= 2
    return paths


def _make_node(
    level: int,
    digest: Column,
    *,
    name: Column | None = None,
    doc_id: Column | None = None,
) -> Column:
    """Build a node struct. Inner nodes have a ``name``; leaves have level 0 and a ``doc_id``."""
    return F.struct(
        F.lit(level).alias("level"),
        F.lit(name).cast("string").alias("name"),
        F.lit(doc_id).cast("long").alias("doc_id"),
        digest.alias("digest"),
        F.lit(None).cast(_ORIGIN_TYPE).alias("origin"),
    ).alias("node")


def _step_to_parent() -> Column:
    """Return the one-step path from the node at ``slot`` to its parent (empty for the root)."""
    start = F.col("slot") * _DIGEST_BYTES
    step = F.struct(
        F.substr("siblings", F.lit(1), start).alias("left"),
        F.substr("siblings", start + _DIGEST_BYTES + 1).alias("right"),
    )
    return F.when(F.isnotnull("slot"), F.array(step)).otherwise(_empty_path())


def _empty_path() -> Column:
    return F.array().cast(_PROOF_STEPS_TYPE)


def _to_hex(digests: Column | str) -> Column:
    return F.lower(F.hex(digests))
