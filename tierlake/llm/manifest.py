"""Merkle manifests: a root hash that commits to a whole dataset, with a short inclusion proof for each row.

Hashes are lowercase hex SHA-256, and a parent is the hash of its children's concatenated hashes. Each
source has its own tree, whose leaves are its rows ordered by ``doc_id``. Each level is hashed in groups of
``fan_out`` consecutive nodes, including a final partial group, until one node remains: the source's
*subroot*. The subroots, ordered by source with nulls first, are combined into the *root* in the same way.

Each tree is split into aligned *blocks* a few levels high. A block is a single row that stores each level
as one string, so a parent is the hash of a fixed-width substring and a node's siblings are the substrings
on either side of it. Block roots become the nodes of the next tier of blocks. Proofs are propagated back
down with one-to-one joins, so even a heavily skewed source is distributed across all tasks and no step
handles more than one block at a time. Only built-in Spark functions are used.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.errors import TierlakeError
from tierlake.files import Folder
from tierlake.functions.columns import named
from tierlake.operators.narrowing import KeyFilter
from tierlake.operators.ordering import with_position
from tierlake.operators.skew import hash_salt, with_group_aggregates
from tierlake.scratch import materialize

SUMMARY_FILE = "manifest.json"

_HASH_HEX_LENGTH = 64
_EMPTY_PROOF_SQL = "CAST(array() AS array<struct<left: string, right: string>>)"


@dataclass(frozen=True)
class MerkleLayout:
    """The ``columns`` hashed into each leaf, the column that groups rows into trees, and the tree shape.

    A block covers ``fan_out ** block_height`` nodes. Its height affects how work is split, but not the hashes.
    """

    columns: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")
    group: str = "source"
    fan_out: int = 3
    block_height: int = 5

    def __post_init__(self):
        if self.fan_out < 2 or self.block_height < 1 or self.block_size > 1 << 16:
            raise ValueError(
                "a parent needs two children or more, and a block between 2 and 65,536 nodes"
            )

    @property
    def block_size(self) -> int:
        return self.fan_out**self.block_height

    def leaf(self) -> Column:
        """Return the row hash. Each value is encoded as ``<byte length>:<text>``, and null as ``-``."""
        values = (named(name).cast("string") for name in self.columns)
        encoded = (
            F.coalesce(
                F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")
            )
            for v in values
        )
        return _hash(F.concat(*encoded))


@dataclass(frozen=True)
class Manifest:
    """A stored manifest. ``root`` is None for an empty dataset.

    ``leaves`` holds each row's ``doc_id``, ``leaf``, ``tree`` and ``position``. ``blocks`` holds the bottom-tier
    blocks, each with its ``levels`` and ``above``, the proof suffix shared by all of its leaves.
    """

    layout: MerkleLayout
    root: str | None
    leaves: DataFrame
    blocks: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, location: str) -> Manifest:
        folder = Folder(spark, location)
        summary = json.loads(folder.read_text(SUMMARY_FILE))
        layout = MerkleLayout(
            **{**summary["layout"], "columns": tuple(summary["layout"]["columns"])}
        )
        return cls(
            layout,
            summary["root"],
            *(spark.read.parquet(folder.path(name)) for name in ("leaves", "blocks")),
        )

    def proofs(self) -> DataFrame:
        """Return ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof`` for each row of the dataset.

        A proof has one step per level, holding the concatenated ``left`` and ``right`` sibling hashes.
        """
        return self._with_proofs(self.leaves)

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify each row of ``docs``, returning the ``proofs`` columns plus ``folded_root`` and ``verified``.

        ``folded_root`` is recomputed from the current row and its stored proof, and ``verified`` is true if
        it equals the root. A modified row is checked against the first stored row with the same ID, using
        null-safe equality. A row with an unknown ID has no proof and fails verification.
        """
        hashed = docs.select(
            F.col("doc_id").cast("bigint"), self.layout.leaf().alias("found")
        )
        first_leaf = F.min(F.struct("tree", "position", "leaf"))
        leaves_by_hash = self.leaves.groupBy(F.col("leaf").alias("found")).agg(
            first_leaf.alias("equal")
        )
        leaves_by_id = self.leaves.groupBy(F.col("doc_id").alias("known_id")).agg(
            first_leaf.alias("namesake")
        )
        matched = hashed.join(leaves_by_hash, "found", "left").join(
            leaves_by_id, F.expr("doc_id <=> known_id"), "left"
        )
        stored_leaves = matched.withColumn(
            "stored", F.coalesce("equal", "namesake")
        ).select("doc_id", "found", "stored.*")
        recomputed = self._with_proofs(stored_leaves).withColumn(
            "folded_root", compute_root_from_proof(F.col("found"), F.col("proof"))
        )
        return recomputed.drop("found").withColumn(
            "verified", F.expr("coalesce(folded_root = root, false)")
        )

    def missing(self, docs: DataFrame) -> DataFrame:
        """Return the ``doc_id`` and ``leaf`` of stored rows that have no unchanged copy in ``docs``."""
        current_hashes = docs.select(self.layout.leaf().alias("leaf")).distinct()
        return self.leaves.join(current_hashes, "leaf", "left_anti").select(
            "doc_id", "leaf"
        )

    def unproven(self, trusted_root: str | None) -> DataFrame:
        """Return the ``doc_id`` and ``leaf`` of stored leaves whose proof fails against an independently obtained root.

        ``verify`` trusts the manifest, but anyone who can tamper with a dataset may be able to alter its manifest too.
        """
        is_proven = compute_root_from_proof(F.col("leaf"), F.col("proof")) == F.lit(
            trusted_root
        )
        return (
            self.proofs().filter(~is_proven.eqNullSafe(True)).select("doc_id", "leaf")
        )

    def changes_since(self, older: Manifest) -> DataFrame:
        """Return each ``doc_id`` whose rows differ between two dataset releases, using only their manifests.

        ``rows_added`` and ``rows_removed`` include duplicates. ``change`` is ``added``, ``removed``, or ``changed``
        if both apply. Null IDs are grouped together. Leaves in blocks common to both manifests are skipped.
        """
        if older.layout.columns != self.layout.columns:
            raise TierlakeError(
                "manifests that cover different columns cannot be compared"
            )
        manifests = {1: self, -1: older}
        content_hash = F.coalesce(_hash(F.get("levels", 0)), "subroot").alias("content")
        block_dfs = (
            manifest.blocks.select(
                "tree", "block", content_hash, F.lit(sign).alias("sign")
            )
            for sign, manifest in manifests.items()
        )
        blocks = DataFrame.union(*block_dfs)
        join_keys = ["sign", "tree", "block"]
        changed_hashes = (
            blocks.groupBy("content")
            .agg(F.sum("sign").alias("surplus"))
            .filter("surplus <> 0")
        )
        changed_blocks = materialize(
            blocks.join(changed_hashes, "content", "left_semi").select(*join_keys)
        )
        leaf_dfs = (
            manifest._in_blocks(manifest.leaves).withColumn("sign", F.lit(sign))
            for sign, manifest in manifests.items()
        )
        candidate_leaves = (
            KeyFilter(changed_blocks, join_keys)
            .apply(DataFrame.union(*leaf_dfs))
            .join(changed_blocks, join_keys, "left_semi")
        )
        deltas = (
            candidate_leaves.groupBy("doc_id", "leaf")
            .agg(F.sum("sign").alias("gain"))
            .filter("gain <> 0")
        )
        count_exprs = map(
            F.expr,
            [
                "sum(greatest(gain, 0)) AS rows_added",
                "sum(greatest(-gain, 0)) AS rows_removed",
            ],
        )
        change_sql = "CASE WHEN rows_removed = 0 THEN 'added' WHEN rows_added = 0 THEN 'removed' ELSE 'changed' END"
        return (
            deltas.groupBy("doc_id")
            .agg(*count_exprs)
            .withColumn("change", F.expr(change_sql))
        )

    def _in_blocks(self, leaves: DataFrame) -> DataFrame:
        return leaves.withColumn(
            "block", F.expr(f"position div {self.layout.block_size}")
        )

    def _with_proofs(self, leaves: DataFrame) -> DataFrame:
        block_size = self.layout.block_size
        joined = self._in_blocks(leaves).join(self.blocks, ["tree", "block"], "left")
        proof = F.concat(
            _block_proof_steps(F.col("position") % block_size, self.layout), "above"
        ).alias("proof")
        passthrough_cols = (
            name for name in leaves.columns if name not in ("tree", "position", "size")
        )
        return joined.select(
            *passthrough_cols,
            "subroot",
            F.lit(self.root).cast("string").alias("root"),
            proof,
        )


def write_manifest(
    docs: DataFrame, location: str, layout: MerkleLayout = MerkleLayout()
) -> Manifest:
    """Hash every row of ``docs`` and write the trees to ``location``, which must not already contain a manifest.

    Nulls and empty strings hash differently, and long text is hashed in full. A null source gets its own
    tree, and null IDs sort first within a source. Rows that share an ID, including exact duplicates, each
    get a leaf and are ordered by hash. An empty table has no root. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = Folder(spark, location)
    if folder.exists(SUMMARY_FILE):
        raise TierlakeError(f"{location} already holds a manifest")
    _build_leaves(docs, layout).write.parquet(folder.path("leaves"))
    leaves = spark.read.parquet(folder.path("leaves")).withColumnRenamed("leaf", "node")
    tiers = _build_tiers(leaves, leaves.agg(F.max("size")).first()[0] or 0, layout)

    subroots = with_position(
        tiers[-1].select(F.col("tree").alias("source"), "node"), ["source"]
    )
    n_sources = subroots.count()
    root_tiers = _build_tiers(
        subroots.withColumns({"tree": F.lit(0), "size": F.lit(n_sources)}),
        n_sources,
        layout,
    )
    root_block = root_tiers[-1].selectExpr(
        "tree", "block", f"{_EMPTY_PROOF_SQL} AS above"
    )
    subroot_proofs = _build_node_proofs(
        _propagate_proofs(root_tiers, root_block, layout), layout
    )
    top_blocks = subroots.join(
        subroot_proofs.select("position", "above"), "position"
    ).selectExpr("source AS tree", "0L AS block", "above", "node AS subroot")
    _propagate_proofs(tiers, top_blocks, layout).write.parquet(folder.path("blocks"))

    root = next((row.node for row in root_tiers[-1].select("node").collect()), None)
    folder.write_bytes(
        SUMMARY_FILE,
        json.dumps(
            {"layout": asdict(layout), "root": root, "sources": n_sources}
        ).encode(),
    )
    return Manifest.read(spark, location)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the Merkle root from ``leaf`` and its ``proof``."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: _hash(F.concat(step["left"], node, step["right"])),
    )


def proof_digest(proof: Column) -> Column:
    """Hash all siblings in a proof, concatenated level by level from left to right."""
    return _hash(
        F.array_join(
            F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""
        )
    )


def _hash(text: Column) -> Column:
    return F.sha2(text, 256)


def _build_leaves(docs: DataFrame, layout: MerkleLayout) -> DataFrame:
    """Hash each row into a leaf and assign its ``position`` in a ``tree`` of ``size`` leaves.

    A tree's ID is the global offset of its first leaf.
    """
    group = named(layout.group).alias("group")
    hashed = docs.select(
        F.col("doc_id").cast("bigint"), group, layout.leaf().alias("leaf")
    )
    # Materialize first, or sampling for range partition boundaries would hash every text again.
    ordered = with_position(
        materialize(hashed), ["group", "doc_id", "leaf"]
    ).withColumn("group", F.struct("group"))
    position = F.col("position")
    salt = hash_salt(F.expr(f"position div {layout.block_size}"))
    grouped = with_group_aggregates(
        ordered, ["group"], salt, tree=(F.min, position), size=(F.sum, F.lit(1))
    )
    return grouped.select(
        "doc_id", "leaf", "tree", (position - F.col("tree")).alias("position"), "size"
    )


def _build_tiers(
    nodes: DataFrame, max_tree_size: int, layout: MerkleLayout
) -> list[DataFrame]:
    """Build block tiers bottom-up until each tree has one block. No tree may exceed ``max_tree_size`` input nodes."""
    tiers = []
    while not tiers or max_tree_size > layout.block_size ** len(tiers):
        tiers.append(materialize(_build_blocks(nodes, layout)))
        nodes = tiers[-1].withColumnRenamed("block", "position")
    return tiers


def _build_blocks(nodes: DataFrame, layout: MerkleLayout) -> DataFrame:
    """Build one row per ``block``, with its ``levels`` bottom-up, its root as ``node``, and its tier's ``size``.

    Hashing stops once a tree is reduced to one node, so its top block may have fewer levels, or none.
    """
    chunk_length = _HASH_HEX_LENGTH * layout.fan_out
    heights = range(layout.block_height)
    sorted_nodes = F.sort_array(F.collect_list(F.struct("position", "node")))
    blocks = nodes.groupBy(
        "tree", "size", F.expr(f"position div {layout.block_size} AS block")
    ).agg(F.array_join(sorted_nodes["node"], "").alias("level_0"))
    for height in heights:
        level = f"level_{height}"
        offsets = f"sequence(1, octet_length({level}), {chunk_length})"
        parents = f"transform({offsets}, at -> sha2(substring({level}, at, {chunk_length}), 256))"
        next_level = (
            f"IF(size > {layout.fan_out**height}, array_join({parents}, ''), {level})"
        )
        blocks = blocks.withColumn(f"level_{height + 1}", F.expr(next_level))
    levels = ", ".join(
        f"IF(size > {layout.fan_out**height}, level_{height}, NULL)"
        for height in heights
    )
    return blocks.selectExpr(
        "tree",
        "block",
        f"array_compact(array({levels})) AS levels",
        f"level_{layout.block_height} AS node",
        f"(size - 1) div {layout.block_size} + 1 AS size",
    )


def _block_proof_steps(slot: Column, layout: MerkleLayout) -> Column:
    """Return the proof steps from the node at ``slot`` in a block to the block's root."""
    subtree_sizes = F.lit(
        [layout.fan_out**height for height in range(layout.block_height)]
    )

    def build_step(level: Column, height: Column) -> Column:
        def slice_nodes(start: Column, count: Column) -> Column:
            return F.substring(
                level,
                (start * _HASH_HEX_LENGTH + 1).cast("int"),
                (count * _HASH_HEX_LENGTH).cast("int"),
            )

        index = F.floor(slot / subtree_sizes[height])
        n_left = index % layout.fan_out
        n_right = layout.fan_out - 1 - n_left
        return F.struct(
            slice_nodes(index - n_left, n_left).alias("left"),
            slice_nodes(index + 1, n_right).alias("right"),
        )

    return F.transform("levels", build_step)


def _propagate_proofs(
    tiers: list[DataFrame], top_blocks: DataFrame, layout: MerkleLayout
) -> DataFrame:
    """Propagate proofs (``above``) and any extra columns from ``top_blocks`` down to the bottom-tier blocks."""
    blocks = None
    for tier in reversed(tiers):
        block_proofs = (
            top_blocks
            if blocks is None
            else _build_node_proofs(blocks, layout).withColumnRenamed(
                "position", "block"
            )
        )
        # The merge hint stops Spark from broadcasting the proofs based on their small pre-explode size estimate.
        blocks = tier.select("tree", "block", "levels").join(
            block_proofs.hint("merge"), ["tree", "block"]
        )
    return blocks


def _build_node_proofs(blocks: DataFrame, layout: MerkleLayout) -> DataFrame:
    """Explode each block into one row per bottom-level node, with its ``position`` and full proof as ``above``."""
    n_nodes = F.coalesce(
        F.octet_length(F.get("levels", 0)) / _HASH_HEX_LENGTH, F.lit(1)
    ).cast("int")
    block_steps = F.transform(
        F.sequence(F.lit(0), n_nodes - 1), lambda slot: _block_proof_steps(slot, layout)
    )
    passthrough_cols = [
        name for name in blocks.columns if name not in ("block", "levels", "above")
    ]
    return blocks.select(
        *passthrough_cols,
        "block",
        "above",
        F.posexplode(block_steps).alias("slot", "steps"),
    ).select(
        *passthrough_cols,
        (F.col("block") * layout.block_size + F.col("slot")).alias("position"),
        F.concat("steps", "above").alias("above"),
    )
