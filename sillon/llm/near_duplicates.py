"""Near-duplicate detection using the Chosen Path set similarity join (Christiani, Pagh and Sivertsen, 2018).

1. Compute a sketch for every document and deduplicate documents with identical shingle sets.
2. Build several independent trees. Each node selects MinHash functions based on its random id and partitions its
   documents by their hash values. Small nodes become leaves, as do large nodes whose documents are so similar that
   splitting would mostly separate true pairs. Only ids and sketches are shuffled in this step.
3. Group overlapping leaves so that each full shingle set is fetched once rather than once per tree.
4. Compare all pairs in each group on their full sets, in tiles of bounded size. A tile emits one edge per document.
5. Compute the connected components of the resulting graph.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sillon.execution import union_all
from sillon.llm import arrays
from sillon.llm.components import connected_components, find_local_roots
from sillon.llm.frames import (
    Columns,
    StepMaterializer,
    document_id,
    materialize_result,
    look_up,
    map_batches,
    map_groups,
    text_bytes,
)
from sillon.llm.shingles import (
    SIGNATURE_SIZE,
    compute_intersection_sizes,
    compute_minhash_signatures,
    build_shingle_sets,
)
from sillon.operators.keyed import attach

_TOKENS_PER_LEVEL = 3
_SKETCH_BITS = 64
# Fixed overhead, in shingles, added to each set's weight. This also caps the number of short documents per block.
_SET_OVERHEAD = 512
_SKETCH_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, signature binary, sketch long"
)
_LINKS_SCHEMA = "home long, doc_id long, root long, settled boolean"


@dataclass(frozen=True)
class ChosenPathConfig:
    """Similarity threshold and tuning parameters for the Chosen Path join.

    Two documents match if the Jaccard similarity of their ``shingle_words``-word shingle sets is at least
    ``threshold``. ``recall`` is the target probability of finding a pair exactly at the threshold; more similar pairs
    are missed far less often. Nodes with at most ``leaf_size`` documents are not split, and each task compares two
    blocks of ``block_shingles`` shingles.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    leaf_size: int = 256
    block_shingles: int = 2**20
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.leaf_size, self.block_shingles) < 1:
            raise ValueError(
                "shingle_words, leaf_size and block_shingles must be at least 1"
            )
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")

    @property
    def dense_similarity(self) -> float:
        """Mean similarity at or above which a node is not split. Below it, a true pair lands in the next large node
        at most half as often as it stays together."""
        return self.threshold * 0.5 ** (1 / _TOKENS_PER_LEVEL)

    @property
    def trees(self) -> int:
        """Number of trees needed for the target recall, given the probability that a pair shares a leaf at any depth."""
        same_leaf_prob = self.threshold**_TOKENS_PER_LEVEL / 2
        recall_per_tree = min(same_leaf_prob / (1 - same_leaf_prob), self.recall)
        return math.ceil(math.log(1 - self.recall) / math.log(1 - recall_per_tree))


def cluster_near_duplicates(
    docs: DataFrame, settings: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the cluster's smallest id) and ``kept`` for each input row.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle counts as a
    single shingle; null and blank texts have no shingles and match nothing. Texts are never truncated, and no match
    is below the threshold. Rows that share an id form a single graph node. A row with a null id matches nothing, has
    no component and is kept. Other columns are ignored, and empty input yields an empty result.
    """
    texts = docs.select(document_id().alias("doc_id"), text_bytes().alias("text"))
    with StepMaterializer(docs.sparkSession) as steps:
        sketches = steps.keep(
            map_batches(texts, partial(_compute_sketches, settings), _SKETCH_SCHEMA)
        )
        valid = sketches.where(F.isnotnull("doc_id") & (F.col("n_shingles") > 0))
        unique_sets = steps.keep(
            valid.groupBy("digest", "signature", "sketch").agg(
                F.min("doc_id").alias("doc_id")
            )
        )
        canonical_ids = unique_sets.select("digest", F.col("doc_id").alias("root"))
        exact_edges = attach(valid, canonical_ids, ["digest"], "inner").select(
            "doc_id", "root"
        )

        doc_groups = steps.keep(
            _group_overlapping_leaves(_build_tree_leaves(unique_sets, settings, steps))
        )
        members = steps.keep(_fetch_shingle_sets(texts, doc_groups, settings))
        components = connected_components(
            exact_edges.union(_compare_within_groups(members, settings, steps)), steps
        )

        labelled = attach(
            sketches, components.withColumnRenamed("node", "doc_id"), ["doc_id"]
        )
        component_id = F.coalesce("root", "doc_id").alias("component_id")
        return materialize_result(
            labelled.select(
                "doc_id", "n_shingles", component_id, F.isnull("root").alias("kept")
            )
        )


def drop_near_duplicates(
    docs: DataFrame, settings: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Keep one row per cluster, the one with the smallest id, preserving the schema. Rows with a null id are all kept."""
    clusters = cluster_near_duplicates(docs, settings).where(F.isnotnull("doc_id"))
    id_counts = clusters.groupBy("doc_id", "kept").count()
    duplicate_ids = materialize_result(
        id_counts.where(~F.col("kept") | (F.col("count") > 1)).drop("count")
    )
    joined, duplicate_match = look_up(docs, duplicate_ids, doc_id=document_id())
    unique_rows = joined.where(duplicate_match.isNull()).drop(duplicate_match)
    if duplicate_ids.where("kept").isEmpty():
        return unique_rows
    repeated_id_rows = joined.where(duplicate_match["kept"]).drop(duplicate_match)
    deduped = repeated_id_rows.groupBy(document_id()).agg(
        F.min_by(F.struct("*"), F.xxhash64("text")).alias("row")
    )
    return unique_rows.union(deduped.select("row.*"))


def _compute_sketches(
    settings: ChosenPathConfig, doc_id: pa.Array, text: pa.Array
) -> Columns:
    shingle_sets = build_shingle_sets(text, settings.shingle_words)
    signatures = compute_minhash_signatures(shingle_sets, settings.seed)
    return {
        "doc_id": doc_id,
        "n_shingles": [len(shingles) for shingles in shingle_sets],
        "digest": [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
        "signature": [row.tobytes() for row in signatures],
        "sketch": np.packbits(signatures[:, :_SKETCH_BITS] & 1, axis=1)
        .view(np.int64)
        .ravel(),
    }


def _build_tree_leaves(
    unique_sets: DataFrame, settings: ChosenPathConfig, steps: StepMaterializer
) -> DataFrame:
    """Build all trees breadth-first and return one row per leaf ``node`` and ``doc_id``, with the leaf's ``size`` and
    smallest id (``first``)."""
    roots = F.array(
        *(
            F.xxhash64(F.lit(settings.seed), F.lit(tree))
            for tree in range(settings.trees)
        )
    )
    frontier = unique_sets.withColumn("node", F.explode(roots))
    leaves = []
    while True:
        children = frontier.select(_child_node_id().alias("node"), "doc_id", "sketch")
        node_stats = children.groupBy("node").agg(
            F.count("*").alias("size"), F.min("doc_id").alias("first")
        )
        level = steps.keep(
            attach(children, node_stats.where(F.col("size") > 1), ["node"], "inner")
        )

        oversized = (
            level.where(F.col("size") > settings.leaf_size)
            .groupBy("node")
            .agg(_mean_similarity().alias("mean"))
        )
        to_split = steps.keep(
            oversized.where(F.col("mean") < settings.dense_similarity).select("node")
        )
        leaves.append(level.join(to_split, "node", "anti"))
        if to_split.isEmpty():
            return union_all(leaves)
        frontier = (
            level.join(to_split, "node", "semi")
            .select("node", "doc_id")
            .join(unique_sets, "doc_id")
        )


def _child_node_id() -> Column:
    """Return the id of a document's child node. The running path hash selects each successive MinHash function."""
    path_hash = F.col("node")
    for _ in range(_TOKENS_PER_LEVEL):
        hash_index = F.pmod(path_hash, F.lit(SIGNATURE_SIZE)).cast("int")
        path_hash = F.xxhash64(
            path_hash, F.substring("signature", 2 * hash_index + 1, 2)
        )
    return path_hash


def _mean_similarity() -> Column:
    """Return an aggregate that estimates a node's mean pairwise Jaccard similarity from the bias of each sketch bit."""
    bit_mean_exprs = (f"avg(getbit(sketch, {bit}))" for bit in range(_SKETCH_BITS))
    bit_means = F.expr(f"array({', '.join(bit_mean_exprs)})")
    return (
        F.aggregate(
            bit_means, F.lit(0.0), lambda acc, bit_mean: acc + (2 * bit_mean - 1) ** 2
        )
        / _SKETCH_BITS
    )


def _group_overlapping_leaves(leaves: DataFrame) -> DataFrame:
    """Assign each leaf a group id (``home``): the smallest document id in any leaf it overlaps.

    Grouping is not transitive, so long chains of leaves do not collapse into one group. Returns each document's groups
    (``homes``), where ``centrality`` is the total size of the leaves that contain the document in that group.
    """
    labelled = leaves.withColumn(
        "label", F.min("first").over(Window.partitionBy("doc_id"))
    )
    grouped = attach(
        leaves,
        labelled.groupBy("node").agg(F.min("label").alias("home")),
        ["node"],
        "inner",
    )
    memberships = (
        grouped.repartition("doc_id")
        .groupBy("doc_id", "home")
        .agg(F.sum("size").alias("centrality"))
    )
    return memberships.groupBy("doc_id").agg(
        F.collect_list(F.struct("home", "centrality")).alias("homes")
    )


def _fetch_shingle_sets(
    texts: DataFrame, doc_groups: DataFrame, settings: ChosenPathConfig
) -> DataFrame:
    def shingle_batch(doc_id: pa.Array, text: pa.Array, homes: pa.Array) -> Columns:
        shingle_sets = build_shingle_sets(text, settings.shingle_words)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        packed = arrays.pack_bytes(
            np.concatenate(shingle_sets).view(np.uint8),
            8 * arrays.lengths_to_offsets(sizes),
        )
        return {
            "doc_id": doc_id,
            "shingles": packed,
            "weight": sizes + _SET_OVERHEAD,
            "homes": homes,
        }

    schema = "doc_id long, shingles binary, weight long, homes array<struct<home: long, centrality: long>>"
    shingled = map_batches(
        texts.join(doc_groups.hint("shuffle_hash"), "doc_id"), shingle_batch, schema
    )
    return shingled.select("doc_id", "shingles", "weight", F.inline("homes")).distinct()


def _compare_within_groups(
    members: DataFrame, settings: ChosenPathConfig, steps: StepMaterializer
) -> DataFrame:
    """Return enough edges to connect all matching documents within each group.

    Each block is first compared with itself and with the group's pivot, its most central document. Documents
    connected to the pivot are resolved (``settled``): further edges between them would not change the components.
    Only unresolved documents are then compared with the whole group, so for a large group of near duplicates the
    number of tiles is linear rather than quadratic in the number of blocks.
    """
    pivot_id = F.max(F.struct("centrality", "doc_id"))["doc_id"]
    groups = members.groupBy("home").agg(
        _block_count(F.col("weight"), settings).alias("blocks"), pivot_id.alias("pivot")
    )
    large_groups = steps.keep(groups.where(F.col("blocks") > 1))
    is_pivot = F.col("doc_id").eqNullSafe(F.col("pivot"))
    n_blocks = F.coalesce("blocks", F.lit(1))
    block_ids = F.when(is_pivot, F.sequence(F.lit(0), n_blocks - 1)).otherwise(
        F.array(_assign_block(n_blocks))
    )
    tiles = attach(members, large_groups, ["home"]).withColumns(
        {"is_pivot": is_pivot, "block": F.explode(block_ids)}
    )
    block_edges = steps.keep(
        _link_tiles(
            tiles.withColumns({"low": F.col("block"), "high": F.col("block")}), settings
        )
    )

    statuses = (
        block_edges.join(large_groups, "home", "semi")
        .select("home", "doc_id", "settled")
        .distinct()
    )
    if statuses.where(~F.col("settled")).isEmpty():
        return block_edges.select("doc_id", "root")
    large_members = steps.keep(
        members.join(large_groups, "home", "semi").join(statuses, ["home", "doc_id"])
    )
    return block_edges.union(
        _link_tiles(_build_unresolved_tiles(large_members, settings), settings)
    ).select("doc_id", "root")


def _build_unresolved_tiles(
    members: DataFrame, settings: ChosenPathConfig
) -> DataFrame:
    """Pair each block of unresolved documents with every block in its group."""
    is_resolved = F.col("settled")
    n_unresolved = F.col("loose_blocks")
    block_counts = members.groupBy("home").agg(
        _block_count(F.when(~is_resolved, F.col("weight")), settings).alias(
            "loose_blocks"
        ),
        _block_count(F.when(is_resolved, F.col("weight")), settings).alias(
            "settled_blocks"
        ),
    )
    block = F.when(
        is_resolved, n_unresolved + _assign_block(F.col("settled_blocks"))
    ).otherwise(_assign_block(n_unresolved))
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(is_resolved, n_unresolved).otherwise(
            n_unresolved + F.col("settled_blocks")
        )
        - 1,
    )
    assigned = attach(
        members, block_counts.where(n_unresolved > 0), ["home"], "inner"
    ).withColumn("block", block)
    tile_cols = {
        "low": F.least("block", "partner"),
        "high": F.greatest("block", "partner"),
        "is_pivot": F.lit(False),
    }
    return assigned.withColumn("partner", F.explode(paired_blocks)).withColumns(
        tile_cols
    )


def _block_count(weight: Column, settings: ChosenPathConfig) -> Column:
    return F.ceil(F.sum(weight) / settings.block_shingles)


def _assign_block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), n_blocks)


def _link_tiles(tiles: DataFrame, settings: ChosenPathConfig) -> DataFrame:
    keys = ["home", "low", "high"]
    rows = tiles.select(*keys, "block", "is_pivot", "doc_id", "shingles")
    return map_groups(
        rows,
        keys,
        partial(_link_tile, Fraction(settings.threshold).limit_denominator()),
        _LINKS_SCHEMA,
    )


def _link_tile(threshold: Fraction, tile: pa.Table) -> Columns:
    group_ids, low, high, block, ids = (
        tile[name].to_numpy() for name in ("home", "low", "high", "block", "doc_id")
    )
    data, offsets = arrays.unpack_bytes(tile["shingles"].combine_chunks())
    sizes = np.diff(offsets) // 8
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)
    intersections = compute_intersection_sizes(
        arrays.pack_lists(data.view(np.int64), offsets // 8), left, right
    )
    # Evaluate intersection / (left size + right size - intersection) >= threshold in integer arithmetic.
    margin = intersections * np.int64(threshold.numerator + threshold.denominator)
    margin -= threshold.numerator * sizes[right]
    left_idx, right_idx = np.nonzero(margin >= threshold.numerator * sizes[left, None])
    roots = find_local_roots(ids, left[left_idx], right[right_idx])
    return {
        "home": group_ids,
        "doc_id": ids,
        "root": roots,
        "settled": np.isin(roots, roots[tile["is_pivot"].to_numpy()]),
    }
