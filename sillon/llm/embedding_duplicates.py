"""Near-duplicate detection for embeddings using an inverted multi-index.

Identical vectors are deduplicated into one weighted point. Each point is indexed in one home cell and probes its
nearest cells as a query, where its cosine similarity to each indexed point is verified in double precision. Cells are
compared in tiles of bounded size, and each tile emits a link count and one edge per point rather than all pairs.

An oversized cell mostly consists of near-duplicates. By the triangle inequality, points within half the threshold
angle of its centroid are all linked to each other, so links within this core are counted without pairwise comparison.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sillon.llm import arrays
from sillon.llm.components import connected_components, find_local_roots
from sillon.llm.frames import (
    Columns,
    StepMaterializer,
    add_columns,
    materialize_result,
    map_batches,
    map_groups,
)
from sillon.llm.multi_index import MultiIndex, normalize_rows
from sillon.operators.keyed import attach

_VECTOR_HASH_KEYS = ["high", "low"]
_CELL_KEYS = ["width", "cell"]
_LINKS_SCHEMA = "high long, low long, vec_id long, links long, root long"
_SAMPLES_PER_CENTROID = 16
# Prevents floating-point error from wrongly assigning a point to a core.
_CORE_MARGIN = 1e-9


@dataclass(frozen=True)
class CosineSearchConfig:
    """Configuration for the cosine similarity search.

    Vectors are linked if their cosine similarity is at least ``threshold``; ``recall`` is the target recall for pairs
    exactly at the threshold.

    The codebooks are fitted on about ``sample_size`` distinct vectors, and never on more than twice as many. They are
    sized to give cells of ``cell_size`` points, capped at one centroid per 16 sampled vectors; beyond that cap, cells
    grow. Each task compares about ``block_size`` query points with as many indexed points.
    """

    threshold: float = 0.95
    recall: float = 0.99
    sample_size: int = 2**16
    cell_size: int = 128
    block_size: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall <= 1):
            raise ValueError("threshold and recall must lie in (0, 1]")


def cluster_embeddings(
    vectors: DataFrame, config: CosineSearchConfig = CosineSearchConfig()
) -> DataFrame:
    """Cluster near-duplicate embeddings into connected components.

    Returns one row per input row, with ``vec_id``, ``n_links``, ``component_id`` (the minimum id in the component) and
    ``kept``.

    ``n_links`` counts the other rows found at or above the threshold; there are no false positives. An ``embedding``
    that is null, empty or all zeros, or has a null or non-finite element, has no links, and vectors of different
    dimensions are never linked. Duplicate rows are linked to each other, and rows that share an id form one graph
    node. A row with a null id has no links and no component, and is kept. Other columns are ignored, and empty input
    produces empty output.
    """
    hashed = _with_vector_hash(vectors)
    with StepMaterializer(vectors.sparkSession) as materializer:
        valid = hashed.where(F.isnotnull("high"))
        min_id = F.min("vec_id").alias("vec_id")
        weight = F.count("*").alias("weight")
        points = materializer.keep(
            valid.groupBy(*_VECTOR_HASH_KEYS, "embedding").agg(min_id, weight)
        )
        partial_links = points.select(
            *_VECTOR_HASH_KEYS,
            "vec_id",
            (F.col("weight") - 1).alias("links"),
            F.col("vec_id").alias("root"),
        )
        if num_points := points.count():
            partial_links = partial_links.union(
                materializer.keep(
                    _search_neighbours(
                        points,
                        _fit_index(points, num_points, config),
                        config,
                        materializer,
                    )
                )
            )

        totals = partial_links.groupBy(*_VECTOR_HASH_KEYS).agg(
            F.sum("links").alias("n_links"), F.min("root").alias("root")
        )
        link_counts = materializer.keep(
            attach(hashed.drop("embedding"), totals, _VECTOR_HASH_KEYS).drop(
                *_VECTOR_HASH_KEYS
            )
        )
        edges = link_counts.select("vec_id", "root").union(
            partial_links.select("vec_id", "root")
        )
        components = connected_components(edges, materializer).withColumnRenamed(
            "node", "vec_id"
        )
        labelled = attach(link_counts.drop("root"), components, ["vec_id"]).fillna(
            {"n_links": 0}
        )
        component_id = F.coalesce("root", "vec_id").alias("component_id")
        return materialize_result(
            labelled.select(
                "vec_id", "n_links", component_id, F.isnull("root").alias("kept")
            )
        )


def estimate_link_recall(
    vectors: DataFrame,
    clusters: DataFrame,
    config: CosineSearchConfig = CosineSearchConfig(),
    every: int = 100,
) -> float:
    """Estimate the link recall of :func:`cluster_embeddings` on the vectors whose id is divisible by ``every``.

    The sampled vectors are compared with all others by brute force, one block per pass. Returns 1 if there are no true
    links.
    """
    valid = _with_vector_hash(vectors).where(F.isnotnull("high"))
    is_query = F.col("vec_id") % every == 0
    queries = (
        row.embedding
        for row in valid.where(is_query).select("embedding").toLocalIterator()
    )
    true_links = 0
    while block := list(islice(queries, config.block_size)):
        kernel = partial(_count_neighbours, pa.array(block), config.threshold)
        (matches,) = (
            map_batches(valid.select("embedding"), kernel, "matches long")
            .agg(F.sum("matches"))
            .first()
        )
        true_links += matches - len(block)
    return (
        clusters.where(is_query).agg(F.sum("n_links")).first()[0] / true_links
        if true_links
        else 1.0
    )


def _count_neighbours(
    queries: pa.Array, threshold: float, embedding: pa.Array
) -> Columns:
    unit_queries, _ = normalize_rows(queries)
    same_length = (
        embedding.value_lengths().to_numpy()[:, None]
        == queries.value_lengths().to_numpy()
    )
    return {
        "matches": [
            (
                same_length
                & (
                    normalize_rows(embedding, unit_queries.shape[1])[0] @ unit_queries.T
                    >= threshold
                )
            ).sum()
        ]
    }


def _with_vector_hash(vectors: DataFrame) -> DataFrame:
    """Add a 128-bit hash of the vector as ``high`` and ``low``. Both are null for rows that cannot be linked."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.isnotnull("vec_id")
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    hash_cols = (
        F.when(is_valid, F.xxhash64(F.lit(name), "embedding")).alias(name)
        for name in _VECTOR_HASH_KEYS
    )
    return vectors.select(F.col("vec_id").cast("long"), "embedding", *hash_cols)


def _fit_index(
    points: DataFrame, num_points: int, config: CosineSearchConfig
) -> MultiIndex:
    sampled_points = points.where(
        F.pmod("high", F.lit(math.ceil(num_points / config.sample_size))) == 0
    )
    sample = (
        sampled_points.limit(2 * config.sample_size)
        .toArrow()
        .sort_by("high")["embedding"]
        .combine_chunks()
    )
    dim = max(np.bincount(sample.value_lengths()).argmax(), 2)
    num_centroids = min(
        math.ceil(math.sqrt(num_points / config.cell_size)),
        math.ceil(len(sample) / _SAMPLES_PER_CENTROID),
    )
    return MultiIndex.fit(
        normalize_rows(sample, dim)[0],
        num_centroids,
        config.threshold,
        config.recall,
        config.seed,
    )


def _search_neighbours(
    points: DataFrame,
    index: MultiIndex,
    config: CosineSearchConfig,
    materializer: StepMaterializer,
) -> DataFrame:
    """Return partial results per point: a partial ``links`` count and ``root``, an id in the same component."""

    def assign_cells(embedding: pa.Array) -> Columns:
        unit_vectors, norms = normalize_rows(embedding, index.width)
        cells = index.nearest_cells(unit_vectors)
        return {
            "norm": norms,
            "home": cells[:, 0],
            "probes": list(cells),
            "width": embedding.value_lengths(),
        }

    schema = "norm double, home long, probes array<long>, width int"
    assigned = materializer.keep(
        add_columns(points, assign_cells, schema, embedding=F.col("embedding"))
    )
    cell_probes = attach(
        assigned.withColumn("cell", F.explode("probes")),
        materializer.keep(_compute_cell_centroids(assigned, config)),
        _CELL_KEYS,
    )
    cos_half_angle = math.sqrt((1 + config.threshold) / 2) + _CORE_MARGIN
    is_near_centroid = _dot(_unit_vector(), F.col("centre")) > cos_half_angle * F.sqrt(
        _dot(F.col("centre"), F.col("centre"))
    )
    cell_probes = cell_probes.withColumn(
        "in_core", F.isnotnull("centre") & is_near_centroid
    ).drop("centre")
    tiles = _build_tiles(cell_probes, config, materializer)
    kernel = partial(_link_tile, config.threshold)
    return map_groups(
        tiles, [*_CELL_KEYS, "with_core", "row", "column"], kernel, _LINKS_SCHEMA
    ).union(_compute_core_links(cell_probes))


def _unit_vector() -> Column:
    return F.transform("embedding", lambda value: value / F.col("norm"))


def _dot(left: Column, right: Column) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )


def _compute_cell_centroids(
    assigned: DataFrame, config: CosineSearchConfig
) -> DataFrame:
    """Compute the mean unit vector of each cell with more than ``block_size`` indexed points."""
    indexed_points = assigned.withColumnRenamed("home", "cell")
    oversized_cells = (
        indexed_points.groupBy(*_CELL_KEYS)
        .count()
        .where(F.col("count") > config.block_size)
    )
    elements = attach(indexed_points, oversized_cells, _CELL_KEYS, "inner").select(
        *_CELL_KEYS, F.posexplode(_unit_vector())
    )
    means = elements.groupBy(*_CELL_KEYS, "pos").agg(F.avg("col").alias("mean"))
    return means.groupBy(*_CELL_KEYS).agg(
        F.sort_array(F.collect_list(F.struct("pos", "mean")))["mean"].alias("centre")
    )


def _compute_core_links(cell_probes: DataFrame) -> DataFrame:
    """Compute the equivalent of :func:`_link_tile` for query and indexed points in a core, using only aggregates."""
    core = cell_probes.where("in_core").drop("embedding")
    origin = F.col("home").alias("origin")
    origin_totals = core.groupBy(*_CELL_KEYS, origin).agg(
        F.sum("weight").alias("total"), F.min("vec_id").alias("root")
    )
    point_in_cell = F.col("home") == F.col("cell")
    group_in_cell = F.col("origin") == F.col("cell")
    should_count = group_in_cell | point_in_cell & ~F.array_contains(
        "probes", F.col("origin")
    )
    link_count = F.col("total") - F.when(
        point_in_cell & group_in_cell, F.col("weight")
    ).otherwise(0)
    return (
        attach(core, origin_totals, _CELL_KEYS, "inner")
        .where(should_count)
        .select(*_VECTOR_HASH_KEYS, "vec_id", link_count, "root")
    )


def _build_tiles(
    cell_probes: DataFrame, config: CosineSearchConfig, materializer: StepMaterializer
) -> DataFrame:
    """Partition each cell into a grid of tiles, with query points as rows and indexed points as columns.

    Indexed points in a core are only paired with query points outside it.
    """
    make_role = partial(F.named_struct, F.lit("is_resident"))
    roles = F.array(
        make_role(F.lit(False), F.lit("with_core"), F.lit(False)),
        F.when(
            ~F.col("in_core"), make_role(F.lit(False), F.lit("with_core"), F.lit(True))
        ),
        F.when(
            F.col("home") == F.col("cell"),
            make_role(F.lit(True), F.lit("with_core"), F.col("in_core")),
        ),
    )
    point_roles = cell_probes.select("*", F.inline(F.array_compact(roles)))
    is_indexed = F.col("is_resident")
    num_rows, num_columns = (
        F.ceil(F.count_if(side) / config.block_size)
        for side in (~is_indexed, is_indexed)
    )
    grids = point_roles.groupBy(*_CELL_KEYS, "with_core").agg(
        num_rows.alias("rows"), num_columns.alias("columns")
    )
    grids = materializer.keep(grids.where(F.least("rows", "columns") > 0))

    bucket = F.pmod(
        "low", F.when(is_indexed, F.col("columns")).otherwise(F.col("rows"))
    )
    opposite_buckets = F.sequence(
        F.lit(0), F.when(is_indexed, F.col("rows")).otherwise(F.col("columns")) - 1
    )
    replicated = attach(
        point_roles, grids, [*_CELL_KEYS, "with_core"], "inner"
    ).withColumn("other", F.explode(opposite_buckets))
    return replicated.select(
        *_CELL_KEYS,
        "with_core",
        F.when(is_indexed, F.col("other")).otherwise(bucket).alias("row"),
        F.when(is_indexed, bucket).otherwise(F.col("other")).alias("column"),
        F.when(is_indexed, F.col("probes")).alias("probes"),
        *("is_resident", *_VECTOR_HASH_KEYS, "vec_id", "weight", "home", "embedding"),
    )


def _link_tile(threshold: float, tile: pa.Table) -> Columns:
    """Compute link counts and local roots for one tile.

    A query point counts every indexed point it matches. To avoid double counting, an indexed point only counts
    matching query points whose home cell it does not probe itself.
    """
    high, low, ids, weights, home_cells = (
        tile[name].to_numpy()
        for name in (*_VECTOR_HASH_KEYS, "vec_id", "weight", "home")
    )
    is_indexed = tile["is_resident"].to_numpy()
    query_rows = np.flatnonzero(~is_indexed)
    indexed_rows = np.flatnonzero(is_indexed)
    unit_vectors, _ = normalize_rows(tile["embedding"])
    rows, columns = np.nonzero(
        unit_vectors[query_rows] @ unit_vectors[indexed_rows].T >= threshold
    )
    query = query_rows[rows]
    neighbour = indexed_rows[columns]
    is_distinct = (high[query] != high[neighbour]) | (low[query] != low[neighbour])
    query = query[is_distinct]
    neighbour = neighbour[is_distinct]

    probes, offsets = arrays.unpack_lists(tile["probes"])
    probe_keys = np.sort(probes * len(tile) + arrays.offsets_to_row_indices(offsets))
    is_one_way = ~arrays.isin_sorted(
        home_cells[query] * len(tile) + neighbour, probe_keys
    )
    link_counts = np.zeros(len(tile), np.int64)
    np.add.at(link_counts, query, weights[neighbour])
    np.add.at(link_counts, neighbour[is_one_way], weights[query[is_one_way]])
    roots = find_local_roots(ids, query, neighbour)
    has_update = (link_counts > 0) | (roots != ids)
    return {
        "high": high[has_update],
        "low": low[has_update],
        "vec_id": ids[has_update],
        "links": link_counts[has_update],
        "root": roots[has_update],
    }
