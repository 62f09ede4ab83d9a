"""K-nearest-neighbour search over unit vectors without an all-pairs comparison.

Vectors are partitioned into Voronoi cells centred on a bounded sample, so cells are small in dense regions. Each
vector is first queried against its own cell to get a search radius. It then probes every cell whose boundary is
within ``reach`` times that radius, with no limit on their number. Within a task, each cell is partitioned and
searched again in the same way. With these two levels, comparisons per vector grow as the cube root of the input size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, greatest, lit, sqrt, when, xxhash64

from navlake.operators.ordering import top_n_per_group
from navlake.session import checkpoint

# Limits the data collected to the driver and broadcast, which is one vector per cell.
MAX_CELLS = 65_536
# The cell count is chosen so that cells hold at most this many vectors on average.
_VECTORS_PER_CELL = 50_000
# Tasks compute similarity matrices in slices of this many elements.
_MAX_SLICE_ELEMENTS = 2_000_000
_MIN_SQUARED_DISTANCE = 1e-14
_MATCH_SCHEMA = pa.schema(
    [("id", pa.int64()), ("neighbour", pa.int64()), ("similarity", pa.float64())]
)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(vectors)).reshape(len(vectors), -1)


def _iter_slices(
    rows: pa.Table | pa.RecordBatch, width: int
) -> Iterator[pa.Table | pa.RecordBatch]:
    step = max(1, _MAX_SLICE_ELEMENTS // width)
    return (rows.slice(start, step) for start in range(0, len(rows), step))


def _similarity_to_distance(similarity: np.ndarray) -> np.ndarray:
    """Convert the dot product of unit vectors to Euclidean distance, floored at the numerical precision limit."""
    return np.sqrt(np.maximum(2 - 2 * similarity, _MIN_SQUARED_DISTANCE))


def _assign_cells(
    centres: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add each vector's nearest centre as ``cell`` and its distance from that centre as ``offset``."""
    for batch in batches:
        for rows in _iter_slices(batch, len(centres.value)):
            centre_similarities = _to_matrix(rows["vector"]) @ centres.value.T
            assigned = rows.append_column(
                "cell", pa.array(centre_similarities.argmax(axis=1))
            )
            yield assigned.append_column(
                "offset",
                pa.array(_similarity_to_distance(centre_similarities.max(axis=1))),
            )


def _find_candidate_cells(
    centre_similarities: np.ndarray,
    assigned_cells: np.ndarray,
    radius: np.ndarray,
    centres: np.ndarray,
    extents: np.ndarray,
    reach: float,
) -> np.ndarray:
    """Return a mask of the cells to probe for each vector, excluding its assigned cell.

    A cell qualifies if its extent overlaps the search radius and its boundary is within ``reach * radius``.
    """
    row_indices = np.arange(len(assigned_cells))
    radius = radius[:, None]
    boundary_distances = (
        centre_similarities[row_indices, assigned_cells][:, None] - centre_similarities
    ) / _similarity_to_distance(centres[assigned_cells] @ centres.T)
    is_candidate = (boundary_distances <= reach * radius) & (
        _similarity_to_distance(centre_similarities) - extents <= radius
    )
    is_candidate[row_indices, assigned_cells] = False
    return is_candidate


def _replicate_to_candidate_cells(
    centres: Broadcast,
    extents: np.ndarray,
    reach: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit a copy of each vector for every cell selected by :func:`_find_candidate_cells`."""
    for batch in batches:
        for rows in _iter_slices(batch, len(centres.value)):
            centre_similarities = _to_matrix(rows["vector"]) @ centres.value.T
            assigned_cells = np.asarray(rows["cell"])
            is_candidate = _find_candidate_cells(
                centre_similarities,
                assigned_cells,
                np.asarray(rows["radius"]),
                centres.value,
                extents,
                reach,
            )
            query_indices, cell_ids = np.nonzero(is_candidate)
            yield rows.select(["id", "vector", "radius"]).take(
                query_indices
            ).append_column("cell", pa.array(cell_ids))


class _Subcells:
    """In-memory index that partitions one cell's vectors into subcells around sampled centres."""

    def __init__(self, vectors: np.ndarray) -> None:
        centre_indices = np.random.default_rng(0).choice(
            len(vectors), math.ceil(math.sqrt(len(vectors)) / 2), replace=False
        )
        self._vectors = vectors
        self.centres = vectors[centre_indices]
        chunks = np.array_split(
            vectors, len(vectors) * len(centre_indices) // _MAX_SLICE_ELEMENTS + 1
        )
        assignments = np.concatenate(
            [(chunk @ self.centres.T).argmax(axis=1) for chunk in chunks]
        )
        self.members = [
            np.flatnonzero(assignments == subcell)
            for subcell in range(len(centre_indices))
        ]
        centre_distances = _similarity_to_distance(
            (vectors * self.centres[assignments]).sum(axis=1)
        )
        self._extents = np.array(
            [centre_distances[members].max(initial=0) for members in self.members]
        )

    def search(
        self, queries: np.ndarray, radius: np.ndarray, k: int, reach: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` similarities per query, padded with ``-inf``, and the matching vector indices."""
        top_similarities = np.full((len(queries), k), -np.inf)
        top_indices = np.zeros((len(queries), k), int)

        def probe_subcells(probe_mask: np.ndarray) -> None:
            for members, query_indices in zip(
                self.members, map(np.flatnonzero, probe_mask.T)
            ):
                similarities = np.hstack(
                    (
                        top_similarities[query_indices],
                        queries[query_indices] @ self._vectors[members].T,
                    )
                )
                candidates = np.hstack(
                    (
                        top_indices[query_indices],
                        np.tile(members, (len(query_indices), 1)),
                    )
                )
                top_k = np.argpartition(similarities, -k, axis=1)[:, -k:]
                top_similarities[query_indices], top_indices[query_indices] = (
                    np.take_along_axis(a, top_k, 1) for a in (similarities, candidates)
                )

        centre_similarities = queries @ self.centres.T
        assigned_cells = centre_similarities.argmax(axis=1)
        probe_subcells(assigned_cells[:, None] == np.arange(len(self.centres)))
        radius = np.minimum(
            radius, _similarity_to_distance(top_similarities.min(axis=1))
        )
        probe_subcells(
            _find_candidate_cells(
                centre_similarities,
                assigned_cells,
                radius,
                self.centres,
                self._extents,
                reach,
            )
        )
        return top_similarities, top_indices


def _search_cell(
    k: int, reach: float, queries: pa.Table, members: pa.Table
) -> pa.Table:
    """Return each query's ``k`` most similar members of one cell, dropping any outside its search radius."""
    results = [_MATCH_SCHEMA.empty_table()]
    if len(members):
        members = members.sort_by("id")
        member_ids = np.asarray(members["id"])
        subcells = _Subcells(_to_matrix(members["vector"]))
        for rows in _iter_slices(
            queries, max(len(subcells.centres), *map(len, subcells.members))
        ):
            radius = np.asarray(rows["radius"])
            similarities, indices = subcells.search(
                _to_matrix(rows["vector"]), radius, k, reach
            )
            within_radius = (
                np.isfinite(similarities)
                & (_similarity_to_distance(similarities) <= radius[:, None])
            ).ravel()
            columns = (np.repeat(rows["id"], k), member_ids[indices], similarities)
            results.append(
                pa.table(
                    [column.ravel()[within_radius] for column in columns],
                    schema=_MATCH_SCHEMA,
                )
            )
    return pa.concat_tables(results)


def _search_cells(
    queries: DataFrame, members: DataFrame, k: int, reach: float
) -> DataFrame:
    # Both sides may be the same DataFrame, so re-alias the columns to avoid ambiguous references.
    members = members.select(*(col(name).alias(name) for name in members.columns))
    cogrouped = queries.groupBy("cell").cogroup(members.groupBy("cell"))
    output_schema = "id long, neighbour long, similarity double"
    return cogrouped.applyInArrow(
        lambda left, right: _search_cell(k, reach, left, right), output_schema
    )


def nearest_neighbours(points: DataFrame, k: int, reach: float = 1.0) -> DataFrame:
    """Return ``id, neighbour, similarity`` for the top ``k`` dot products per ``id, vector``, including self-matches.

    Vectors must be distinct and of unit length. With ``reach=1`` the result is exact. A smaller value probes fewer
    cells and can miss neighbours, but never those within ``reach`` times the search radius.
    """
    spark = points.sparkSession
    points = points.select("id", "vector", lit(math.inf).alias("radius"))
    point_count = points.count()
    cell_count = min(
        MAX_CELLS,
        math.ceil(max(math.cbrt(point_count) / 2, point_count / _VECTORS_PER_CELL)),
    )
    sample = (
        points.orderBy(xxhash64("id"), "id")
        .limit(cell_count)
        .select("vector")
        .collect()
    )
    centres = spark.sparkContext.broadcast(np.array([row.vector for row in sample]))
    assignment_schema = "id long, vector array<double>, radius double, cell long"

    members = checkpoint(
        points.mapInArrow(
            partial(_assign_cells, centres), f"{assignment_schema}, offset double"
        )
    )
    max_offsets = dict(members.groupBy("cell").agg(F.max("offset")).collect())
    extents = np.array([max_offsets.get(cell, 0.0) for cell in range(cell_count)])
    same_cell_matches = checkpoint(_search_cells(members, members, k, reach))
    max_distance = sqrt(
        greatest(2 - 2 * F.min("similarity"), lit(_MIN_SQUARED_DISTANCE))
    )
    radii = same_cell_matches.groupBy("id").agg(
        when(count("*") == k, max_distance).otherwise(math.inf).alias("radius")
    )
    cross_cell_queries = (
        members.drop("radius")
        .join(radii, "id")
        .mapInArrow(
            partial(_replicate_to_candidate_cells, centres, extents, reach),
            assignment_schema,
        )
    )
    matches = same_cell_matches.union(
        _search_cells(cross_cell_queries, members, k, reach)
    )
    return top_n_per_group(matches, ["id"], [desc("similarity"), "neighbour"], k).drop(
        "place"
    )
