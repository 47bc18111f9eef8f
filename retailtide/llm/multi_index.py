"""Approximate nearest neighbour search by cosine similarity, using an inverted multi-index.

The two halves of each unit vector are quantized separately, and the pair of centroids identifies
its cell (Babenko and Lempitsky, 2012). A query uses a heap to probe cells in order of summed
distance until it reaches a candidate budget. The candidates are reranked by exact cosine.

Cells are partitioned into segments of bounded size, and a large cell spans several. A query is
shuffled only to the segments that contain its cells, and the entries of a hot segment are
replicated so that its queries can be split across tasks. The budget is calibrated to reach the
target recall against brute-force search on a sample of the queries.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    forall,
    greatest,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from retailtide.llm import ragged
from retailtide.llm.columns import sample_by_hash, get_shuffle_partitions
from retailtide.llm.frames import (
    Batches,
    value_lengths,
    collect_sparse_sum,
    with_arrow_columns,
)
from retailtide.operators.skew import find_hot_keys, deduplicate_hot_keys, lookup_join
from retailtide.sources.scratch import materialize, materialize_steps

MAX_TRAINING_VECTORS = 20_000
MAX_CALIBRATION_QUERIES = 256

_ENTRIES_PER_CELL = 16
_MAX_CENTROIDS = 1024
_KMEANS_ITERATIONS = 12
_SEGMENT_VALUES = 1 << 21
_MAX_SCORES_PER_BLOCK = 1 << 21
_QUERIES_PER_BLOCK = 4096
# Each vector is scored against many others, so the hot key threshold is much lower than usual.
_WORK_PER_VECTOR = 200
# Matrix products round differently across rows, so anything this close to the cutoff is rescored.
_ROUNDING_TOLERANCE = 1e-12
_MATCHES_SCHEMA = "query_id bigint, vec_id bigint, score double, cell bigint"


@dataclass(frozen=True)
class Quantizer:
    """Product quantizer with separate centroids for the first and second half of unit vectors."""

    centroids: tuple[np.ndarray, np.ndarray]

    @property
    def dimensions(self) -> int:
        return sum(half.shape[1] for half in self.centroids)

    def distances(self, vectors: pa.Array) -> list[np.ndarray]:
        """Return the squared distances from each half of each vector to that half's centroids."""
        halves = np.array_split(
            _normalize_rows(_to_scaled_matrix(vectors, self.dimensions)), 2, axis=1
        )
        return [_squared_distances(*pair) for pair in zip(halves, self.centroids)]

    def cells(self, vectors: pa.Array) -> np.ndarray:
        cells = [np.empty(0, np.int64)]
        for block in _blocks(len(vectors), len(self.centroids[0])):
            first, second = self.distances(vectors[block])
            cells.append(first.argmin(axis=1) * second.shape[1] + second.argmin(axis=1))
        return np.concatenate(cells)


@dataclass(frozen=True)
class MultiIndex:
    """Inverted multi-index of ``entries`` (id, vector, cell), with its quantizer and cell sizes."""

    entries: DataFrame
    quantizer: Quantizer
    sizes: np.ndarray


def build_index(
    vectors: DataFrame,
    *,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    training_vectors: int = MAX_TRAINING_VECTORS,
) -> MultiIndex:
    """Index all valid vectors, fitting the centroids on at most ``training_vectors`` of them.

    A row is skipped if its integer id is null, or its vector is null, zero or has a null or
    non-finite component. Shorter vectors are zero-padded. No other columns are read.
    """
    valid_df = _filter_valid_vectors(vectors, vec_id, vector)
    num_vectors, dimensions = valid_df.agg(F.count("*"), F.max(size("vector"))).first()
    sample = (
        sample_by_hash(valid_df, "id", training_vectors)
        .toArrow()["vector"]
        .combine_chunks()
    )
    halves = np.array_split(
        _normalize_rows(_to_scaled_matrix(sample, max(2, dimensions or 0))), 2, axis=1
    )
    num_centroids = max(
        1, min(isqrt(num_vectors // _ENTRIES_PER_CELL), _MAX_CENTROIDS, len(sample))
    )
    quantizer = Quantizer(tuple(_fit_kmeans(half, num_centroids) for half in halves))

    def assign_cells(slices: Iterator[pa.Array]) -> Iterator[list[np.ndarray]]:
        return ([quantizer.cells(chunk)] for chunk in slices)

    entries = materialize(
        with_arrow_columns(valid_df, col("vector"), assign_cells, "cell bigint")
    )
    sparse_counts = entries.select(col("cell").alias("slot"), lit(1).alias("value"))
    cell_sizes = collect_sparse_sum(sparse_counts, num_centroids**2)
    return MultiIndex(entries, quantizer, cell_sizes.astype(np.int64))


def find_nearest_neighbours(
    index: MultiIndex,
    queries: DataFrame,
    neighbours: int = 5,
    *,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    recall: float = 0.97,
    budget: int | None = None,
) -> DataFrame:
    """Return the top matches as ``query_id``, 1-based ``rank``, ``vec_id`` and cosine ``score``.

    Each query scans at least ``budget`` candidates; by default the budget is calibrated to reach
    ``recall``. A query never matches its own id. It returns all other entries if there are too few,
    and no rows if its vector is invalid or the index is empty. Ties go to the smaller id. Duplicate
    ids count once, using the best score of any of their vectors.
    """
    queries = _filter_valid_vectors(queries, vec_id, vector)
    if budget is None:
        budget = calibrate_budget(index, queries, neighbours, recall)
    segment_rows = min(
        int(index.sizes.sum()) // get_shuffle_partitions(queries),
        _SEGMENT_VALUES // index.quantizer.dimensions,
    )
    layout = _SegmentLayout(
        ragged.lengths_to_offsets(index.sizes), max(1, segment_rows)
    )
    plan_fn = partial(
        _plan_probes, index.quantizer, layout, max(budget, neighbours + 1)
    )

    def find_matches() -> DataFrame:
        salt = xxhash64("id", "vector")
        probes = materialize(
            queries.repartition(get_shuffle_partitions(queries), salt).mapInArrow(
                plan_fn,
                "id bigint, vector array<double>, segment bigint, cells array<bigint>",
            )
        )
        block_counts = probes.groupBy("segment").agg(
            ceil(F.count("*") / _QUERIES_PER_BLOCK).alias("blocks")
        )
        block_counts = materialize(block_counts)
        entries = index.entries.withColumn("draw", salt).mapInArrow(
            layout.place, "id bigint, vector array<double>, cell bigint, segment bigint"
        )
        salted_block = pmod(salt, "blocks").alias("block")
        all_blocks = explode(sequence(lit(0), col("blocks") - 1)).alias("block")
        probes, entries = (
            lookup_join(df, block_counts, ["segment"], "inner", salt).select(
                *df.columns, block
            )
            for df, block in ((probes, salted_block), (entries, all_blocks))
        )
        cogrouped = probes.groupBy("segment", "block").cogroup(
            entries.groupBy("segment", "block")
        )
        matches = cogrouped.applyInArrow(
            lambda left, right: _rerank(neighbours, left, right), _MATCHES_SCHEMA
        )
        return _rank_top_matches(matches, neighbours).drop("cell")

    return materialize_steps(find_matches)


def calibrate_budget(
    index: MultiIndex, queries: DataFrame, neighbours: int, recall: float
) -> int:
    """Find the smallest budget reaching ``recall`` on up to ``MAX_CALIBRATION_QUERIES`` queries."""
    sample = sample_by_hash(queries, "id", MAX_CALIBRATION_QUERIES).toArrow()
    if not sample.num_rows:
        return 0
    exact_matches = index.entries.mapInArrow(
        partial(_brute_force_search, sample, neighbours), _MATCHES_SCHEMA
    )
    ground_truth = (
        _rank_top_matches(exact_matches, neighbours)
        .groupBy("query_id")
        .agg(collect_list("cell"))
        .collect()
    )
    first, second = index.quantizer.distances(sample["vector"].combine_chunks())
    row_by_id = {query_id: row for row, query_id in enumerate(sample["id"].to_pylist())}
    required_budgets = []
    for query_id, cells in ground_truth:
        distances = np.add.outer(
            first[row_by_id[query_id]], second[row_by_id[query_id]]
        ).ravel()
        required_budgets += [
            index.sizes[distances <= distances[cell]].sum() - index.sizes[cell]
            for cell in cells
        ]
    return int(np.quantile(required_budgets or [0], recall, method="higher")) + 1


def iter_cells_by_distance(first: np.ndarray, second: np.ndarray) -> Iterator[int]:
    """Yield all cells by ascending summed distance. The heap holds at most one cell per row."""
    rows = np.argsort(first)
    columns = np.argsort(second)
    column_dists = second[columns].tolist()
    row_dists = first[rows].tolist()
    rows = (rows * len(second)).tolist()
    columns = columns.tolist()
    heap = [(row_dists[0] + column_dists[0], 0, 0)]
    while heap:
        _, row, column = heapq.heappop(heap)
        yield rows[row] + columns[column]
        if column + 1 < len(column_dists):
            heapq.heappush(
                heap, (row_dists[row] + column_dists[column + 1], row, column + 1)
            )
        if column == 0 and row + 1 < len(row_dists):
            heapq.heappush(heap, (row_dists[row + 1] + column_dists[0], row + 1, 0))


@dataclass(frozen=True)
class _SegmentLayout:
    """Contiguous layout of all entries by cell offset, partitioned into equal-sized segments."""

    offsets: np.ndarray
    segment_rows: int

    def place(self, batches: Batches) -> Batches:
        for batch in batches:
            cells = batch["cell"].to_numpy()
            offset_in_cell = batch["draw"].to_numpy() % (
                self.offsets[cells + 1] - self.offsets[cells]
            )
            segments = (self.offsets[cells] + offset_in_cell) // self.segment_rows
            yield batch.drop_columns("draw").append_column(
                "segment", pa.array(segments)
            )

    def by_segment(self, cells: np.ndarray) -> tuple[np.ndarray, pa.Array]:
        """Group ascending ``cells`` by segment, returning the segments and the cells in each."""
        first_segments = self.offsets[cells] // self.segment_rows
        spans = (self.offsets[cells + 1] - 1) // self.segment_rows - first_segments + 1
        segments = ragged.concat_ranges(first_segments, spans)
        starts, counts = ragged.find_runs(segments)
        segment_cells = pa.ListArray.from_arrays(
            ragged.lengths_to_offsets(counts), np.repeat(cells, spans)
        )
        return segments[starts], segment_cells


def _plan_probes(
    quantizer: Quantizer, layout: _SegmentLayout, budget: int, batches: Batches
) -> Batches:
    cell_sizes = np.diff(layout.offsets).tolist()
    for batch in batches:
        for row in range(len(batch)):
            cells, num_candidates = [], 0
            first, second = quantizer.distances(batch["vector"][row : row + 1])
            for cell in filter(
                cell_sizes.__getitem__, iter_cells_by_distance(first[0], second[0])
            ):
                cells.append(cell)
                if (num_candidates := num_candidates + cell_sizes[cell]) >= budget:
                    break
            segments, segment_cells = layout.by_segment(
                np.sort(np.array(cells, np.int64))
            )
            replicas = batch.take(np.full(len(segments), row))
            yield replicas.append_column("segment", pa.array(segments)).append_column(
                "cells", segment_cells
            )


def _rerank(neighbours: int, probes: pa.Table, entries: pa.Table) -> pa.Table:
    """Score each cell's entries against the queries that probe it; keep each query's top matches."""
    entries = entries.sort_by("cell")
    cells, starts, counts = np.unique(
        entries["cell"], return_index=True, return_counts=True
    )
    scorer = _Scorer(entries, probes)
    matches = []
    for block in _blocks(len(probes), len(entries)):
        cell_lists = probes["cells"][block].combine_chunks()
        probed_cells = cell_lists.flatten().to_numpy()
        order = np.argsort(probed_cells)
        query_rows = np.repeat(np.arange(len(cell_lists)), value_lengths(cell_lists))[
            order
        ]
        bounds = (
            np.searchsorted(probed_cells[order], cells, side)
            for side in ("left", "right")
        )
        cosines = np.full((len(cell_lists), len(entries)), -np.inf)
        for start, count, query_start, query_end in zip(starts, counts, *bounds):
            rows = query_rows[query_start:query_end]
            columns = slice(start, start + count)
            cosines[rows, columns] = (
                scorer.query_units[block][rows] @ scorer.units[columns].T
            )
        matches.append(scorer.best(block, cosines, neighbours))
    return pa.concat_tables(matches)


def _brute_force_search(
    queries: pa.Table, neighbours: int, batches: Batches
) -> Batches:
    for batch in batches:
        scorer = _Scorer(pa.table(batch), queries)
        for block in _blocks(len(queries), len(batch)):
            cosines = scorer.query_units[block] @ scorer.units.T
            yield from scorer.best(block, cosines, neighbours).to_batches()


class _Scorer:
    """Scores queries against index entries, holding both as matrices of the same width."""

    def __init__(self, entries: pa.Table, queries: pa.Table):
        vectors = [table["vector"].combine_chunks() for table in (entries, queries)]
        width = max(value_lengths(array).max(initial=1) for array in vectors)
        self._ids = entries["id"].to_numpy()
        self._query_ids = queries["id"].to_numpy()
        self._vectors, self._queries = (
            _to_scaled_matrix(array, width) for array in vectors
        )
        self._cells = entries["cell"].to_numpy()
        self._by_id = np.argsort(self._ids)
        self._id_starts = ragged.find_runs(self._ids[self._by_id])[0]
        self._id_numbers = np.unique(self._ids, return_inverse=True)[1]
        self.units, self.query_units = _normalize_rows(self._vectors), _normalize_rows(
            self._queries
        )

    def best(self, block: slice, cosines: np.ndarray, neighbours: int) -> pa.Table:
        """Return the nearest ids for each query in ``block``, using each id's best exact cosine."""
        query_ids = self._query_ids[block]
        queries = self._queries[block]
        cosines[query_ids[:, None] == self._ids] = -np.inf
        cutoff = self._cut(cosines, neighbours)
        rows, columns = np.nonzero(
            (cosines >= cutoff - _ROUNDING_TOLERANCE) & (cosines > -np.inf)
        )
        scores = np.empty(len(rows))
        for pairs in _blocks(len(rows), queries.shape[1]):
            query_vecs = queries[rows[pairs]]
            entry_vecs = self._vectors[columns[pairs]]
            scores[pairs] = (query_vecs * entry_vecs).sum(axis=1) / (
                _row_norms(query_vecs) * _row_norms(entry_vecs)
            )
        order = np.lexsort((self._ids[columns], -scores, rows))
        pair_keys = rows * len(self._ids) + self._id_numbers[columns]
        order = order[np.sort(np.unique(pair_keys[order], return_index=True)[1])]
        starts, counts = ragged.find_runs(rows[order])
        top_k = order[ragged.concat_ranges(starts, np.minimum(counts, neighbours))]
        return pa.table(
            {
                "query_id": query_ids[rows[top_k]],
                "vec_id": self._ids[columns[top_k]],
                "score": scores[top_k],
                "cell": self._cells[columns[top_k]],
            }
        )

    def _cut(self, cosines: np.ndarray, neighbours: int) -> np.ndarray:
        """Return the cosine an entry needs to be the best for its id and rank in the top k ids."""
        if not (k := min(neighbours, len(self._id_starts))):
            return cosines
        if len(self._id_starts) == len(self._ids):
            return _nth_largest(cosines, k)
        max_per_id = np.maximum.reduceat(
            cosines[:, self._by_id], self._id_starts, axis=1
        )
        return np.maximum(max_per_id, _nth_largest(max_per_id, k))[:, self._id_numbers]


def _filter_valid_vectors(rows: DataFrame, vec_id: str, vector: str) -> DataFrame:
    typed_df = rows.select(
        col(vec_id).cast("bigint").alias("id"),
        col(vector).cast("array<double>").alias("vector"),
    )
    max_abs = greatest(array_max("vector"), -array_min("vector"))
    has_no_nulls = forall("vector", lambda component: component.isNotNull())
    valid_df = typed_df.filter(
        col("id").isNotNull() & has_no_nulls & (max_abs > 0) & (max_abs < np.inf)
    )
    return deduplicate_hot_keys(
        valid_df, find_hot_keys(typed_df.select("id"), ["id"], _WORK_PER_VECTOR)
    )


def _rank_top_matches(matches: DataFrame, neighbours: int) -> DataFrame:
    """Keep each query's nearest ids. Spark applies this limit before shuffling by query."""
    pairs = matches.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score"), max_by("cell", "score").alias("cell")
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    rank = row_number().over(rank_window).alias("rank")
    ranked = pairs.select("query_id", rank, "vec_id", "score", "cell")
    return ranked.filter(col("rank") <= neighbours)


def _fit_kmeans(points: np.ndarray, k: int) -> np.ndarray:
    """Run a fixed number of Lloyd iterations. Poor centroids raise the budget but keep recall."""
    if not len(points):
        return np.zeros((k, points.shape[1]))
    centroids = points[:k].copy()
    for _ in range(_KMEANS_ITERATIONS):
        chunks = (points[block] for block in _blocks(len(points), k))
        assignments = np.concatenate(
            [_squared_distances(chunk, centroids).argmin(1) for chunk in chunks]
        )
        counts = np.bincount(assignments, minlength=k)
        sums = np.transpose(
            [np.bincount(assignments, column, k) for column in points.T]
        )
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids


def _to_scaled_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Stack vectors as rows of ``width``, scaled by powers of two so squaring cannot overflow."""
    lengths = value_lengths(vectors)
    matrix = np.zeros((len(vectors), max(width, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])[
        :, :width
    ]


def _blocks(rows: int, values_per_row: int) -> Iterator[slice]:
    block_size = max(1, _MAX_SCORES_PER_BLOCK // max(1, values_per_row))
    return (slice(start, start + block_size) for start in range(0, rows, block_size))


def _nth_largest(matrix: np.ndarray, n: int) -> np.ndarray:
    return np.partition(matrix, -n, axis=1)[:, -n, None]


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        _row_norms(points)[:, None] ** 2
        - 2 * points @ centroids.T
        + _row_norms(centroids) ** 2
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(_row_norms(matrix), np.finfo(float).tiny)[:, None]


def _row_norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt((matrix * matrix).sum(axis=1))
