"""Exact maximum inner product search over a forest of M-trees that share one root page.

The root page assigns each vector to the cell of its nearest routing point, taken from a bounded sample, and stores each
cell's radius. A cell is hash-partitioned into as many trees as it needs, so neither a dense region nor a heavily
duplicated vector causes task skew.

A query first searches one tree in its own cell. Its k-th score there is used to prune cells, and only the trees of the
remaining cells are searched. The queries routed to a tree (``visitors``) are processed in blocks of bounded size, and
return only the hits that improve on their initial top k.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    forall,
    get,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from peakcast.functions.arrays import nested_literal
from peakcast.llm.m_tree import (
    NO_SCORE,
    Page,
    TopKSearch,
    MTree,
    bulk_load,
    cosines_to_distances,
    project_to_unit_sphere,
)
from peakcast.llm.texts import group_values_by_row, concat_ranges, records
from peakcast.operators.ranking import top_n_per_key
from peakcast.sources.scratch import materialize
from peakcast.sources.store import TableStore

PAGE_CAPACITY = 256
# Maximum number of vector components in a tree or a query block: 65,536 vectors of 64 dimensions.
MAX_COMPONENTS_PER_TASK = 1 << 22
# Maximum number of vector components in the root page (8 MB), the only part of the index sent to every task.
MAX_ROOT_COMPONENTS = 1 << 20

_MIN_EFFECTIVE_WIDTH = 64
_QUERY_BATCH_SIZE = 1024
# Above this limit, each task processes several trees or blocks sequentially.
_MAX_TASKS = 65_536
_PAGE_SCHEMA = (
    "cell int, tree int, page int, ids array<bigint>, vectors binary, to_parent array<double>, radii array<double>, "
    "children array<int>"
)
_CELL_FIELDS = ("points", "radii", "least_ids", "n_trees")
_HIT_SCHEMA = "struct<vec_id: bigint, score: bigint>"
_RESULT_SCHEMA = f"query_no bigint, query_id bigint, found array<{_HIT_SCHEMA}>"
_SEARCH_PLAN_SCHEMA = f"{_RESULT_SCHEMA}, vector array<bigint>, cell int, tree int, to_beat {_HIT_SCHEMA}, cell_bits array<bigint>"


def quantize(embedding: Column, scale: int = 256) -> Column:
    """Return ``floor(scale * x)`` per component, or null if the vector is null or has a null or non-finite component."""
    is_finite = forall(embedding, lambda x: F.abs(x.cast("double")) < math.inf)
    return when(
        is_finite, transform(embedding, lambda x: floor(x.cast("double") * scale))
    )


@dataclass(frozen=True)
class RootPage:
    """Per-cell routing metadata: routing point, covering radius, minimum id and number of trees.

    ``width`` and ``longest`` are upper bounds on the dimension and the L2 norm of the indexed vectors.
    """

    width: int
    longest: float
    points: np.ndarray
    radii: np.ndarray
    least_ids: np.ndarray
    n_trees: np.ndarray

    @property
    def dtype(self) -> np.dtype:
        """The narrowest integer type that can hold every component."""
        return np.dtype(
            next(
                (
                    f"<i{size}"
                    for size in (1, 2, 4)
                    if self.longest < 2 ** (8 * size - 1) - 1
                ),
                "<i8",
            )
        )


@dataclass(frozen=True)
class VectorIndex:
    """A vector index made up of a root page and a materialized table of all tree pages.

    Methods take rows with a ``vec_id`` and an integer ``vector``, and ignore all other columns. Rows with a null id,
    vector or component are skipped. Shorter vectors are treated as zero-padded.
    """

    root: RootPage
    pages: DataFrame

    @classmethod
    def build(
        cls, df: DataFrame, tree_size: int | None = None, capacity: int = PAGE_CAPACITY
    ) -> VectorIndex:
        """Index every row, including duplicates. Empty input produces an index that returns no results.

        Each tree holds at most about ``tree_size`` vectors. The default is as many as fit in a task, or fewer if cores
        would otherwise be idle. Only the root page's routing points are sampled, and results do not depend on them.
        """
        df = _filter_valid_vectors(df)
        return cls._grow(df, *_compute_vector_stats(df), tree_size, capacity)

    def insert(
        self, df: DataFrame, tree_size: int | None = None, capacity: int = PAGE_CAPACITY
    ) -> VectorIndex:
        """Return an index with ``df`` appended, including ids that are already indexed. This index is not modified.

        New vectors get their own cells and trees, so no existing page is read. A full rebuild happens only if a new
        vector exceeds the maximum norm or dimension, which changes every projected point, or if the root page would
        overflow.
        """
        df, root = _filter_valid_vectors(df), self.root
        n_rows, width, max_norm = _compute_vector_stats(df)
        if not n_rows:
            return self
        if len(root.points) and width <= root.width and max_norm <= root.longest:
            delta = self._grow(
                df, n_rows, root.width, root.longest, tree_size, capacity
            )
            cells = {
                name: np.concatenate([getattr(root, name), getattr(delta.root, name)])
                for name in _CELL_FIELDS
            }
            if len(cells["points"]) <= _max_rows_for_budget(
                MAX_ROOT_COMPONENTS, root.width
            ):
                renumbered = delta.pages.withColumn(
                    "cell", col("cell") + len(root.points)
                )
                return VectorIndex(replace(root, **cells), self.pages.union(renumbered))
        return self.build(
            materialize(
                _extract_leaf_entries(self.pages, root).drop("cell", "tree").union(df)
            ),
            tree_size,
            capacity,
        )

    def delete(self, df: DataFrame, capacity: int = PAGE_CAPACITY) -> VectorIndex:
        """Return an index without the vectors whose ``vec_id`` is in ``df``. Null, duplicate and unknown ids are allowed.

        Only the affected trees are rebuilt. Each cell keeps its radius and minimum id, which remain valid bounds.
        """
        ids = materialize(df.select(col("vec_id").cast("bigint")).distinct())
        tree_key = ["cell", "tree"]
        entries = self.pages.filter("size(children) = 0").select(
            *tree_key, explode("ids").alias("vec_id")
        )
        affected_trees = materialize(
            entries.join(ids, "vec_id", "left_semi").select(*tree_key).distinct()
        )
        remaining = _extract_leaf_entries(
            self.pages.join(affected_trees, tree_key, "left_semi"), self.root
        ).join(ids, "vec_id", "left_anti")
        rebuilt = _bulk_load_trees(
            remaining, self.root, affected_trees.count(), capacity
        )
        return VectorIndex(
            self.root,
            self.pages.join(affected_trees, tree_key, "left_anti").union(rebuilt),
        )

    @classmethod
    def _grow(
        cls,
        df: DataFrame,
        n_rows: int,
        width: int,
        max_norm: float,
        tree_size: int | None,
        capacity: int,
    ) -> VectorIndex:
        rows_per_core = max(
            math.ceil(n_rows / df.sparkSession.sparkContext.defaultParallelism),
            4 * capacity,
        )
        tree_size = tree_size or min(
            _max_rows_for_budget(MAX_COMPONENTS_PER_TASK, width), rows_per_core
        )

        n_cells = min(
            math.ceil(n_rows / tree_size),
            _max_rows_for_budget(MAX_ROOT_COMPONENTS, width),
        )
        sample = df.orderBy(xxhash64("vec_id")).limit(n_cells).toArrow()["vector"]
        points = project_to_unit_sphere(
            np.unique(_to_matrix(sample, width), axis=0), max_norm
        )
        routed = materialize(
            _assign_nearest_cell(
                df, points, lambda vectors: project_to_unit_sphere(vectors, max_norm)
            )
        )
        agg_exprs = (F.max("distance"), F.min("vec_id"), ceil(count("*") / tree_size))
        cell_stats = {
            cell: stats
            for cell, *stats in routed.groupBy("cell").agg(*agg_exprs).collect()
        }
        radii, min_ids, n_trees = (
            np.array(
                [
                    cell_stats[cell][i] if cell in cell_stats else 0
                    for cell in range(len(points))
                ]
            )
            for i in range(3)
        )
        root = RootPage(width, max_norm, points, radii, min_ids, n_trees)
        entries = routed.select(
            "cell",
            _assign_bucket_in_cell("row_no", n_trees).alias("tree"),
            "vec_id",
            "vector",
        )
        return cls(root, _bulk_load_trees(entries, root, n_trees.sum(), capacity))

    def search(
        self, queries: DataFrame, k: int, block_size: int | None = None
    ) -> DataFrame:
        """Return each query's top ``k`` inner products as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

        Ties go to the smaller id. Rows with the query's own id are excluded, and if fewer than ``k`` others exist, all
        are returned. Duplicate queries are answered separately. Scores saturate at the 64-bit integer limits.
        Each task searches one tree for about ``block_size`` queries, by default as many as fit.
        """
        if k < 1:
            raise ValueError(f"k must be at least 1, not {k}")
        root = self.root
        nonempty_cells = np.flatnonzero(self.root.n_trees)
        block_size = block_size or _max_rows_for_budget(
            MAX_COMPONENTS_PER_TASK, root.width
        )

        valid_queries = _filter_valid_vectors(queries).filter(
            lit(len(nonempty_cells) > 0)
        )
        routed = _assign_nearest_cell(
            valid_queries,
            root.points[nonempty_cells],
            lambda vectors: np.pad(vectors.astype(float), [(0, 0), (0, 1)]),
        )
        routed = routed.withColumn("cell", _lookup_by_cell(nonempty_cells)).withColumn(
            "tree", _assign_bucket_in_cell("row_no", root.n_trees)
        )
        primary_queries = materialize(
            routed.selectExpr(
                "row_no AS query_no", "vec_id AS query_id", "vector", "cell", "tree"
            )
        )
        n_primary_blocks = (
            _count_by_cell(primary_queries, root)
            / np.maximum(root.n_trees, 1)
            / block_size
        )
        primary_results = materialize(
            self._visit(
                primary_queries,
                n_primary_blocks,
                k,
                _search_primary_tree,
                _SEARCH_PLAN_SCHEMA,
            )
        )

        candidate_cells_sql = "filter(sequence(0, 64 * size(cell_bits) - 1), c -> getbit(cell_bits[int(c div 64)], c % 64) = 1)"
        secondary_queries = primary_results.withColumn(
            "home", array("cell", "tree")
        ).withColumn("cell", explode(expr(candidate_cells_sql)))
        n_secondary_blocks = _count_by_cell(secondary_queries, root) / block_size
        secondary_queries = secondary_queries.withColumn(
            "tree", _explode_cell_buckets(root.n_trees)
        ).filter(array("cell", "tree") != col("home"))
        secondary_results = self._visit(
            secondary_queries.drop("found", "cell_bits", "home"),
            n_secondary_blocks,
            k,
            _search_secondary_tree,
            _RESULT_SCHEMA,
        )

        hits = (
            primary_results.select(*secondary_results.columns)
            .union(secondary_results)
            .select("query_no", "query_id", inline("found"))
        )
        top_k = top_n_per_key(hits, ["query_no"], [desc("score"), "vec_id"], k, "rank")
        return top_k.select("query_id", "rank", "vec_id", "score")

    def save(self, store: TableStore) -> None:
        """Persist the index for later searches. Must be called within a store update."""
        cell_columns = [getattr(self.root, name).tolist() for name in _CELL_FIELDS]
        schema = "cell int, points array<double>, radii double, least_ids bigint, n_trees int"
        store.write(
            "root_page",
            store.spark.createDataFrame(
                zip(range(len(self.root.points)), *cell_columns), schema
            ),
        )
        store.write("pages", self.pages)
        store.notes["vectors"] = [self.root.width, self.root.longest]

    @classmethod
    def load(cls, store: TableStore) -> VectorIndex:
        cell_columns = (
            store.read("root_page")
            .toArrow()
            .sort_by("cell")
            .drop_columns("cell")
            .to_pydict()
        )
        return cls(
            RootPage(*store.notes["vectors"], *map(np.array, cell_columns.values())),
            store.read("pages"),
        )

    def _visit(
        self,
        visitors: DataFrame,
        n_blocks: np.ndarray,
        k: int,
        search_fn: Callable,
        schema: str,
    ) -> DataFrame:
        """Cogroup queries with their ``cell`` and ``tree`` and apply ``search_fn``, replicating each tree per query block."""
        root = self.root
        n_blocks = np.ceil(n_blocks).astype(int)

        def search_block(pages: pa.Table, block: pa.Table) -> pa.Table:
            if not len(block):
                return pa.table({})
            tree = MTree(
                root.points[block["cell"][0].as_py()], _deserialize_pages(pages, root)
            )
            results = []
            for start in range(0, len(block), _QUERY_BATCH_SIZE):
                batch = block.slice(start, _QUERY_BATCH_SIZE)
                search = TopKSearch(
                    batch["query_id"].to_numpy(),
                    _to_matrix(batch["vector"], root.width),
                    root.longest,
                    k,
                )
                result_columns = search_fn(search, batch, tree, root)
                results.append(
                    pa.table(
                        {
                            "query_no": batch["query_no"],
                            "query_id": batch["query_id"],
                            **result_columns,
                        }
                    )
                )
            return pa.concat_tables(results)

        n_tasks = _clamp_task_count(n_blocks @ root.n_trees)
        keys = ("cell", "tree", "block")
        pages = self.pages.filter(_lookup_by_cell(n_blocks) > 0).withColumn(
            "block", _explode_cell_buckets(n_blocks)
        )
        sides = (
            pages,
            visitors.withColumn(
                "block", _assign_bucket_in_cell(struct("query_no", "tree"), n_blocks)
            ),
        )
        pages, visitors = (
            side.repartition(n_tasks, *keys).groupBy(*keys) for side in sides
        )
        return pages.cogroup(visitors).applyInArrow(search_block, schema)


def _bulk_load_trees(
    entries: DataFrame, root: RootPage, n_trees: int, capacity: int
) -> DataFrame:
    """Bulk-load the ``n_trees`` trees that ``entries`` are assigned to and return their materialized pages."""
    if capacity < 2:
        raise ValueError(f"a page must hold at least two entries, not {capacity}")

    def build_tree(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        cell, tree = (part.as_py() for part in key)
        vectors = _to_matrix(group["vector"], root.width).astype(root.dtype)
        pages = bulk_load(
            group["vec_id"].to_numpy(),
            vectors,
            root.longest,
            root.points[cell],
            capacity,
        )
        return _serialize_pages(cell, tree, pages)

    grouped = entries.repartition(_clamp_task_count(n_trees), "cell", "tree").groupBy(
        "cell", "tree"
    )
    return materialize(grouped.applyInArrow(build_tree, _PAGE_SCHEMA))


def _extract_leaf_entries(pages: DataFrame, root: RootPage) -> DataFrame:
    """Return the ``cell``, ``tree``, ``vec_id`` and ``vector`` of every leaf entry."""

    def unpack_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cell, tree, ids, data in zip(*batch.columns):
                components = np.frombuffer(data.as_py(), root.dtype).astype(np.int64)
                vectors = pa.ListArray.from_arrays(
                    np.arange(len(ids) + 1) * root.width, components
                )
                key_columns = {
                    "cell": pa.repeat(cell, len(ids)),
                    "tree": pa.repeat(tree, len(ids)),
                }
                yield pa.record_batch(
                    {**key_columns, "vec_id": ids.values, "vector": vectors}
                )

    leaves = pages.filter("size(children) = 0").select("cell", "tree", "ids", "vectors")
    return leaves.mapInArrow(
        unpack_leaves, "cell int, tree int, vec_id bigint, vector array<bigint>"
    )


def _compute_vector_stats(df: DataFrame) -> tuple[int, int, float]:
    """Return the vector count, maximum dimension and maximum L2 norm. Both maxima are at least 1."""
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    n_rows, width, max_norm = df.agg(
        count("*"), F.max(F.size("vector")), sqrt(F.max(squared_norm))
    ).first()
    return n_rows, width or 1, max_norm or 1.0


def _search_primary_tree(
    search: TopKSearch, visitors: pa.Table, tree: MTree, root: RootPage
) -> dict[str, pa.Array]:
    """Return each query's hits in its primary tree, its k-th hit (``to_beat``) and a bitmap of candidate cells."""
    search.run(tree)
    is_candidate = search.may_gain_from(root.points, root.radii, root.least_ids) & (
        root.n_trees > 0
    )
    bitmaps = np.packbits(
        np.pad(is_candidate, [(0, 0), (0, -len(root.points) % 64)]),
        axis=1,
        bitorder="little",
    ).view("<i8")
    return {
        "found": _build_hit_lists(search, search.scores != NO_SCORE),
        **{name: visitors[name] for name in ("vector", "cell", "tree")},
        "to_beat": records(vec_id=search.ids[:, -1], score=search.scores[:, -1]),
        "cell_bits": pa.array(list(bitmaps)),
    }


def _search_secondary_tree(
    search: TopKSearch, visitors: pa.Table, tree: MTree, _root: RootPage
) -> dict[str, pa.Array]:
    """Return each query's hits that outrank its ``to_beat`` threshold."""
    threshold = visitors["to_beat"].combine_chunks()
    kth_id, kth_score = (
        threshold.field(name).to_numpy()[:, None] for name in ("vec_id", "score")
    )
    search.ids[:], search.scores[:] = kth_id, kth_score
    search.run(tree)
    return {
        "found": _build_hit_lists(
            search, (search.ids != kth_id) | (search.scores != kth_score)
        )
    }


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(col("vec_id").cast("bigint"), col("vector").cast("array<bigint>"))
    return typed.filter(
        isnotnull("vec_id") & forall("vector", lambda component: isnotnull(component))
    )


def _max_rows_for_budget(n_components: int, width: int) -> int:
    return max(n_components // max(width, _MIN_EFFECTIVE_WIDTH), 1)


def _clamp_task_count(n_groups: float) -> int:
    return int(np.clip(n_groups, 1, _MAX_TASKS))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack vectors into a matrix of ``width`` columns. Extra components would only multiply zeros, so they are dropped."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = vectors.value_lengths().to_numpy().astype(np.int64)
    values = vectors.flatten().to_numpy()
    if (lengths == width).all():
        return values.reshape(len(vectors), width)
    rows = np.repeat(np.arange(len(vectors)), lengths)
    cols = concat_ranges(np.zeros_like(lengths), lengths)
    matrix = np.zeros((len(vectors), width), np.int64)
    in_bounds = cols < width
    matrix[rows[in_bounds], cols[in_bounds]] = values[in_bounds]
    return matrix


def _assign_nearest_cell(
    df: DataFrame, points: np.ndarray, project: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Add a ``row_no``, the index of the nearest routing point as ``cell``, and the ``distance`` to that point."""

    @arrow_udf("cell int, distance double")
    def find_nearest_cell(vectors: pa.Array) -> pa.Array:
        projected = project(_to_matrix(vectors, points.shape[1] - 1))
        batches = np.array_split(projected, len(projected) // _QUERY_BATCH_SIZE + 1)
        cells = np.concatenate([(batch @ points.T).argmax(axis=1) for batch in batches])
        return records(
            cell=cells.astype(np.int32),
            distance=cosines_to_distances(
                np.einsum("ij,ij->i", projected, points[cells])
            ),
        )

    routed = df.withColumn("route", find_nearest_cell("vector")).withColumn(
        "row_no", monotonically_increasing_id()
    )
    return routed.select(*df.columns, "row_no", "route.*")


def _lookup_by_cell(values: np.ndarray) -> Column:
    return get(nested_literal(values.tolist(), "array<int>"), "cell")


def _assign_bucket_in_cell(key: Column | str, bucket_counts: np.ndarray) -> Column:
    """Hash ``key`` uniformly into one of the buckets of the row's cell."""
    return pmod(xxhash64(key), _lookup_by_cell(bucket_counts)).cast("int")


def _explode_cell_buckets(bucket_counts: np.ndarray) -> Column:
    return explode(sequence(lit(0), _lookup_by_cell(bucket_counts) - 1))


def _count_by_cell(df: DataFrame, root: RootPage) -> np.ndarray:
    counts = dict(df.groupBy("cell").count().collect())
    return np.array([counts.get(cell, 0) for cell in range(len(root.points))])


def _build_hit_lists(search: TopKSearch, is_new: np.ndarray) -> pa.ListArray:
    hits = records(vec_id=search.ids[is_new], score=search.scores[is_new])
    return group_values_by_row(np.nonzero(is_new)[0], hits, len(is_new))


def _serialize_pages(cell: int, tree: int, pages: list[Page]) -> pa.Table:
    def to_list_array(name: str, value_type: pa.DataType) -> pa.Array:
        return pa.array([getattr(page, name) for page in pages], pa.list_(value_type))

    return pa.table(
        {
            "cell": np.full(len(pages), cell, np.int32),
            "tree": np.full(len(pages), tree, np.int32),
            "page": np.arange(len(pages), dtype=np.int32),
            "ids": to_list_array("ids", pa.int64()),
            "vectors": pa.array(
                [page.vectors.tobytes() for page in pages], pa.binary()
            ),
            "to_parent": to_list_array("to_parent", pa.float64()),
            "radii": to_list_array("radii", pa.float64()),
            "children": to_list_array("children", pa.int32()),
        }
    )


def _deserialize_pages(table: pa.Table, root: RootPage) -> list[Page]:
    table = table.sort_by("page")
    ids, to_parent, radii, children = (
        [entries.values.to_numpy() for entries in table[name]]
        for name in ("ids", "to_parent", "radii", "children")
    )
    vectors = (
        np.frombuffer(data, root.dtype).reshape(-1, root.width)
        for data in table["vectors"].to_pylist()
    )
    return list(map(Page, ids, vectors, to_parent, radii, children))
