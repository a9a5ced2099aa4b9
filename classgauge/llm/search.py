"""Exact top-k search by inner product, with cover trees over the queries and the data.

The top level of the index is global: a bounded set of pivots partitions the vectors into cells, large cells are split
by distance from the pivot into shells, each with its own covering radius, and large shells are split into blocks. A
query first probes one block of its best cell to get a lower bound (``floor``) on its kth score, and is then routed only
to the shells that could reach that bound. For each pair of query block and vector block, ``DualTreeSearch`` indexes
both sides and runs the search.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classgauge.functions.vectors import is_finite
from classgauge.llm.arrays import to_list_array
from classgauge.llm.cover_tree import (
    MIN_SCORE,
    OVERFLOW_SENTINEL,
    DualTreeSearch,
    farthest_first_traversal,
    score_upper_bounds,
)
from classgauge.llm.tables import StoredRows, scratch_tables, materialize
from classgauge.operators.ordering import top_n_per_group
from classgauge.runtime import broadcast_if_small

MAX_PIVOTS = 512
MAX_SHELLS = 32
PIVOT_SAMPLE_SIZE = 4096

_SHELL_KEY_COLUMNS = ["cell", "shell"]
_MATCHES_SCHEMA = "query_no bigint, query_id bigint, vec_id bigint, score bigint"


def quantise(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantise each valid ``embedding`` to ``floor(scale * x)``, returning ``vec_id`` and the integer ``vector``.

    Rows with a null id or vector, or with a null or non-finite component, are dropped. A component that
    overflows 64 bits after scaling raises an error. Other columns are ignored.
    """

    def quantise_component(component: Column) -> Column:
        value = component.cast("double") * scale
        return F.when(F.abs(value) < 2.0**63, F.floor(value)).otherwise(
            _raise_overflow_error("A component of vector %d")
        )

    valid_df = embeddings.filter(
        F.col("vec_id").isNotNull() & F.forall("embedding", is_finite)
    )
    return valid_df.select(
        F.col("vec_id").cast("bigint"),
        F.transform("embedding", quantise_component).alias("vector"),
    )


def _raise_overflow_error(subject: str) -> Column:
    return F.raise_error(
        F.format_string(
            f"{subject} doesn't fit 64 bits; use a smaller scale.", "vec_id"
        )
    )


def _to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to a matrix with one row per vector, zero-padded to ``width``."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _search_block(queries: pa.Table, vectors: pa.Table, width: int, k: int) -> pa.Table:
    query_idx = vec_id = score = np.zeros(0, np.int64)
    if len(queries) and len(vectors):
        query_args = (
            _to_padded_matrix(queries["vector"], width),
            queries["query_id"].to_numpy(),
            queries["floor"].to_numpy(),
        )
        vector_args = (
            _to_padded_matrix(vectors["vector"], width),
            vectors["vec_id"].to_numpy(),
        )
        query_idx, vec_id, score = DualTreeSearch(*query_args, *vector_args, k).run()
    query_keys = queries.select(["query_no", "query_id"]).take(query_idx)
    return query_keys.append_column("vec_id", pa.array(vec_id)).append_column(
        "score", pa.array(score)
    )


def _select_pivots(sample: np.ndarray, max_pivots: int) -> np.ndarray:
    """Return the centroids of well-separated clusters. Using the farthest points directly would double the radii."""
    centres, assignments, _ = farthest_first_traversal(sample, max_pivots)
    return np.array(
        [sample[assignments == cluster].mean(axis=0) for cluster in range(len(centres))]
    )


def _assign_shells(df: DataFrame, block_rows: int) -> DataFrame:
    """Bucket each cell's vectors by distance into a ``shell``. Shells are about equal in size, ideally one block."""
    quantiles = F.percentile_approx(
        "distance", [n / MAX_SHELLS for n in range(MAX_SHELLS)], 1000
    ).alias("quantiles")
    num_shells = F.least(F.ceil(F.count("*") / block_rows), F.lit(MAX_SHELLS)).alias(
        "shells"
    )
    edges = F.filter(
        "quantiles",
        lambda _, n: (n > 0) & (n * F.col("shells") % MAX_SHELLS < F.col("shells")),
    )
    cell_edges = broadcast_if_small(
        df.groupBy("cell")
        .agg(quantiles, num_shells)
        .select("cell", edges.alias("edges"))
    )
    shell = F.size(F.filter("edges", lambda edge: edge < F.col("distance")))
    return df.join(cell_edges, "cell").withColumn("shell", shell).drop("edges")


def _compute_shell_stats(vectors: DataFrame, block_rows: int) -> DataFrame:
    """Compute each shell's ``radius`` and number of ``blocks``.

    ``opens`` flags the shell to probe first in each cell: the outermost one that is sufficiently full.
    """
    shells = vectors.groupBy(*_SHELL_KEY_COLUMNS).agg(
        F.count("*").alias("rows"), F.max("distance").alias("radius")
    )
    probe_order = F.least("rows", F.lit(block_rows // 2)).desc(), F.desc("radius")
    is_first_probe = (
        F.row_number().over(Window.partitionBy("cell").orderBy(*probe_order)) == 1
    )
    num_blocks = F.ceil(F.col("rows") / block_rows)
    return broadcast_if_small(
        shells.select(
            *_SHELL_KEY_COLUMNS,
            "radius",
            num_blocks.alias("blocks"),
            is_first_probe.alias("opens"),
        )
    )


class VectorIndex:
    """An index over all ``vectors`` (``vec_id``, integer ``vector``) by cell. Only pivot selection uses a sample."""

    def __init__(self, vectors: DataFrame, block_rows: int = 4096):
        staged = StoredRows(
            vectors.select(
                "vec_id", "vector", F.monotonically_increasing_id().alias("row_no")
            )
        )
        vectors = staged.rows
        count, width = vectors.select(F.count("*"), F.max(F.size("vector"))).first()
        self.block_rows = block_rows
        self.width = width or 1
        sample = (
            vectors.orderBy(F.xxhash64("row_no"))
            .limit(PIVOT_SAMPLE_SIZE)
            .toArrow()["vector"]
        )
        points = (
            _to_padded_matrix(sample, self.width).astype(np.float64)
            if count
            else np.zeros((1, self.width))
        )
        self.pivots = _select_pivots(
            points, min(1 + 2 * count // block_rows, MAX_PIVOTS)
        )

        assigned_df = vectors.withColumn("placed", self._nearest_pivot())
        self._stored = staged.replaced_by(
            assigned_df.select(*vectors.columns, "placed.*")
        )
        self.vectors = _assign_shells(self._stored.rows, block_rows)
        self.shells, self.radii = _compute_shell_stats(
            self.vectors, block_rows
        ), np.zeros(len(self.pivots))
        for cell, radius in self.shells.groupBy("cell").max("radius").collect():
            self.radii[cell] = radius

    def discard(self) -> None:
        """Delete the stored index. Previously returned results remain readable."""
        self._stored.discard()

    def top_k(self, queries: DataFrame, k: int) -> DataFrame:
        """Return up to ``k`` top-scoring matches per query: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

        ``queries`` has the same columns as the indexed vectors. A query never matches its own id, and ties are
        broken by the smaller id. Shorter vectors are zero-padded. Duplicate queries are deduplicated, but duplicate
        indexed vectors are not; distinct queries that share an id are ranked separately. The result is empty if
        there are no queries or no vectors. Scores are exact, and a returned score that overflows 64 bits raises
        an error.
        """
        queries = queries.select(F.col("vec_id").alias("query_id"), "vector").distinct()
        # Truncate to the longest indexed vector, since any further components would be multiplied by zero.
        truncated_vector = F.slice("vector", 1, self.width)
        numbered_df = queries.withColumn("query_no", F.monotonically_increasing_id())
        default_floor = F.lit(MIN_SCORE)
        with scratch_tables() as store:
            queries = store(numbered_df.withColumn("vector", truncated_vector))
            best_cells = store(
                queries.withColumns({"floor": default_floor, "cell": self._best_cell()})
            )
            initial_probes = best_cells.join(self.shells, "cell").filter("opens")
            kth_matches = self._visit(initial_probes, k, first_block_only=True).filter(
                F.col("rank") == k
            )
            with_kth_score = queries.join(
                kth_matches.select("query_no", "score"), "query_no", "left"
            )
            floor = F.when(
                F.col("score") > -OVERFLOW_SENTINEL, F.col("score")
            ).otherwise(default_floor)
            candidate_cells = with_kth_score.withColumn("floor", floor).select(
                "*", F.inline(self._reachable_cells())
            )
            probes = (
                store(candidate_cells.drop("score"))
                .join(self.shells, "cell")
                .filter("radius >= least_radius")
            )
            top_matches = self._visit(probes, k, first_block_only=False)
            score = F.when(
                F.abs("score") < OVERFLOW_SENTINEL, F.col("score")
            ).otherwise(_raise_overflow_error("A score of vector %d"))
            return materialize(
                top_matches.select("query_id", "rank", "vec_id", score.alias("score"))
            )

    def _visit(self, probes: DataFrame, k: int, first_block_only: bool) -> DataFrame:
        """Search the blocks of each probed shell in bounded tiles of queries, and return the top ``k`` per query."""
        tile_count = F.ceil(F.count("*") / self.block_rows).alias("tiles")
        probed_shells = broadcast_if_small(
            probes.groupBy(*_SHELL_KEY_COLUMNS, "blocks").agg(tile_count)
        )
        num_blocks = F.col("blocks")
        num_tiles = F.col("tiles")
        group_keys = [*_SHELL_KEY_COLUMNS, "block", "tile"]
        block_limit = F.lit(1).cast("bigint") if first_block_only else num_blocks

        def explode_range(count: Column) -> Column:
            return F.explode(F.sequence(F.lit(0), count - 1))

        query_df = (
            probes.drop("blocks")
            .join(probed_shells, _SHELL_KEY_COLUMNS)
            .withColumn("tile", F.pmod(F.hash("query_no"), num_tiles))
        )
        query_df = query_df.withColumn("block", explode_range(block_limit)).select(
            *group_keys, "query_no", "query_id", "vector", "floor"
        )
        vector_df = self.vectors.join(probed_shells, _SHELL_KEY_COLUMNS)
        vector_df = vector_df.withColumn(
            "block", F.pmod(F.hash("row_no"), num_blocks)
        ).filter(F.col("block") < block_limit)
        vector_df = vector_df.withColumn("tile", explode_range(num_tiles)).select(
            *group_keys, "vec_id", "vector"
        )
        search = partial(_search_block, width=self.width, k=k)
        cogrouped = query_df.groupBy(*group_keys).cogroup(
            vector_df.groupBy(*group_keys)
        )
        matches = cogrouped.applyInArrow(
            lambda left, right: search(left, right), _MATCHES_SCHEMA
        )
        return top_n_per_group(matches, ["query_no"], [F.desc("score"), "vec_id"], k)

    def _nearest_pivot(self) -> Column:
        pivots, width = self.pivots, self.width

        @F.arrow_udf("cell bigint, distance double")
        def nearest_pivot(vectors: pa.Array) -> pa.Array:
            points = _to_padded_matrix(vectors, width).astype(np.float64)
            cells = ((pivots**2).sum(axis=1) - 2 * points @ pivots.T).argmin(axis=1)
            distances = np.linalg.norm(points - pivots[cells], axis=1)
            return pa.record_batch(
                {"cell": cells, "distance": distances}
            ).to_struct_array()

        return nearest_pivot("vector")

    def _best_cell(self) -> Column:
        pivots, width = self.pivots, self.width

        @F.arrow_udf("bigint")
        def best_cell(vectors: pa.Array) -> pa.Array:
            return pa.array(
                (_to_padded_matrix(vectors, width) @ pivots.T).argmax(axis=1)
            )

        return best_cell("vector")

    def _reachable_cells(self) -> Column:
        """Return each ``cell`` that could reach a query's floor, with the minimum radius needed (``least_radius``)."""
        pivots = self.pivots
        radii = self.radii
        width = self.width

        @F.arrow_udf("array<struct<cell: bigint, least_radius: double>>")
        def reachable_cells(vectors: pa.Array, floors: pa.Array) -> pa.Array:
            points = _to_padded_matrix(vectors, width).astype(np.float64)
            slack = (
                score_upper_bounds(points, 0.0, pivots, radii)
                - floors.to_numpy()[:, None]
            )
            rows, cells = np.nonzero(slack >= 0)
            # The upper bound changes by the query's norm per unit of radius, so a zero query ties at every radius.
            norms = np.linalg.norm(points, axis=1)[rows]
            min_radii = np.where(
                norms > 0, radii[cells] - slack[rows, cells] / np.maximum(norms, 1), 0.0
            )
            candidates = pa.record_batch(
                {"cell": cells, "least_radius": min_radii}
            ).to_struct_array()
            return to_list_array(np.bincount(rows, minlength=len(points)), candidates)

        return reachable_cells("vector", "floor")
