"""Approximate maximum inner product search using shifted Hilbert curves.

All vectors are mapped onto a unit sphere, where a larger inner product means a smaller distance. They are then
ordered along each of several curves with a range-partitioned sort. A query is compared only with a window of vectors
around its position on each curve, and the candidates from all windows are merged and ranked by exact inner product.

The required window size depends on the data: small for clustered data, large for pure noise. It is therefore
calibrated as the smallest window that reaches the target recall on a sample of the queries.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from showbill.distributed.numbering import number_rows
from showbill.llm.corpus import deduplicate_by_key
from showbill.llm.curves import HilbertCurves
from showbill.sources.scratch import materialize, release, releasing_shuffles

log = logging.getLogger(__name__)

_RESULT_ARROW_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_RESULT_SCHEMA = "query_id long, vec_id long, score double"
_QUERY_BATCH_SIZE = 128


@dataclass(frozen=True)
class SearchConfig:
    """Configuration for a nearest neighbour search.

    `recall` is the target recall used to calibrate the window on about `sampled_queries` queries. Setting `window`
    (the number of vectors on each side) skips calibration. The curves are centred on about `sampled_vectors` vectors.
    Each task holds at most `tile` vectors and `tile` queries. The search processes `curves_at_once` curves at a
    time, each of which needs a full copy of the vectors on the cluster's disks.
    """

    neighbours: int = 20
    curves: int = 8
    curves_at_once: int = 4
    recall: float = 0.96
    window: int | None = None
    sampled_queries: int = 256
    sampled_vectors: int = 4096
    tile: int = 8192
    seed: int = 0


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return the approximate nearest neighbours of each query as (query_id, rank, vec_id, score).

    Both inputs need vec_id and embedding; other columns are ignored. Ties are broken by the smaller id, and a query
    never matches the vector with its own id. Rows are dropped if the id or vector is null, or the vector is zero or
    has a null or non-finite component. Duplicate ids keep the greatest vector, and short vectors are zero-padded.
    A query with fewer than `config.neighbours` candidates gets all of them. If either input is empty, so is the result.
    """
    vectors = filter_valid_vectors(vectors)
    queries = materialize(filter_valid_vectors(queries))
    num_vectors = vectors.count()
    top_k = _rank_neighbours(
        vectors.sparkSession.createDataFrame([], _RESULT_SCHEMA).limit(0),
        config.neighbours,
    )
    if not num_vectors or queries.isEmpty():
        return top_k

    with releasing_shuffles(vectors.sparkSession):
        index, probes = _compute_curve_positions(vectors, queries, num_vectors, config)
        window = max(
            config.window or _calibrate_window(vectors, queries, index, probes, config),
            config.neighbours + 1,
        )
        log.info(
            "searching %d of %d vectors to either side, on %d curves",
            window,
            num_vectors,
            config.curves,
        )
        for first_curve in range(0, config.curves, config.curves_at_once):
            in_curve_group = F.col("curve").between(
                first_curve, first_curve + config.curves_at_once - 1
            )
            indexed_vectors = index.where(in_curve_group).join(vectors, "vec_id")
            candidates = _search_windows(
                indexed_vectors,
                probes.where(in_curve_group),
                queries,
                num_vectors,
                window,
                config,
            )
            merged = (
                candidates.unionByName(top_k.drop("rank"))
                .repartition("query_id")
                .distinct()
            )
            top_k = materialize(_rank_neighbours(merged, config.neighbours))
    return top_k


def exact_neighbours(vectors: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """Compute the exact neighbours of a small query set in one scan of the output of `filter_valid_vectors`."""
    broadcast_queries = vectors.sparkSession.sparkContext.broadcast(queries)

    def search_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            full_windows = np.tile([0, len(batch)], (len(broadcast_queries.value), 1))
            yield from _top_k_in_windows(
                broadcast_queries.value, batch, full_windows, k
            ).to_batches()

    return _rank_neighbours(vectors.mapInArrow(search_batches, _RESULT_SCHEMA), k)


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Deduplicate by vec_id and return vec_id, embedding and norm for vectors with a finite, non-zero norm."""
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)
    )
    vectors = df.select(F.col("vec_id").cast("long"), "embedding")
    vectors = deduplicate_by_key(vectors, "vec_id", "embedding").withColumn(
        "norm", F.sqrt(squared_norm)
    )
    return vectors.where((F.col("norm") > 0) & (F.col("norm") < float("inf")))


def _compute_curve_positions(
    vectors: DataFrame, queries: DataFrame, num_vectors: int, config: SearchConfig
) -> tuple[DataFrame, DataFrame]:
    """Return (vec_id, curve, place) for vectors and for queries, where `place` counts the preceding vectors on a curve.

    Queries also get a `batch` column that groups nearby queries into batches of bounded size.
    """
    combined = vectors.withColumn("is_query", F.lit(False)).unionByName(
        queries.withColumn("is_query", F.lit(True))
    )
    dim, max_norm = combined.agg(
        F.max(F.size("embedding")), F.max(F.when(~F.col("is_query"), F.col("norm")))
    ).first()

    def project_to_sphere(
        rows: pa.Table | pa.RecordBatch, is_query: np.ndarray | bool
    ) -> np.ndarray:
        norms = rows["norm"].to_numpy()
        radius = np.where(is_query, norms, max_norm)
        return np.column_stack(
            [
                _embedding_matrix(rows, dim) / radius[:, None],
                np.sqrt(1 - (norms / radius) ** 2),
            ]
        )

    curves = HilbertCurves.fit(
        project_to_sphere(_sample(vectors, num_vectors, config.sampled_vectors), False),
        config.curves,
        config.seed,
    )

    def compute_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = project_to_sphere(
                batch, batch["is_query"].to_numpy(zero_copy_only=False)
            )
            for curve, curve_keys in enumerate(curves.keys(points)):
                id_columns = {name: batch[name] for name in ("vec_id", "is_query")}
                yield pa.record_batch(
                    {
                        **id_columns,
                        "curve": np.full(len(curve_keys), curve),
                        "key": curve_keys,
                    }
                )

    keyed = materialize(
        combined.mapInArrow(
            compute_keys, "vec_id long, is_query boolean, curve long, key long"
        )
    )
    numbered = number_rows(keyed, ["curve", "key", "vec_id", "is_query"], "merged")
    subsets = (
        numbered.where(F.col("is_query") == is_query).drop("key")
        for is_query in (False, True)
    )
    index, probes = (number_rows(subset, ["merged"], "own") for subset in subsets)
    release(keyed)
    curve_offset = F.col("curve") * num_vectors
    batch_id = F.floor(F.col("own") / config.tile).alias("batch")
    return (
        index.select(
            "vec_id", "curve", (F.col("own") - 1 - curve_offset).alias("place")
        ),
        probes.select(
            "vec_id",
            "curve",
            (F.col("merged") - F.col("own") - curve_offset).alias("place"),
            batch_id,
        ),
    )


def _calibrate_window(
    vectors: DataFrame,
    queries: DataFrame,
    index: DataFrame,
    probes: DataFrame,
    config: SearchConfig,
) -> int:
    """Return the smallest window that reaches the target recall on a sample of the queries."""
    ground_truth = exact_neighbours(
        vectors,
        _sample(queries, queries.count(), config.sampled_queries),
        config.neighbours,
    )
    query_positions = probes.select(
        F.col("vec_id").alias("query_id"), "curve", F.col("place").alias("origin")
    )
    pairs = index.join(
        F.broadcast(
            query_positions.join(F.broadcast(materialize(ground_truth)), "query_id")
        ),
        ["vec_id", "curve"],
    )
    required_window = F.greatest(
        F.col("place") - F.col("origin") + 1, F.col("origin") - F.col("place")
    )
    min_windows = pairs.groupBy("query_id", "vec_id").agg(
        F.min(required_window).alias("reach")
    )
    return min_windows.agg(F.ceil(F.percentile("reach", config.recall))).first()[0] or 0


def _search_windows(
    indexed_vectors: DataFrame,
    probes: DataFrame,
    queries: DataFrame,
    num_vectors: int,
    window: int,
    config: SearchConfig,
) -> DataFrame:
    """Partition each curve into tiles and return each query's top k in every tile that its window overlaps."""
    first_pos = F.greatest(F.col("place") - window, F.lit(0))
    last_pos = F.least(F.col("place") + window, F.lit(num_vectors)) - 1
    overlapping_tiles = F.explode(
        F.sequence(F.floor(first_pos / config.tile), F.floor(last_pos / config.tile))
    )
    tiled_queries = probes.join(queries, "vec_id").withColumn("tile", overlapping_tiles)
    group_keys = ["curve", "tile", "batch"]
    probed_tiles = (
        probes.withColumn("tile", overlapping_tiles).select(*group_keys).distinct()
    )
    tiled_vectors = indexed_vectors.withColumn(
        "tile", F.floor(F.col("place") / config.tile)
    ).join(materialize(probed_tiles), group_keys[:2])

    def search_tile(query_batch: pa.Table, tile: pa.Table) -> pa.Table:
        query_batch = query_batch.sort_by("place")
        tile = tile.sort_by("place")
        windows = np.searchsorted(
            tile["place"].to_numpy(),
            query_batch["place"].to_numpy()[:, None] + [-window, window],
        )
        return _top_k_in_windows(query_batch, tile, windows, config.neighbours)

    return (
        tiled_queries.groupBy(*group_keys)
        .cogroup(tiled_vectors.groupBy(*group_keys))
        .applyInArrow(search_tile, _RESULT_SCHEMA)
    )


def _top_k_in_windows(
    queries: pa.Table, vectors: pa.Table | pa.RecordBatch, windows: np.ndarray, k: int
) -> pa.Table:
    """Return the top `k` vectors for each query, searching only its row range in `windows`.

    Candidates are selected with a matrix product. Its rounding error depends on row position, so they are rescored
    with a left-to-right sum. This gives a pair the same score in every window and ensures that equal vectors tie.
    """
    dim = max(
        pc.max(pc.list_value_length(table["embedding"])).as_py() or 0
        for table in (queries, vectors)
    )
    query_matrix = _embedding_matrix(queries, dim)
    vector_matrix = _embedding_matrix(vectors, dim)
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = vectors["vec_id"].to_numpy()
    tolerance = (
        4
        * dim
        * np.finfo(float).eps
        * queries["norm"].to_numpy()
        * vectors["norm"].to_numpy().max(initial=0)
    )
    results = []
    for batch_start in range(0, len(query_matrix), _QUERY_BATCH_SIZE):
        batch_slice = slice(batch_start, batch_start + _QUERY_BATCH_SIZE)
        start = windows[batch_slice].min()
        end = windows[batch_slice].max()
        for query_idx, products in enumerate(
            query_matrix[batch_slice] @ vector_matrix[start:end].T, batch_start
        ):
            low, high = windows[query_idx]
            products = products[low - start : high - start]
            # Keep k + 1 candidates, since one of them may be the query itself.
            threshold = (
                np.partition(products, -k - 1)[-k - 1] if high - low > k else -np.inf
            )
            candidates = low + np.flatnonzero(
                products >= threshold - tolerance[query_idx]
            )
            candidates = candidates[vec_ids[candidates] != query_ids[query_idx]]
            scores = np.cumsum(
                vector_matrix[candidates] * query_matrix[query_idx], axis=1
            )[:, -1]
            top_k = np.lexsort([vec_ids[candidates], -scores])[:k]
            results.append(
                (
                    np.full(len(top_k), query_ids[query_idx]),
                    vec_ids[candidates[top_k]],
                    scores[top_k],
                )
            )
    return (
        pa.table(
            [np.concatenate(column) for column in zip(*results)],
            _RESULT_ARROW_SCHEMA.names,
        )
        if results
        else _RESULT_ARROW_SCHEMA.empty_table()
    )


def _rank_neighbours(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _sample(df: DataFrame, num_rows: int, sample_size: int) -> pa.Table:
    """Deterministically sample between 1 and `sample_size` of the `num_rows` rows by hashing their ids."""
    hash_bucket = F.pmod(F.xxhash64("vec_id"), F.lit(num_rows))
    sampled = (
        df.where(hash_bucket < 2 * sample_size)
        .orderBy(hash_bucket, "vec_id")
        .limit(sample_size)
        .toArrow()
    )
    return sampled if len(sampled) else df.orderBy("vec_id").limit(1).toArrow()


def _embedding_matrix(rows: pa.Table | pa.RecordBatch, dim: int) -> np.ndarray:
    matrix = np.zeros((len(rows), dim))
    lengths = pc.list_value_length(rows["embedding"]).to_numpy()
    matrix[np.arange(dim) < lengths[:, None]] = pc.list_flatten(
        rows["embedding"]
    ).to_numpy()
    return matrix
