"""Exact nearest-neighbour search over binary codes using incremental multi-index hashing.

Each code is split into m segments, with one hash table per segment. Step t probes table t mod m with exactly t // m
bits flipped. Each step that misses a code implies one more differing bit, so after steps 0 to t every code within
distance t has been seen. A query terminates once its k-th best verified distance is at most t. See Norouzi, Punjani
and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing" (2012).

The corpus is hash-partitioned into shards and the queries into blocks. Each task indexes one shard and searches it for
one block. Shards are processed in passes of increasing size, and later passes bound each query's search radius by its
current k-th best distance. Most shards are therefore probed at nearly the final radius and return no results. No data
is broadcast or collected to the driver.
"""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brokerlake.llm.batches import (
    to_byte_matrix,
    lengths_to_offsets,
    iter_slice_bounds,
    concat_ranges,
)
from brokerlake.llm.frames import get_shuffle_partitions
from brokerlake.llm.workers import ship_package
from brokerlake.operators.joins import lookup, union_all
from brokerlake.sources.scratch import materialize

_PROBE_BATCH_SIZE = 1 << 18
_PASS_GROWTH_FACTOR = 4
_NEIGHBOUR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "neighbor_id": pa.int64(), "distance": pa.int64()}
)
# Each result packs its distance and row index into one integer, so a single comparison also breaks ties.
_ROW_BITS = 32
_NO_RESULT = np.iinfo(np.int64).max
_UNBOUNDED_DISTANCE = 1 << 30


def sign_code(vector: Column | str) -> Column:
    """Encode a vector as one bit per component, set if the component is positive. The last byte is zero-padded.

    Returns null if the vector is null or empty, or contains a null or NaN component.
    """
    vector = F.col(vector) if isinstance(vector, str) else vector

    def encode_byte(index: Column) -> Column:
        bits = (
            F.when(F.get(vector, index * 8 + bit) > 0, 128 >> bit).otherwise(0)
            for bit in range(8)
        )
        return F.lpad(F.hex(sum(bits)), 2, "0")

    byte_indexes = F.sequence(F.lit(0), F.shiftright(F.size(vector) - 1, 3))
    is_valid = (F.size(vector) > 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x)
    )
    return F.when(
        is_valid, F.unhex(F.array_join(F.transform(byte_indexes, encode_byte), ""))
    )


def hamming_top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    shard_rows: int = 1 << 20,
    block_rows: int = 1 << 19,
) -> DataFrame:
    """Return the `k` nearest corpus rows per query as `query_id`, one-based `rank`, `neighbor_id` and `distance`.

    Both inputs need an integer `id` and a binary `code`. Ties are broken by lowest id. A query that is also in the
    corpus matches itself. Only codes of equal length are compared, so a query may return fewer than `k` rows. Rows
    with a null id or a null or empty code are ignored. Duplicate ids are resolved by keeping the smallest code.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    spark = corpus.sparkSession
    ship_package(spark)
    # Among identical codes, only the k lowest ids can appear in a result. Spark applies this limit before the shuffle.
    rank_in_code = F.row_number().over(Window.partitionBy("code").orderBy("id"))
    corpus = materialize(
        _filter_valid_codes(corpus)
        .withColumn("place", rank_in_code)
        .filter(F.col("place") <= k)
        .drop("place")
    )
    queries = materialize(_filter_valid_codes(queries))
    num_shards = max(math.ceil(corpus.count() / shard_rows), 1)
    min_blocks = math.ceil(queries.count() / block_rows)
    corpus = corpus.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(num_shards)))

    def run_pass(
        pass_queries: DataFrame, shards: range, *previous_results: DataFrame
    ) -> DataFrame:
        num_blocks = max(
            min_blocks, math.ceil(spark.sparkContext.defaultParallelism / len(shards))
        )
        candidates = union_all(
            [
                _search_shards(pass_queries, corpus, shards, num_blocks, k),
                *previous_results,
            ]
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy("distance", "neighbor_id")
        )
        return candidates.withColumn("rank", rank).filter(F.col("rank") <= k)

    shards = range(1)
    top_k = run_pass(queries.withColumn("reach", F.lit(None).cast("long")), shards)
    while shards := range(
        shards.stop, min(shards.stop * _PASS_GROWTH_FACTOR, num_shards)
    ):
        top_k = materialize(top_k)
        max_distances = (
            top_k.filter(F.col("rank") == k)
            .select("query_id", "distance")
            .toDF("id", "reach")
        )
        top_k = run_pass(lookup(queries, max_distances, "id"), shards, top_k)
    return top_k.select(
        "query_id", F.col("rank").cast("long"), "neighbor_id", "distance"
    )


def _search_shards(
    queries: DataFrame, corpus: DataFrame, shards: range, num_blocks: int, k: int
) -> DataFrame:
    """Return the `k` nearest rows per query and shard, within the maximum distance in the query's `reach` column."""

    def search_group(group: pa.Table) -> pa.Table:
        is_query = group["is_query"].to_numpy()
        query_rows = group.filter(is_query)
        corpus_rows = group.filter(~is_query).sort_by("id")
        if not (len(query_rows) and len(corpus_rows)):
            return _NEIGHBOUR_SCHEMA.empty_table()
        index = MultiIndex(to_byte_matrix(corpus_rows["code"]))
        max_distance = query_rows["reach"].fill_null(_UNBOUNDED_DISTANCE).to_numpy()
        rows, distances = index.nearest(
            to_byte_matrix(query_rows["code"]), k, max_distance
        )
        in_range = distances <= max_distance[:, None]
        columns = [
            query_rows["id"].take(in_range.nonzero()[0]),
            corpus_rows["id"].take(rows[in_range]),
            distances[in_range],
        ]
        return pa.table(columns, schema=_NEIGHBOUR_SCHEMA)

    def replicate(df: DataFrame, col_name: str, values: range) -> DataFrame:
        return df.withColumn(
            col_name, F.explode(F.sequence(F.lit(values[0]), F.lit(values[-1])))
        )

    corpus_df = corpus.filter(F.col("shard").between(shards[0], shards[-1])).withColumn(
        "is_query", F.lit(False)
    )
    query_df = queries.withColumns(
        {"block": F.pmod(F.xxhash64("id"), F.lit(num_blocks)), "is_query": F.lit(True)}
    )
    group_cols = ["shard", "block", "code_bytes"]
    num_partitions = min(4 * len(shards) * num_blocks, get_shuffle_partitions(corpus))
    return (
        union_all(
            [
                replicate(corpus_df, "block", range(num_blocks)),
                replicate(query_df, "shard", shards),
            ]
        )
        .withColumn("code_bytes", F.length("code"))
        .repartition(num_partitions, *group_cols)
        .groupBy(*group_cols)
        .applyInArrow(search_group, "query_id long, neighbor_id long, distance long")
    )


def _filter_valid_codes(df: DataFrame) -> DataFrame:
    deduplicated = (
        df.select(F.col("id").cast("long"), "code")
        .groupBy("id")
        .agg(F.min("code").alias("code"))
    )
    return deduplicated.filter(F.col("id").isNotNull() & (F.length("code") > 0))


class MultiIndex:
    """An index of binary codes with one hash table per segment. Each table has roughly one bucket per code."""

    def __init__(self, codes: np.ndarray) -> None:
        num_bits = 8 * codes.shape[1]
        self._segments = np.array_split(
            np.arange(num_bits), math.ceil(num_bits / len(codes).bit_length())
        )
        self._words = _words(codes)
        self._tables = []
        for segment in self._segments:
            keys = _segment_keys(codes, segment)
            self._tables.append(
                (
                    np.argsort(keys),
                    lengths_to_offsets(np.bincount(keys, minlength=1 << len(segment))),
                )
            )
        self._flipped_bits = np.bitwise_count(np.arange(1 << len(self._segments[0])))
        self.verified = 0

    def nearest(
        self,
        queries: np.ndarray,
        k: int,
        max_distance: np.ndarray | int = _UNBOUNDED_DISTANCE,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indexes and distances of each query's `k` nearest codes, or of all codes if there are fewer.

        The search stops at each query's `max_distance`, so entries with a greater distance must be ignored.
        """
        max_distance = np.broadcast_to(max_distance, len(queries))
        top_k = np.full((len(queries), min(k, len(self._words))), _NO_RESULT)
        words = _words(queries)
        active = np.arange(len(queries))
        for step in count():
            radius, table_idx = divmod(step, len(self._segments))
            for active_idx, row_idx in self._probe(queries[active], table_idx, radius):
                query_idx = active[active_idx]
                distance = np.bitwise_count(
                    words[query_idx] ^ self._words[row_idx]
                ).sum(axis=1, dtype=np.int64)
                _merge_top_k(top_k, query_idx, distance << _ROW_BITS | row_idx)
                self.verified += len(row_idx)
            active = active[
                np.minimum(top_k[active, -1] >> _ROW_BITS, max_distance[active]) > step
            ]
            if not len(active):
                return top_k & (1 << _ROW_BITS) - 1, top_k >> _ROW_BITS

    def _probe(
        self, queries: np.ndarray, table_idx: int, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, row) index pairs whose segments differ in exactly `radius` bits."""
        rows, offsets = self._tables[table_idx]
        keys = _segment_keys(queries, self._segments[table_idx])
        masks = np.flatnonzero(self._flipped_bits[: len(offsets) - 1] == radius)
        batch_size = max(_PROBE_BATCH_SIZE // max(len(masks), 1), 1)
        for batch_start in range(0, len(keys), batch_size):
            probes = (
                keys[batch_start : batch_start + batch_size, None] ^ masks
            ).ravel()
            hits = np.flatnonzero(offsets[probes + 1] > offsets[probes])
            starts = offsets[probes[hits]]
            sizes = offsets[probes[hits] + 1] - starts
            for start, end in iter_slice_bounds(
                lengths_to_offsets(sizes), _PROBE_BATCH_SIZE
            ):
                chunk = slice(start, end)
                yield np.repeat(
                    batch_start + hits[chunk] // len(masks), sizes[chunk]
                ), rows[concat_ranges(starts[chunk], sizes[chunk])]


def _words(codes: np.ndarray) -> np.ndarray:
    return np.pad(codes, [(0, 0), (0, -codes.shape[1] % 8)]).view(np.uint64)


def _segment_keys(codes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    keys = np.zeros(len(codes), np.int64)
    for bit in bits.tolist():
        keys = keys << 1 | codes[:, bit // 8] >> bit % 8 & 1
    return keys


def _merge_top_k(top_k: np.ndarray, query_idx: np.ndarray, results: np.ndarray) -> None:
    """Merge results into each query's sorted top k in place, skipping worse ones and duplicates from other tables."""
    is_better = results < top_k[query_idx, -1]
    query_idx = query_idx[is_better]
    results = results[is_better]
    changed, k = np.unique(query_idx), top_k.shape[1]
    query_idx = np.concatenate([query_idx, np.repeat(changed, k)])
    results = np.concatenate([results, top_k[changed].ravel()])
    order = np.lexsort([results, query_idx])
    query_idx = query_idx[order]
    results = results[order]
    is_new = (
        (np.diff(query_idx, prepend=-1) != 0)
        | (np.diff(results, prepend=-1) != 0)
        | (results == _NO_RESULT)
    )
    query_idx = query_idx[is_new]
    results = results[is_new]
    top_k[changed] = results[
        np.searchsorted(query_idx, changed)[:, None] + np.arange(k)
    ]
