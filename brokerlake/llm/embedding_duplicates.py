"""Near-duplicate detection by cosine similarity, with an int8-quantized prefilter and double-precision verification.

A unit vector u is quantized to integers q with a scale s and a residual r of norm e: u = s q + r, |r| = e.
By Cauchy-Schwarz, the cosine similarity of two vectors is at most

    s s' (q . q') + e + e' + e e'

so pairs whose upper bound is below the threshold can be pruned safely. There are no false negatives or false positives.

Vectors are hash-partitioned into tiles, and every pair of tiles is multiplied. This step is inherently quadratic, which
is why it runs on quantized vectors. Shuffle and disk usage stay linear: each tile is written once to shared storage,
tasks receive only pairs of tile numbers, and a tile's full-precision vectors are read only if there are candidate pairs
to verify. Vector pairs are never written out.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerlake.llm.batches import batches_to_rows
from brokerlake.llm.files import new_file, read_file, ensure_empty_folder
from brokerlake.llm.frames import get_shuffle_partitions
from brokerlake.llm.links import TALLY_SCHEMA, LinkTally, assign_duplicate_classes
from brokerlake.llm.workers import ship_package
from brokerlake.operators.joins import lookup
from brokerlake.sources.scratch import materialize, create_temp_dir

_BLOCK_ROWS = 512
_COMPONENTS_PER_BATCH = 1 << 20
# Well above the rounding error of the few float32 operations that turn an integer dot product into an upper bound.
_ROUNDING_TOLERANCE = 1e-5


def find_near_duplicate_vectors(
    vectors_df: DataFrame, threshold: float = 0.95, tile_bytes: int = 1 << 19
) -> DataFrame:
    """Return `vec_id`, `n_links` and `component_id` for each input row.

    `n_links` is the number of other vectors whose `embedding` has a cosine similarity of at least `threshold` with the
    row's. `component_id` is the lowest id in the row's connected component, including its own. Identical vectors are
    deduplicated before comparison. Each tile holds about `tile_bytes` vector elements.

    Vectors that are null, empty or all zeros, or contain a null or non-finite element, have no links. Vectors of
    different dimensions are never linked. Rows with a null id have no links and no component. Rows that share an id
    are treated as one item, represented by one of their valid vectors, chosen by hash.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("A cosine threshold lies between -1 and 1.")
    spark = vectors_df.sparkSession
    ship_package(spark)
    input_df = vectors_df.select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector")
    )
    is_valid = F.forall("vector", lambda x: F.abs(x) < float("inf")) & F.exists(
        "vector", lambda x: x != 0
    )
    hashes = (F.xxhash64(F.lit(seed), "vector") for seed in range(2))
    digest = F.struct(F.size("vector").alias("dimensions"), *hashes)
    valid_df = input_df.filter(F.col("id").isNotNull() & is_valid).withColumn(
        "digest", digest
    )
    items_df = materialize(valid_df.groupBy("id").agg(F.min("digest").alias("digest")))
    nodes_df = materialize(
        items_df.groupBy("digest").agg(
            F.min("id").alias("node"), F.count("*").alias("copies")
        )
    )

    node_dims_df = nodes_df.withColumn("dimensions", F.col("digest.dimensions"))
    tile_counts_df = node_dims_df.groupBy("dimensions").agg(
        F.ceil(F.sum("dimensions") / tile_bytes).alias("tiles")
    )
    tiled_df = lookup(node_dims_df, tile_counts_df, "dimensions").withColumn(
        "tile", F.pmod(F.xxhash64("node"), F.col("tiles"))
    )
    store = _TileStore(
        ensure_empty_folder(spark, create_temp_dir(spark, "tiles")), threshold
    )
    tile_keys_df = materialize(
        tiled_df.join(
            valid_df.select("digest", "vector").dropDuplicates(["digest"]), "digest"
        )
        .select("dimensions", "tile", "node", "copies", "vector")
        .groupBy("dimensions", "tile")
        .applyInArrow(lambda tile: store.write(tile), "dimensions int, tile long")
    )
    tallies_df = (
        tile_keys_df.withColumn("other", F.explode(F.sequence(F.lit(0), "tile")))
        .join(
            tile_keys_df.toDF("dimensions", "other"),
            ["dimensions", "other"],
            "left_semi",
        )
        .repartition(get_shuffle_partitions(tile_keys_df))
        .mapInArrow(
            lambda batches: (
                tally for row in batches_to_rows(batches) for tally in store.links(*row)
            ),
            TALLY_SCHEMA,
        )
    )
    components_df = assign_duplicate_classes(
        input_df.select("id"), lookup(items_df, nodes_df, "digest"), tallies_df
    )
    return components_df.toDF("vec_id", "n_links", "component_id")


def quantize(ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """L2-normalize and quantize vectors into records of `name` (the id), int8 `code`, `scale` and `error`."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    quantized = np.empty(len(unit_vectors), _record_dtype(unit_vectors.shape[1]))
    quantized["name"], quantized["scale"] = ids, np.abs(unit_vectors).max(axis=1) / 127
    scales = quantized["scale"].astype(np.float64)[:, None]
    quantized["code"] = np.rint(unit_vectors / scales)
    quantized["error"] = np.linalg.norm(
        unit_vectors - quantized["code"] * scales, axis=1
    )
    return quantized


def iter_candidate_pairs(
    tile: np.ndarray, other_tile: np.ndarray | None = None, *, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per block, the id pairs whose cosine upper bound reaches `threshold`, across two tiles or within one."""
    # Only float dtypes have fast matmul kernels, and integer dot products stay exact if the dtype can represent them.
    exact_dtype = np.float32 if tile["code"].shape[1] * 127**2 < 2**24 else np.float64
    right_tile = tile if other_tile is None else other_tile
    for row_start in range(0, len(tile), _BLOCK_ROWS):
        rows = tile[row_start : row_start + _BLOCK_ROWS]
        codes = rows["code"].astype(exact_dtype)
        for column_start in range(
            row_start if other_tile is None else 0, len(right_tile), _BLOCK_ROWS
        ):
            columns = right_tile[column_start : column_start + _BLOCK_ROWS]
            estimates = codes @ columns["code"].astype(exact_dtype).T
            estimates *= np.ascontiguousarray(columns["scale"])
            # Prune by row first: most rows miss the threshold even with their highest estimate and the largest column error.
            row_bounds = estimates.max(axis=1) * rows["scale"] + _cosine_error_bound(
                rows["error"], columns["error"].max()
            )
            candidate_idx = np.flatnonzero(row_bounds >= threshold)
            candidates = rows[candidate_idx, None]
            bounds = estimates[candidate_idx] * candidates[
                "scale"
            ] + _cosine_error_bound(candidates["error"], columns["error"])
            row, column = np.nonzero(bounds >= threshold)
            is_unique_pair = (
                row_start + candidate_idx[row] < column_start + column
            ) | (other_tile is not None)
            yield rows["name"][candidate_idx[row[is_unique_pair]]], columns["name"][
                column[is_unique_pair]
            ]


def _cosine_error_bound(error: np.ndarray, other_error: np.ndarray) -> np.ndarray:
    return error + other_error + error * other_error + _ROUNDING_TOLERANCE


def _record_dtype(dimensions: int) -> np.dtype:
    return np.dtype(
        [
            ("name", "<i8"),
            ("scale", "<f4"),
            ("error", "<f4"),
            ("code", "i1", (dimensions,)),
        ]
    )


def _to_scaled_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors as rows, scaling each by a power of two (lossless) so that squaring cannot overflow."""
    matrix = (
        vectors.combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(vectors), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


@dataclass(frozen=True)
class _TileStore:
    """Stores each tile in a shared directory as one file of quantized records and one of full-precision vectors."""

    address: str
    threshold: float

    def write(self, tile: pa.Table) -> pa.Table:
        """Write a tile and return its key. Rows are sorted so that task retries write identical files."""
        tile, key = tile.sort_by("node"), tile.select(["dimensions", "tile"]).slice(
            0, 1
        )
        path = self._name(*key.to_pylist()[0].values())
        with new_file(f"{path}.codes") as file:
            file.write(
                quantize(
                    np.arange(len(tile)), _to_scaled_matrix(tile["vector"])
                ).tobytes()
            )
        with new_file(f"{path}.vectors") as file, pa.ipc.new_stream(
            file, tile.schema
        ) as writer:
            writer.write_table(tile)
        return key

    def links(self, dimensions: int, *tile_ids: int) -> Iterator[pa.RecordBatch]:
        """Yield the link tally between two tiles, or within one if the ids are equal, unless there are no candidates."""
        paths = [self._name(dimensions, tile_id) for tile_id in sorted(set(tile_ids))]
        quantized = [
            np.frombuffer(read_file(f"{path}.codes"), _record_dtype(dimensions)).copy()
            for path in paths
        ]
        for second_tile in quantized[1:]:
            second_tile["name"] += len(quantized[0])
        candidates = (
            pairs
            for pairs in iter_candidate_pairs(*quantized, threshold=self.threshold)
            if len(pairs[0])
        )
        if first_batch := next(candidates, None):
            table = pa.concat_tables(
                pa.ipc.open_stream(read_file(f"{path}.vectors")).read_all()
                for path in paths
            )
            yield self._confirm(table, chain([first_batch], candidates))

    def _confirm(
        self, table: pa.Table, candidates: Iterator[tuple[np.ndarray, np.ndarray]]
    ) -> pa.RecordBatch:
        vectors = _to_scaled_matrix(table["vector"])
        tally = LinkTally(table["node"].to_numpy(), table["copies"].to_numpy())
        sq_norms = np.einsum("ij,ij->i", vectors, vectors)
        batch_size = max(_COMPONENTS_PER_BATCH // vectors.shape[1], 1)
        for left_indices, right_indices in candidates:
            for start in range(0, len(left_indices), batch_size):
                left = left_indices[start : start + batch_size]
                right = right_indices[start : start + batch_size]
                cosine = np.einsum("ij,ij->i", vectors[left], vectors[right]) / np.sqrt(
                    sq_norms[left] * sq_norms[right]
                )
                tally.add(
                    left[cosine >= self.threshold], right[cosine >= self.threshold]
                )
        return tally.report()

    def _name(self, dimensions: int, tile_id: int) -> str:
        return f"{self.address}/{dimensions}-{tile_id}"
