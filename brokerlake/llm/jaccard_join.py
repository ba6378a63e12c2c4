"""Self-join documents on the Jaccard similarity of their word shingles, with Bayesian candidate pruning.

Candidate pairs are texts that share a MinHash LSH band. Their hash values are compared in rounds, and a pair is pruned
as soon as its posterior probability of reaching the threshold falls below a tolerance. The remaining pairs are
verified against their full shingle sets. See Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast
Similarity Search" (2012).

1. Compute a signature for each text, and collapse exact duplicates into one node.
2. Compare nodes that share a band by signature only, and cluster the nodes connected by surviving pairs.
3. Fetch text only for clustered nodes. Prune each cluster's candidates in the same way, and verify the rest.

Buckets and clusters of any size are processed exhaustively (see `cells`), and no step materializes pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerlake.llm.batches import to_byte_matrix, slice_batches
from brokerlake.llm.cells import find_links_within_groups
from brokerlake.llm.frames import broadcast_if_small
from brokerlake.llm.links import LinkTally, assign_duplicate_classes
from brokerlake.llm.shingles import Shingles, ShingleSets, hash_shingles
from brokerlake.llm.workers import ship_package
from brokerlake.operators.components import connected_components
from brokerlake.operators.joins import lookup
from brokerlake.sources.scratch import materialize

# Signatures keep only one byte of each MinHash value, so different values collide with this probability.
_RANDOM_COLLISION_PROBABILITY = 1 / 256
_HASHES_PER_ROUND = 32
_POSTERIOR_GRID_SIZE = 4000
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class JaccardSettings:
    """Similarity criteria and search parameters for linking near-duplicate documents.

    `tolerance` is both the posterior probability below which a pair is pruned and the probability that a pair at the
    threshold shares no band. False negatives are far rarer above the threshold, and there are no false positives.
    Each tile is limited to roughly `tile_texts` members and `tile_bytes` of text.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    tolerance: float = 1e-6
    band_values: int = 5
    tile_texts: int = 512
    tile_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.tolerance < 1):
            raise ValueError(
                "The threshold must lie in (0, 1] and the tolerance in (0, 1)."
            )

    @property
    def bands(self) -> int:
        """The number of LSH bands needed to meet the tolerance."""
        band_miss_prob = 1 - self.threshold**self.band_values
        return (
            math.ceil(math.log(self.tolerance) / math.log(band_miss_prob))
            if band_miss_prob
            else 1
        )

    @property
    def signature_values(self) -> int:
        """The number of MinHash values needed for all bands, rounded up to whole comparison rounds."""
        return (
            math.ceil(self.bands * self.band_values / _HASHES_PER_ROUND)
            * _HASHES_PER_ROUND
        )

    def posterior(self, matches: np.ndarray, num_hashes: int) -> np.ndarray:
        """Return P(similarity >= threshold) given `matches` equal values out of `num_hashes`, with a uniform prior."""
        upper_edges = np.arange(1, _POSTERIOR_GRID_SIZE + 1) / _POSTERIOR_GRID_SIZE
        match_prob = _RANDOM_COLLISION_PROBABILITY + (
            1 - _RANDOM_COLLISION_PROBABILITY
        ) * (upper_edges - 0.5 / _POSTERIOR_GRID_SIZE)
        log_likelihood = np.outer(matches, np.log(match_prob)) + np.outer(
            num_hashes - matches, np.log1p(-match_prob)
        )
        density = np.exp(log_likelihood - log_likelihood.max(axis=1, keepdims=True))
        return density[:, upper_edges >= self.threshold].sum(axis=1) / density.sum(
            axis=1
        )

    @cached_property
    def least_matches(self) -> dict[int, int]:
        """The minimum matches needed to keep a pair, keyed by the cumulative number of hashes after each round."""
        hash_counts = range(
            _HASHES_PER_ROUND, self.signature_values + 1, _HASHES_PER_ROUND
        )
        return {
            n: int(np.argmax(self.posterior(np.arange(n + 1), n) >= self.tolerance))
            for n in hash_counts
        }

    def prune(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row pairs whose posterior stays at or above the tolerance in every round."""
        matches = np.zeros(len(left), np.int64)
        for num_hashes, min_matches in self.least_matches.items():
            hashes = signatures[:, num_hashes - _HASHES_PER_ROUND : num_hashes]
            matches += (hashes[left] == hashes[right]).sum(axis=1, dtype=np.uint8)
            keep_mask = matches >= min_matches
            left = left[keep_mask]
            right = right[keep_mask]
            matches = matches[keep_mask]
        return left, right


def jaccard_join(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Return `doc_id`, `n_links` and `class_id` for each input row.

    `n_links` counts the other documents whose `text` meets the similarity threshold, including exact duplicates.
    `class_id` is the lowest id in the document's connected component. Words are compared in lowercase, and a text
    shorter than one shingle only matches texts with the same words. Rows with a null text, no words or a null id have
    no links, and a null id also gives a null class. Rows that share an id are treated as one document, represented by
    the text with the lowest hash.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    texts = rows.dropna().withColumn("version", F.xxhash64("text"))
    sketches = materialize(_compute_sketches(texts, settings))
    # Duplicates have the same sketch apart from their size, so use the lowest id as their representative.
    nodes = materialize(
        sketches.groupBy("digest")
        .agg(
            F.min(F.struct("id", "version", "bytes", "signature")).alias("first"),
            F.count("*").alias("copies"),
        )
        .select("digest", "first.*", "copies")
        .withColumnRenamed("id", "node")
    )
    members = lookup(
        sketches.select("id", "digest"),
        nodes.select("digest", "node", "copies"),
        "digest",
    )
    link_counts = _verify_links(
        texts, nodes, _find_shared_buckets(nodes, settings), settings
    )
    return assign_duplicate_classes(
        rows.select("id"), members, link_counts
    ).withColumnRenamed("id", "doc_id")


def drop_near_duplicates(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Keep the lowest-id document of each duplicate class, with its columns unchanged. Repeated rows are kept once.

    Only rows that share an id (including null) can be repeats, so only those rows are deduplicated by text.
    """
    rows_per_id = jaccard_join(docs, settings).groupBy("doc_id", "class_id").count()
    is_canonical = F.col("doc_id").eqNullSafe(F.col("class_id"))
    duplicate_ids = materialize(
        rows_per_id.filter(~is_canonical | (F.col("count") > 1))
    )

    def join_on_doc_id(ids: DataFrame, how: str) -> DataFrame:
        lookup_ids = broadcast_if_small(ids.select("doc_id")).alias("listed")
        return docs.alias("doc").join(
            lookup_ids, F.expr("doc.doc_id <=> listed.doc_id"), how
        )

    repeated_docs = join_on_doc_id(duplicate_ids.filter(is_canonical), "left_semi")
    return join_on_doc_id(duplicate_ids, "left_anti").union(
        repeated_docs.dropDuplicates(["doc_id", "text"])
    )


def _compute_sketches(texts: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Return `version`, `bytes`, `digest` and `signature` for each `id` whose text has at least one word."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            hashes, offsets = hash_shingles(batch["text"], settings.shingle_words)
            shingles = Shingles(hashes, np.unique(offsets))
            signatures = shingles.signatures(settings.signature_values)
            yield (
                batch.append_column(
                    "bytes", pc.binary_length(batch["text"]).cast(pa.int64())
                )
                .drop_columns("text")
                .filter(np.diff(offsets) > 0)
                .append_column("digest", pa.array(shingles.digests(), pa.binary()))
                .append_column(
                    "signature",
                    pa.array([row.tobytes() for row in signatures], pa.binary()),
                )
            )

    sketches = texts.mapInArrow(
        sketch_batches,
        "id long, version long, bytes long, digest binary, signature binary",
    )
    canonical_sketch = F.min(F.struct("version", "bytes", "digest", "signature"))
    return (
        sketches.groupBy("id")
        .agg(canonical_sketch.alias("sketch"))
        .select("id", "sketch.*")
    )


def _find_shared_buckets(nodes: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Return (`node`, `bucket`) rows for the LSH buckets that contain more than one node."""
    band_width = settings.band_values
    banded = nodes.select(
        "node",
        "signature",
        F.explode(F.sequence(F.lit(0), F.lit(settings.bands - 1))).alias("band"),
    )
    bucket = F.xxhash64(
        "band", F.substring("signature", F.col("band") * band_width + 1, band_width)
    )
    entries = banded.select("node", bucket.alias("bucket"))
    # Near-duplicates share most of their bands, so deduplicate buckets that have identical members.
    buckets = materialize(
        entries.groupBy("bucket")
        .agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("members"))
        .filter(F.col("size") > 1)
        .groupBy("size", "members")
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket")
    )
    return materialize(entries.join(broadcast_if_small(buckets), "bucket"))


def _cluster_candidates(
    nodes: DataFrame, buckets: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Return the connected `component` of each `node` that is in a candidate pair after pruning."""
    uniform_weights = {
        "copies": F.lit(1).cast("long"),
        "load": F.lit(1 / settings.tile_texts),
    }
    members = buckets.withColumnRenamed("bucket", "group").withColumns(uniform_weights)
    signatures = nodes.select("node", F.col("signature").alias("item"))
    return connected_components(
        find_links_within_groups(
            members, signatures, _SignatureComparator(settings)
        ).select("node", "root")
    )


def _verify_links(
    texts: DataFrame, nodes: DataFrame, buckets: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Verify and count links. The search runs per cluster, so a pair counts once even if it shares several buckets."""
    clusters = _cluster_candidates(nodes, buckets, settings)
    load = F.greatest(
        F.lit(1 / settings.tile_texts), F.col("bytes") / settings.tile_bytes
    ).alias("load")
    node_metadata = nodes.select("node", "version", "copies", load)
    members = materialize(
        lookup(clusters.toDF("node", "group"), node_metadata, "node", "inner")
    )
    member_keys = broadcast_if_small(
        members.select(F.col("node").alias("id"), "version")
    )
    member_texts = (
        texts.join(member_keys, ["id", "version"])
        .select("id", "text")
        .toDF("node", "item")
        .distinct()
    )
    return find_links_within_groups(
        members.drop("version"),
        materialize(member_texts),
        _ExactJaccardComparator(settings),
        buckets,
    )


@dataclass(frozen=True)
class _SignatureComparator:
    """Link signatures that survive pruning. Only connectivity matters, so already connected pairs are skipped."""

    settings: JaccardSettings

    def core(self, hubs: pa.Array, items: pa.Array) -> np.ndarray:
        rows = np.arange(len(items))
        signatures = to_byte_matrix(pa.concat_arrays([items, hubs]))
        return np.isin(
            rows,
            self.settings.prune(signatures, rows, np.full_like(rows, len(items)))[0],
        )

    def link(
        self,
        items: pa.Array,
        pairs: Iterator[tuple[np.ndarray, np.ndarray]],
        tally: LinkTally,
    ) -> None:
        signatures = to_byte_matrix(items)
        for left, right in pairs:
            is_disconnected = tally.apart(left, right)
            tally.add(
                *self.settings.prune(
                    signatures, left[is_disconnected], right[is_disconnected]
                )
            )


@dataclass(frozen=True)
class _ExactJaccardComparator:
    """Link texts that survive pruning and whose exact Jaccard similarity meets the threshold."""

    settings: JaccardSettings

    def core(self, hubs: pa.Array, items: pa.Array) -> np.ndarray:
        """Return a mask of the texts within half the maximum distance of the hubs' majority shingle set.

        Jaccard distance satisfies the triangle inequality, so any two such texts are within the maximum distance.
        """
        shingle_sets = ShingleSets(
            hash_shingles(pa.concat_arrays([hubs, items]), self.settings.shingle_words)
        )
        return (
            shingle_sets.jaccard_with_majority(len(hubs))[len(hubs) :]
            > (1 + self.settings.threshold) / 2 + _ROUNDING_TOLERANCE
        )

    def link(
        self,
        items: pa.Array,
        pairs: Iterator[tuple[np.ndarray, np.ndarray]],
        tally: LinkTally,
    ) -> None:
        shingles = hash_shingles(items, self.settings.shingle_words)
        signatures = shingles.signatures(self.settings.signature_values)
        shingle_sets = ShingleSets(shingles)
        for candidates in pairs:
            left, right = self.settings.prune(signatures, *candidates)
            is_match = shingle_sets.jaccard(left, right) >= self.settings.threshold
            tally.add(left[is_match], right[is_match])
