"""Audit two replicas of a WARC archive using Merkle trees.

Each replica is hashed once, in place, and its tree is persisted. From the leaves up, the levels are:

    record   the stored bytes of a record, or a byte span that is not a valid record
    range    the records that start in the same 64 KiB of a file
    region   the ranges in the same 16 MiB
    file     the regions of a file
    shelf    a bucket of files, assigned by file name hash
    root     all 1024 buckets

A node's digest covers the names and digests of its children, in order. Nodes are positioned by byte offset rather
than record count, so a missing record does not affect other branches. An audit compares the roots and descends only
into nodes that differ.
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from brokerlake.llm.batches import rows_to_batches, batches_to_rows
from brokerlake.llm.files import repartition_by_file, open_file
from brokerlake.llm.warc import Span, list_warc_files, scan_spans
from brokerlake.llm.workers import ship_package
from brokerlake.operators.joins import lookup
from brokerlake.sources.scratch import materialize

LEVELS = ["root", "shelf", "file", "region", "range", "record"]

_NUM_SHELVES = 1024
_NAMES_IN_A_FILTER = 500
_READ_CHUNK_BYTES = 1 << 20
_NODE_SCHEMA = pa.schema(
    {
        "level": pa.string(),
        "parent": pa.string(),
        "node": pa.string(),
        "digest": pa.binary(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "is_sound": pa.bool_(),
        "record_id": pa.string(),
        "url": pa.string(),
    }
)
# Records are named `<file>@<offset as 12 hex digits>`. Dropping this many trailing characters gives the parent's name.
_NAME_TRUNCATION_BY_LEVEL = {"record": 4, "range": 2, "region": 7}


class MerkleTree:
    """The persisted Merkle tree of one replica. It can be audited against others without rereading the archive."""

    def __init__(self, spark: SparkSession, tree_dir: str) -> None:
        self._spark, self._folder = spark, tree_dir

    @classmethod
    def build(
        cls, spark: SparkSession, archive_dir: str, tree_dir: str
    ) -> "MerkleTree":
        """Hash every WARC file under `archive_dir`, streaming each in one task, and write the tree to `tree_dir`."""
        ship_package(spark)
        tree = cls(spark, tree_dir)
        bucket = F.pmod(F.xxhash64("file"), F.lit(_NUM_SHELVES)).cast("string")
        files = repartition_by_file(
            list_warc_files(spark, archive_dir).withColumn("shelf", bucket)
        )

        def hash_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return rows_to_batches(
                (
                    node
                    for file in batches_to_rows(batches)
                    for node in _build_file_subtree(*file)
                ),
                _NODE_SCHEMA,
            )

        files.mapInArrow(hash_files, from_arrow_schema(_NODE_SCHEMA)).write.partitionBy(
            "level"
        ).parquet(f"{tree_dir}/files")
        _build_parent_level(tree.level("file"), "root").write.parquet(
            f"{tree_dir}/shelf"
        )
        _build_parent_level(tree.level("shelf"), "").write.parquet(f"{tree_dir}/root")
        return tree

    def level(self, name: str) -> DataFrame:
        """Read the nodes of one of the `LEVELS`: `parent`, `node` and `digest`, plus the `Span` fields for records."""
        reader = self._spark.read.schema(from_arrow_schema(_NODE_SCHEMA))
        if name in ("root", "shelf"):
            return reader.parquet(f"{self._folder}/{name}")
        return reader.parquet(f"{self._folder}/files").filter(F.col("level") == name)

    def root(self) -> str | None:
        """Return the hex digest of the whole archive, or None if it has no files."""
        row = self.level("root").first()
        return row.digest.hex() if row else None


def audit_replicas(primary: MerkleTree, replica: MerkleTree) -> DataFrame:
    """Return one row per location where the replicas differ, or no rows if the roots match or both archives are empty.

    Each row has `file`, `offset`, the `primary_length` and `replica_length` of the spans starting at that offset, the
    `record_id` and `url` if either span is a valid record, and a `finding`:

    - `damaged_in_primary`, `damaged_in_replica` or `damaged_in_both`: the bytes are not a valid record.
    - `missing_in_primary` or `missing_in_replica`: the record exists only on the other side.
    - `altered`: both sides have a valid record, but the contents differ.
    - `displaced`: the replica has the primary's record at a different offset, e.g. after bytes were lost or inserted.
    """

    def union_level(level: str) -> DataFrame:
        primary_nodes = primary.level(level).withColumn("in_primary", F.lit(True))
        return primary_nodes.unionByName(
            replica.level(level).withColumn("in_primary", F.lit(False))
        )

    nodes = union_level(LEVELS[0])
    for level in LEVELS[1:]:
        mismatched_parents = materialize(
            _find_unmatched_nodes(nodes, "node")
            .select(F.col("node").alias("parent"))
            .distinct()
        )
        parent_names = [
            row.parent for row in mismatched_parents.head(_NAMES_IN_A_FILTER + 1)
        ]
        if not parent_names:
            return _classify_mismatches(union_level(LEVELS[-1]).limit(0))
        # Push a short list of names down to the scan so that it skips the nodes of all other branches.
        if len(parent_names) <= _NAMES_IN_A_FILTER:
            nodes = union_level(level).filter(F.col("parent").isin(parent_names))
        else:
            nodes = union_level(level).join(mismatched_parents, "parent", "left_semi")
    return _classify_mismatches(
        materialize(
            nodes.join(
                _find_unmatched_nodes(nodes, "node"), ["node", "digest"], "left_semi"
            )
        )
    )


def _find_unmatched_nodes(nodes: DataFrame, key_col: str) -> DataFrame:
    """Return the (`key_col`, `digest`) pairs that exist in only one replica."""
    grouped = nodes.groupBy(key_col, "digest").agg(
        (F.min("in_primary") == F.max("in_primary")).alias("is_alone")
    )
    return grouped.filter("is_alone").drop("is_alone")


def _classify_mismatches(records: DataFrame) -> DataFrame:
    """Pair the mismatched leaves of the two replicas by file and offset, and classify each mismatch."""
    unmatched_digests = _find_unmatched_nodes(records, "file").withColumn(
        "is_unique", F.lit(True)
    )
    is_moved = F.col("is_unique").isNull() & F.col("is_sound")
    flagged = lookup(records, unmatched_digests, ["file", "digest"]).filter(
        F.col("in_primary") | ~is_moved
    )

    def select_span(in_primary: bool) -> Column:
        return F.max(
            F.when(
                F.col("in_primary") == in_primary,
                F.struct("length", "is_sound", "record_id", "url"),
            )
        )

    grouped = flagged.groupBy("file", "offset", is_moved.alias("is_moved"))
    primary = F.col("primary")
    replica = F.col("replica")
    finding = (
        F.when(F.col("is_moved"), "displaced")
        .when(~primary["is_sound"] & ~replica["is_sound"], "damaged_in_both")
        .when(~primary["is_sound"], "damaged_in_primary")
        .when(~replica["is_sound"], "damaged_in_replica")
        .when(primary.isNull(), "missing_in_primary")
        .when(replica.isNull(), "missing_in_replica")
        .otherwise("altered")
    )
    return grouped.agg(
        select_span(True).alias("primary"), select_span(False).alias("replica")
    ).select(
        "file",
        "offset",
        primary["length"].alias("primary_length"),
        replica["length"].alias("replica_length"),
        F.coalesce(primary["record_id"], replica["record_id"]).alias("record_id"),
        F.coalesce(primary["url"], replica["url"]).alias("url"),
        finding.alias("finding"),
    )


def _build_parent_level(children: DataFrame, grandparent: str) -> DataFrame:
    """Aggregate `children` into their parent nodes. Used for the two levels that span multiple files."""
    entries = F.sort_array(
        F.collect_list(F.concat_ws(" ", F.hex("node"), F.hex("digest")))
    )
    digests = children.groupBy("parent").agg(
        F.unhex(F.sha2(F.array_join(entries, " "), 256))
    )
    return digests.toDF("node", "digest").withColumn("parent", F.lit(grandparent))


def _build_file_subtree(uri: str, file: str, bucket: str) -> Iterator[tuple]:
    """Yield the nodes of one file's subtree, bottom-up. Only range nodes and above are held in memory."""
    null_span = [None] * len(Span._fields)
    with open_file(uri) as stream:
        nodes: Iterable[tuple] = (
            (f"{file}@{span.offset:012x}", _hash_span(stream, span), file, *span)
            for span in scan_spans(stream, file.endswith(".gz"))
        )
        for level, suffix_len in _NAME_TRUNCATION_BY_LEVEL.items():
            parents = []
            for parent, children in groupby(
                nodes, lambda node, suffix_len=suffix_len: node[0][:-suffix_len]
            ):
                hasher = hashlib.sha256(b"node")
                for name, digest, *details in children:
                    hasher.update(name.encode() + digest)
                    yield level, parent, name, digest, *details
                parents.append((parent, hasher.digest(), file, *null_span))
            nodes = parents
    yield from (("file", bucket, *node) for node in nodes)


def _hash_span(stream: BinaryIO, span: Span) -> bytes:
    hasher = hashlib.sha256(b"leaf")
    stream.seek(span.offset)
    for bytes_read in range(0, span.length, _READ_CHUNK_BYTES):
        hasher.update(stream.read(min(span.length - bytes_read, _READ_CHUNK_BYTES)))
    return hasher.digest()
