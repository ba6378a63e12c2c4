"""Find each page's partners: the nearest pages on its host that are not near-duplicates of it, at any distance.

With pages sorted by path, the common prefix with a given page only gets shorter with distance. Its partners are thus
among the first non-duplicates on either side. To find them, the search scans outwards over the host's block summaries,
prunes blocks that provably contain only near-duplicates, and compares the page with every page in the remaining blocks.
"""

from collections import Counter
from collections.abc import Iterable, Sequence
from functools import cache, partial, reduce
from itertools import islice
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from brokerlake.llm.batches import batches_to_rows
from brokerlake.operators.joins import lookup
from brokerlake.sources.scratch import materialize

# Features stored for each candidate line of main text.
LINE_DTYPE = np.dtype([("hash", "<u8"), ("style", "<u4"), ("chars", "<u4")])
# A page containing more than this fraction of another's characters, in any line order, is probably the same article.
_NEAR_DUPLICATE_THRESHOLD = 0.8
# The initial search radius in blocks, and the factor it grows by whenever it proves too small.
_RADIUS_GROWTH_FACTOR = 8

_OUTLINE_COLUMNS = ["position", "content", "host", "path", "is_declared", "lines"]
_SUMMARY_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "block": pa.int64(),
        "most_lacking": pa.int64(),
        "bags": pa.list_(pa.binary()),
    }
)
_ROUTE_SCHEMA = pa.schema({"position": pa.int64(), "blocks": pa.list_(pa.int64())})
_CANDIDATE_SCHEMA = pa.schema(
    {"content": pa.string(), "distance": pa.list_(pa.int64()), "hashes": pa.binary()}
)

# A multiset of lines, stored as (hash, occurrence index, character count) tuples.
_LineMultiset = frozenset[tuple[int, int, int]]


class Outline(NamedTuple):
    """A distinct `content` shared by one or more pages of a host, with its `position` in URL order."""

    position: int
    content: str
    host: str
    path: str
    is_declared: bool
    lines: np.ndarray
    bag: _LineMultiset
    chars: int

    def distance(self, other: "Outline") -> tuple[int, int, int]:
        """Return a sort key: longest common path prefix first, then nearest position, then earliest position."""
        return (
            -len(commonprefix([self.path, other.path])),
            abs(self.position - other.position),
            other.position,
        )

    def is_repeated_by(self, other: "Outline") -> bool:
        """Return whether `other` is a near-duplicate of this page."""
        return (
            _count_chars(self.bag & other.bag) > _NEAR_DUPLICATE_THRESHOLD * self.chars
        )


class _BlockSummary(NamedTuple):
    """Summary of a host's pages in one block. `common` lines occur in all pages, `usual` lines in most but not all.

    No page is missing more than `most_lacking` characters of `usual`. `first_pages` is only used to stop a scan early.
    """

    most_lacking: int
    common: _LineMultiset
    usual: _LineMultiset
    first_pages: Sequence[_LineMultiset]

    def least_shared(self, bag: _LineMultiset) -> int:
        """Return a lower bound on the number of characters each page in the block shares with `bag`."""
        return _count_chars(bag & self.common) + max(
            _count_chars(bag & self.usual) - self.most_lacking, 0
        )


def rows_to_outlines(rows: pa.Table) -> list[Outline]:
    """Convert rows to outlines, sorted by position."""
    outlines = []
    for *fields, packed in batches_to_rows(
        rows.select(_OUTLINE_COLUMNS).sort_by("position").to_batches()
    ):
        lines = np.frombuffer(packed, LINE_DTYPE)
        counts = Counter(zip(lines["hash"].tolist(), lines["chars"].tolist()))
        bag = frozenset(
            (line_hash, i, chars)
            for (line_hash, chars), count in counts.items()
            for i in range(count)
        )
        outlines.append(Outline(*fields, lines, bag, _count_chars(bag)))
    return outlines


def find_partners(
    queries: DataFrame, outlines: DataFrame, partners: int, pages_per_block: int
) -> DataFrame:
    """Find the nearest `partners` pages in `outlines` for each `content` in the materialized outlines `queries`.

    Each partner is returned as the hashes of the lines it shares with the query page, in the partner's line order.
    A query page whose host has only near-duplicates of it produces no row. Each task compares one block of query pages
    with one block of candidate pages at a time.
    """
    block = F.floor(F.col("position") / pages_per_block)
    pages = materialize(
        lookup(outlines, queries.select("host").distinct(), "host", "inner").withColumn(
            "block", block
        )
    )
    summaries = pages.groupBy("host", "block").applyInArrow(
        lambda rows: _summarize_block(rows, partners),
        from_arrow_schema(_SUMMARY_SCHEMA),
    )
    query_blocks = _explode_candidate_blocks(
        queries.select(*_OUTLINE_COLUMNS, block.alias("home")),
        materialize(summaries),
        partners,
    )
    group_keys = ["host", "home", "block"]
    block_pages = lookup(
        pages,
        materialize(query_blocks.select(*group_keys).distinct()),
        ["host", "block"],
        "inner",
    )
    cogrouped = query_blocks.groupBy(*group_keys).cogroup(
        block_pages.groupBy(*group_keys)
    )
    candidates = cogrouped.applyInArrow(
        lambda left, right: _find_partners_in_block(left, right, partners),
        from_arrow_schema(_CANDIDATE_SCHEMA),
    )
    nearest = F.slice(
        F.sort_array(F.collect_list(F.struct("distance", "hashes"))), 1, partners
    )
    return candidates.groupBy("content").agg(nearest["hashes"].alias("partners"))


def _explode_candidate_blocks(
    queries: DataFrame, summaries: DataFrame, partners: int
) -> DataFrame:
    """Return one row per query page and `block` that may contain one of its partners."""
    pending, routes, radius = queries, [], 1
    while not routes or not routes[-1].filter(F.isnull("blocks")).isEmpty():
        radius *= _RADIUS_GROWTH_FACTOR
        routes.append(
            materialize(
                _find_routes_within_radius(radius, pending, summaries, partners)
            )
        )
        pending = queries.join(
            routes[-1].filter(F.isnull("blocks")), "position", "semi"
        )
    candidate_blocks = reduce(DataFrame.union, routes).select(
        "position", F.explode("blocks").alias("block")
    )
    return materialize(queries.join(candidate_blocks, "position"))


def _find_routes_within_radius(
    radius: int, queries: DataFrame, summaries: DataFrame, partners: int
) -> DataFrame:
    """Return each query page's route (the `blocks` to search), or null if its scan goes beyond `radius` blocks."""

    def compute_routes(query_rows: pa.Table, summary_rows: pa.Table) -> pa.Table:
        blocks, summary_lines = {}, set()
        for block, max_missing_chars, bags in batches_to_rows(
            summary_rows.select(["block", "most_lacking", "bags"]).to_batches()
        ):
            common_lines, majority_lines, *first_pages = map(
                _deserialize_multiset, bags
            )
            blocks[block] = _BlockSummary(
                max_missing_chars, common_lines, majority_lines, first_pages
            )
            summary_lines.update(common_lines, majority_lines, *first_pages)
        # Cache the scan: pages of equal length that differ only in lines absent from all summaries get the same result.
        scan = cache(
            partial(
                _scan_candidate_blocks,
                blocks,
                query_rows["home"][0].as_py(),
                radius,
                partners,
            )
        )
        pages = rows_to_outlines(query_rows)
        routes = [
            {
                "position": page.position,
                "blocks": scan(page.bag & summary_lines, page.chars),
            }
            for page in pages
        ]
        return pa.Table.from_pylist(routes, _ROUTE_SCHEMA)

    group_keys = ["host", "home"]
    nearby_block = F.explode(
        F.sequence(F.greatest(F.col("home") - radius, F.lit(0)), F.col("home") + radius)
    )
    required_blocks = materialize(queries.select(*group_keys).distinct()).withColumn(
        "block", nearby_block
    )
    nearby_summaries = required_blocks.join(summaries, ["host", "block"])
    return (
        queries.groupBy(*group_keys)
        .cogroup(nearby_summaries.groupBy(*group_keys))
        .applyInArrow(compute_routes, from_arrow_schema(_ROUTE_SCHEMA))
    )


def _scan_candidate_blocks(
    blocks: dict[int, _BlockSummary],
    home: int,
    radius: int,
    partners: int,
    bag: _LineMultiset,
    chars: int,
) -> list | None:
    """Return the blocks that cannot be pruned, scanning each side until the host ends or enough partners are found."""
    max_shared_chars = _NEAR_DUPLICATE_THRESHOLD * chars
    candidate_blocks = (
        [home] if blocks[home].least_shared(bag) <= max_shared_chars else []
    )
    for step in (-1, 1):
        block, num_confirmed = home + step, 0
        while num_confirmed < partners and block in blocks:
            if blocks[block].least_shared(bag) <= max_shared_chars:
                candidate_blocks.append(block)
                num_confirmed += sum(
                    _count_chars(bag & other) <= max_shared_chars
                    for other in blocks[block].first_pages
                )
            block += step
        if num_confirmed < partners and abs(block - home) > radius:
            return None
    return candidate_blocks


def _summarize_block(rows: pa.Table, partners: int) -> pa.Table:
    bags = [page.bag for page in rows_to_outlines(rows)]
    counts = Counter(line for bag in bags for line in bag)
    majority_lines = frozenset(
        line for line, count in counts.items() if len(bags) / 2 < count < len(bags)
    )
    summary = {
        "host": rows["host"][0].as_py(),
        "block": rows["block"][0].as_py(),
        "most_lacking": max(_count_chars(majority_lines - bag) for bag in bags),
        "bags": [
            _serialize_multiset(bag)
            for bag in (frozenset.intersection(*bags), majority_lines, *bags[:partners])
        ],
    }
    return pa.Table.from_pylist([summary], _SUMMARY_SCHEMA)


def _find_partners_in_block(
    query_rows: pa.Table, block_rows: pa.Table, partners: int
) -> pa.Table:
    """Return the block's first `partners` pages on each side of each query page, skipping near-duplicates."""
    block_pages = rows_to_outlines(block_rows)
    candidates = []
    for page in rows_to_outlines(query_rows):
        split_index = max(page.position - block_pages[0].position, 0)
        for side in (reversed(block_pages[:split_index]), block_pages[split_index:]):
            for other in islice(
                (other for other in side if not page.is_repeated_by(other)), partners
            ):
                hashes = other.lines["hash"][
                    np.isin(other.lines["hash"], page.lines["hash"])
                ].tobytes()
                candidates.append(
                    {
                        "content": page.content,
                        "distance": page.distance(other),
                        "hashes": hashes,
                    }
                )
    return pa.Table.from_pylist(candidates, _CANDIDATE_SCHEMA)


def _count_chars(lines: Iterable[tuple[int, int, int]]) -> int:
    return sum([chars for _, _, chars in lines])


def _serialize_multiset(bag: _LineMultiset) -> bytes:
    return np.array(sorted(bag), np.uint64).tobytes()


def _deserialize_multiset(packed: bytes) -> _LineMultiset:
    return frozenset(
        map(tuple, np.frombuffer(packed, np.uint64).reshape(-1, 3).tolist())
    )
