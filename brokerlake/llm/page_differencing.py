"""Extract the main text of web pages by diffing each page against those with the nearest URLs.

Pages with similar paths on a host share a template. Their text lines are aligned by longest common subsequence (LCS),
and shared lines are removed as boilerplate. Ads, teasers and user comments vary between pages, so diffing cannot
detect them; they are identified from the markup, where it declares them.

Only line hashes are sorted and compared. Hosts of any size are split into blocks that overlap by a few pages, and a
page surrounded by near-duplicates searches beyond them for partners to diff against, so the result is independent of
partitioning. The input pages are scanned twice rather than materialized.
"""

from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from brokerlake.llm.batches import rows_to_batches, batches_to_rows, slice_batches
from brokerlake.llm.frames import with_row_index
from brokerlake.llm.html_lines import UNDECLARED, Line, extract_text_lines
from brokerlake.llm.page_partners import (
    LINE_DTYPE,
    Outline,
    find_partners,
    rows_to_outlines,
)
from brokerlake.llm.url_filter import url_host, url_path
from brokerlake.llm.workers import ship_package
from brokerlake.operators.joins import lookup
from brokerlake.sources.scratch import materialize

_OUTLINE_SCHEMA = pa.schema(
    {
        "page": pa.string(),
        "host": pa.string(),
        "path": pa.string(),
        "is_declared": pa.bool_(),
        "lines": pa.binary(),
    }
)
_DELETION_SCHEMA = pa.schema({"content": pa.string(), "shared": pa.list_(pa.int32())})
_NEARBY_DELETION_SCHEMA = _DELETION_SCHEMA.append(pa.field("is_settled", pa.bool_()))


def extract_main_text(
    pages: DataFrame,
    *,
    num_partners: int = 2,
    reach: int = 3,
    use_markup: bool = True,
    block_pages: int = 256,
) -> DataFrame:
    """Add the newline-joined main `text` of each row's `html`, replacing any existing column of that name.

    Each page is diffed against the `num_partners` pages on its host whose `url` paths share the longest prefix with
    its own, skipping any number of near-duplicates. The `reach` pages on either side in path order are tried first.
    Near-duplicates within `reach` are used only if the host has no other pages, and never for an article declared in
    the markup. A line is removed if every partner shares it. Within a declared article, a shared line is kept if it
    has the same style as the page's own lines, since two articles may quote the same passage. If `use_markup` is
    false, only the diff is used.

    A page with no partner, such as one whose URL is null or has no host, is filtered by markup only. Null or empty
    html yields empty text. Pages on a host with identical lines, including duplicate rows, are deduplicated to one
    page at their first path and get the same text. Distance ties go to the earlier page.
    """
    ship_package(pages.sparkSession)
    page_key = F.md5(F.concat_ws(" ", F.xxhash64(pages["url"]), pages["html"]))

    def build_outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = batches_to_rows(slice_batches(batches, "html"))
        return rows_to_batches(
            ((*keys, *_build_outline(html, use_markup)) for *keys, html in rows),
            _OUTLINE_SCHEMA,
        )

    def diff_block(block: pa.Table) -> pa.Table:
        outlines = rows_to_outlines(block)
        block_id = block["block"][0].as_py()
        deletions = []
        for i, page in enumerate(outlines):
            if page.position // block_pages == block_id:
                nearby = outlines[max(i - reach, 0) : i + reach + 1]
                alignments, is_settled = _align_with_nearby_pages(
                    page, nearby, num_partners, reach
                )
                if (
                    template_indices := _find_template_lines(
                        page.lines, page.is_declared, alignments
                    )
                ) or not is_settled:
                    deletions.append(
                        {
                            "content": page.content,
                            "shared": template_indices,
                            "is_settled": is_settled,
                        }
                    )
        return pa.Table.from_pylist(deletions, _NEARBY_DELETION_SCHEMA)

    @F.arrow_udf("string")
    def extract_text(htmls: pa.Array, deletions: pa.Array) -> pa.Array:
        texts = (
            _extract_text_without_template(html.as_py(), indices.as_py(), use_markup)
            for html, indices in zip(htmls, deletions)
        )
        return pa.array(texts, pa.string(), size=len(htmls))

    keyed_df = pages.select(
        page_key.alias("page"),
        url_host("url").alias("host"),
        url_path("url").alias("path"),
        "html",
    )
    outlines_df = keyed_df.filter(F.col("host") != "").mapInArrow(
        build_outlines, from_arrow_schema(_OUTLINE_SCHEMA)
    )
    content_hash = F.md5(
        F.concat(F.concat_ws(" ", "host", "is_declared").cast("binary"), "lines")
    )
    outlines_df = materialize(
        outlines_df.filter(F.length("lines") > 0).withColumn("content", content_hash)
    )
    deduped_df = outlines_df.groupBy("content", "host", "is_declared", "lines").agg(
        F.min("path").alias("path")
    )
    ordered_df = with_row_index(deduped_df, "position", ["host", "path", "content"])
    first_block, last_block = (
        F.floor((F.col("position") + offset) / block_pages)
        for offset in (-reach, reach)
    )
    blocks = ordered_df.withColumn(
        "block", F.explode(F.sequence(first_block, last_block))
    ).groupBy("block")
    nearby_deletions_df = materialize(
        blocks.applyInArrow(diff_block, from_arrow_schema(_NEARBY_DELETION_SCHEMA))
    )
    resolved_df = _resolve_pending_deletions(
        nearby_deletions_df, ordered_df, num_partners, block_pages
    )
    deletions_df = materialize(
        outlines_df.select("page", "content")
        .distinct()
        .join(resolved_df, "content")
        .drop("content")
    )

    joined_df = lookup(
        pages.select(F.struct("*").alias("row"), page_key.alias("page")),
        deletions_df,
        "page",
    )
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in pages.columns
        if name.lower() != "text"
    ]
    return joined_df.select(
        *passthrough_cols, extract_text("row.html", "shared").alias("text")
    )


def lcs_mask(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a mask of the items in `left` that belong to a longest common subsequence with `right`.

    Uses Hirschberg's algorithm, so memory is linear in the number of lines.
    """
    is_common = np.zeros(len(left), bool)
    if set(left.tolist()).isdisjoint(right.tolist()):
        return is_common
    subproblems = [(np.flatnonzero(np.isin(left, right)), right[np.isin(right, left)])]
    while subproblems:
        indices, right = subproblems.pop()
        for _ in ("from the start", "from the end"):
            overlap = min(len(indices), len(right))
            prefix_len = np.append(
                left[indices[:overlap]] == right[:overlap], False
            ).argmin()
            is_common[indices[:prefix_len]] = True
            indices = indices[prefix_len:][::-1]
            right = right[prefix_len:][::-1]
        if len(indices) == 1:
            is_common[indices] = left[indices[0]] in right
        elif len(indices) and len(right):
            head, tail = np.array_split(indices, 2)
            split = np.argmax(
                _lcs_prefix_lengths(left[head], right)
                + _lcs_prefix_lengths(left[tail[::-1]], right[::-1])[::-1]
            )
            subproblems += [(head, right[:split]), (tail, right[split:])]
    return is_common


def _lcs_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length of `left` with each prefix of `right`."""
    lengths = np.zeros(len(right) + 1, np.int32)
    for item in left:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right == item))
        )
    return lengths


def _extract_candidate_lines(html: str | None, use_markup: bool) -> list[Line]:
    """Return the lines to diff: those in the narrowest declared region, or else all but link-only lines."""
    lines = extract_text_lines(html)
    if not use_markup:
        return [line._replace(region=UNDECLARED) for line in lines]
    lines = [line for line in lines if not line.is_furniture]
    region = max((line.region for line in lines), default=UNDECLARED)
    return [
        line
        for line in lines
        if line.region == region and (region != UNDECLARED or not line.is_link)
    ]


def _build_outline(html: str | None, use_markup: bool) -> tuple[bool, bytes]:
    lines = _extract_candidate_lines(html, use_markup)
    records = [
        (xxhash.xxh3_64_intdigest(line.text.encode()), line.style, len(line.text))
        for line in lines
    ]
    return (
        any(line.region != UNDECLARED for line in lines),
        np.array(records, LINE_DTYPE).tobytes(),
    )


def _align_with_nearby_pages(
    page: Outline, nearby: Sequence[Outline], num_partners: int, reach: int
) -> tuple[list[np.ndarray], bool]:
    """Return the page's alignments with partners within `reach`, and whether no farther page could replace them."""

    def align(other: Outline) -> np.ndarray:
        return lcs_mask(page.lines["hash"], other.lines["hash"])

    candidates = sorted(
        (other for other in nearby if other.host == page.host), key=page.distance
    )
    partners = list(
        islice(
            (other for other in candidates if not page.is_repeated_by(other)),
            num_partners,
        )
    )
    boundary_pages = (
        other for other in candidates if abs(other.position - page.position) == reach
    )
    is_settled = all(
        sum(page.distance(other) <= page.distance(boundary) for other in partners)
        == num_partners
        for boundary in boundary_pages
    )
    if partners or page.is_declared:
        return [align(other) for other in partners], is_settled
    near_duplicate_masks = (align(other) for other in candidates if other is not page)
    return (
        list(
            islice(
                (mask for mask in near_duplicate_masks if not mask.all()), num_partners
            )
        ),
        is_settled,
    )


def _resolve_pending_deletions(
    deletions_df: DataFrame, ordered_df: DataFrame, num_partners: int, block_pages: int
) -> DataFrame:
    """Return the `shared` lines per `content`, recomputing unsettled pages against partners from the whole host."""

    def diff_page(
        content_hash: str,
        is_declared: bool,
        packed_lines: bytes,
        partner_hashes: list[bytes],
    ) -> tuple[str, list[int]]:
        lines = np.frombuffer(packed_lines, LINE_DTYPE)
        alignments = [
            lcs_mask(lines["hash"], np.frombuffer(hashes, LINE_DTYPE["hash"]))
            for hashes in partner_hashes
        ]
        return content_hash, _find_template_lines(lines, is_declared, alignments)

    def diff_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return rows_to_batches(
            (
                diff_page(*row)
                for row in batches_to_rows(slice_batches(batches, "lines"))
            ),
            _DELETION_SCHEMA,
        )

    pending_df = deletions_df.filter(~F.col("is_settled"))
    deletions_df = deletions_df.drop("is_settled")
    if pending_df.isEmpty():
        return deletions_df
    pending_pages_df = materialize(ordered_df.join(pending_df, "content", "semi"))
    paired_df = pending_pages_df.join(
        find_partners(pending_pages_df, ordered_df, num_partners, block_pages),
        "content",
    )
    paired_df = paired_df.select("content", "is_declared", "lines", "partners")
    recomputed_df = materialize(
        paired_df.mapInArrow(diff_batches, from_arrow_schema(_DELETION_SCHEMA))
    )
    return (
        deletions_df.join(recomputed_df, "content", "anti")
        .union(recomputed_df)
        .filter(F.size("shared") > 0)
    )


def _find_template_lines(
    lines: np.ndarray, is_declared: bool, alignments: Sequence[np.ndarray]
) -> list[int]:
    """Return the indices of the template lines to remove, given the page's alignments with its partners."""
    if not alignments or not (is_shared := np.logical_and.reduce(alignments)).any():
        return []
    if is_declared:
        is_shared &= ~np.isin(lines["style"], lines["style"][~is_shared])
    return np.flatnonzero(is_shared).tolist()


def _extract_text_without_template(
    html: str | None, deletions: Sequence[int] | None, use_markup: bool
) -> str:
    lines = _extract_candidate_lines(html, use_markup)
    template_indices = set(deletions or ())
    return "\n".join(
        [line.text for i, line in enumerate(lines) if i not in template_indices]
    )
