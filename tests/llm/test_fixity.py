"""Tests for WARC writing and fixity audits, using synthetic pages and simulated corruption."""

import gzip
import io
import random
import shutil
from datetime import datetime, timezone
from pathlib import Path

import pytest

from brokerlake.llm.fixity import MerkleTree, audit_replicas
from brokerlake.llm.warc import scan_spans, write_warc
from tests.building import make_df
from tests.comparing import sort_rows, collect_sorted_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
NEW_YEAR = datetime(2025, 1, 1, tzinfo=timezone.utc)
EDGE_CASE_PAGES = [
    (None, None, None),
    (900, "http://a.example/é x\r\nEvil: 1", "\r\n\r\nWARC/1.1\r\n後"),
    (901, "", "x" * 5_000_000),
]


def make_warc_record(record_id: int, body: bytes) -> bytes:
    return (
        b"WARC/1.0\r\nWARC-Record-ID: <%d>\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n"
        % (record_id, len(body), body)
    )


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> tuple[Path, dict, dict, MerkleTree]:
    """Write a WARC archive and return its directory, each page's HTML and location, and its Merkle tree."""
    rng = random.Random(5)
    archive_dir = tmp_path_factory.mktemp("archive") / "100% a+b"
    pages = [
        (page_id, f"http://a.example/{page_id}", rng.randbytes(3000).hex())
        for page_id in range(300)
    ] + EDGE_CASE_PAGES
    pages_df = (
        make_df(spark, PAGES_SCHEMA, pages)
        .selectExpr("*", "1 AS file", "1 AS offset")
        .coalesce(1)
    )
    locations = {
        page_id: location
        for page_id, *location in collect_sorted_rows(
            write_warc(pages_df, str(archive_dir), NEW_YEAR, file_bytes=200_000)
        )
    }
    tree = MerkleTree.build(spark, str(archive_dir), str(archive_dir.with_name("tree")))
    return archive_dir, {page_id: html for page_id, _, html in pages}, locations, tree


def test_catalog_locations_point_to_complete_records(archive):
    archive_dir, pages, locations, tree = archive
    assert (
        locations.keys() == pages.keys()
        and len({file for file, *_ in locations.values()}) > 4
    )
    for page_id, (file, offset, length) in locations.items():
        header, _, body = gzip.decompress(
            (archive_dir / file).read_bytes()[offset : offset + length]
        ).split(b"\r\n\r\n", 2)
        assert header.startswith(b"WARC/1.1\r\n") and b"\nEvil" not in header
        assert body == (pages[page_id] or "").encode() + b"\r\n\r\n"
    leaves_df = tree.level("record").select("file", "offset", "length", "is_sound")
    assert collect_sorted_rows(leaves_df) == sort_rows(
        (*location, True) for location in locations.values()
    )


def test_audit_short_circuits_when_root_hashes_match(
    spark, archive, tmp_path, monkeypatch
):
    archive_dir, *_, tree = archive
    replica_tree = MerkleTree.build(
        spark,
        str(shutil.copytree(archive_dir, tmp_path / "twin")),
        str(tmp_path / "tree"),
    )
    assert replica_tree.root() == tree.root()
    levels_read = set()
    original_level = MerkleTree.level
    monkeypatch.setattr(
        MerkleTree,
        "level",
        lambda self, name: levels_read.add(name) or original_level(self, name),
    )
    assert collect_sorted_rows(audit_replicas(tree, replica_tree)) == []
    assert levels_read.isdisjoint({"shelf", "file", "region", "range"})


def test_audit_locates_each_corruption_type_without_false_positives(
    spark, archive, tmp_path, monkeypatch
):
    monkeypatch.setattr("brokerlake.llm.fixity._NAMES_IN_A_FILTER", 5)
    archive_dir, _, locations, tree = archive
    records = {
        file: sorted(
            location[1:] for location in locations.values() if location[0] == file
        )
        for file, *_ in locations.values()
    }
    bit_flipped, truncated, spliced, missing, *intact = sorted(records)
    contents = {
        file: bytearray((archive_dir / file).read_bytes())
        for file in (bit_flipped, truncated, spliced, *intact)
    }
    contents[bit_flipped][records[bit_flipped][30][0] + 100] ^= 1
    del contents[truncated][records[truncated][-2][0] + 50 :]
    del contents[spliced][records[spliced][-3][0] + 50 : records[spliced][-3][0] + 57]
    contents["more/stray.warc"] = make_warc_record(1, b"stray")
    (tmp_path / "replica" / "more").mkdir(parents=True)
    for file, content in contents.items():
        (tmp_path / "replica" / file).write_bytes(content)

    findings_df = audit_replicas(
        tree, MerkleTree.build(spark, str(tmp_path / "replica"), str(tmp_path / "tree"))
    )
    assert collect_sorted_rows(
        findings_df.filter("record_id IS NOT NULL").select("file", "offset", "finding")
    ) == sort_rows(
        [
            (bit_flipped, records[bit_flipped][30][0], "damaged_in_replica"),
            (truncated, records[truncated][-2][0], "damaged_in_replica"),
            (truncated, records[truncated][-1][0], "missing_in_replica"),
            (spliced, records[spliced][-3][0], "damaged_in_replica"),
            *((spliced, offset, "displaced") for offset, _ in records[spliced][-2:]),
            *(
                (missing, offset, "missing_in_replica")
                for offset, _ in records[missing]
            ),
            ("more/stray.warc", 0, "missing_in_primary"),
        ]
    )


def test_audit_reports_altered_records_and_records_missing_from_empty_archive(
    spark, tmp_path
):
    trees = []
    for name, middle_body, trailing_bytes in (
        ("one", b"yes", b"junk"),
        ("other", b"no!", make_warc_record(3, b"")),
    ):
        (tmp_path / name).mkdir()
        (tmp_path / name / "a.warc").write_bytes(
            make_warc_record(1, b"") * 2
            + make_warc_record(2, middle_body)
            + trailing_bytes
        )
        trees.append(
            MerkleTree.build(
                spark, str(tmp_path / name), str(tmp_path / f"{name}-tree")
            )
        )
    findings_df = audit_replicas(*trees).select("record_id", "finding")
    assert collect_sorted_rows(findings_df) == [
        ("<2>", "altered"),
        ("<3>", "damaged_in_primary"),
    ]

    assert (
        collect_sorted_rows(
            write_warc(
                make_df(spark, PAGES_SCHEMA, []), str(tmp_path / "empty"), NEW_YEAR
            )
        )
        == []
    )
    empty_tree = MerkleTree.build(
        spark, str(tmp_path / "empty"), str(tmp_path / "empty-tree")
    )
    assert (
        empty_tree.root() is None
        and collect_sorted_rows(audit_replicas(empty_tree, empty_tree)) == []
    )
    assert (
        collect_sorted_rows(audit_replicas(empty_tree, trees[1]).select("finding"))
        == [("missing_in_primary",)] * 4
    )


@pytest.mark.parametrize("is_gzipped", [False, True])
def test_scan_spans_covers_entire_file_and_recovers_after_corruption(is_gzipped):
    rng = random.Random(6)
    records = [
        make_warc_record(record_id, rng.randbytes(rng.choice([0, 10, 40_000])))
        for record_id in range(8)
    ]
    records = [gzip.compress(record) for record in records] if is_gzipped else records
    for _ in range(60):
        content = bytearray(b"".join(records))
        offset = rng.choice([rng.randrange(len(content)), rng.randrange(60)])
        content[offset : offset + rng.randrange(3)] = rng.randbytes(
            rng.choice([0, 1, 20_000])
        )
        spans = list(scan_spans(io.BytesIO(content), is_gzipped))
        assert [0, *(span.offset + span.length for span in spans)] == [
            *(span.offset for span in spans),
            len(content),
        ]
        assert sum(span.is_sound for span in spans) >= len(records) - 2


def test_write_warc_rejects_non_empty_directory(spark, archive):
    with pytest.raises(FileExistsError):
        write_warc(make_df(spark, PAGES_SCHEMA, []), str(archive[0]), NEW_YEAR)
