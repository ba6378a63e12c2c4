"""Tests for the versioned table store and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from brokerlake.functions.calendar import YEAR_MONTH_EXPR
from brokerlake.sources.scratch import materialize, get_shared_dir
from brokerlake.sources.store import Store, Table
from tests.building import make_df
from tests.comparing import collect_sorted_rows

UNPARTITIONED_TABLE = Table("plain", "n bigint, price decimal(12,4)")
MONTHLY_TABLE = Table("monthly", "n bigint, date date", YEAR_MONTH_EXPR)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path))


def collect_n_values(df) -> list[int]:
    return [n for n, in collect_sorted_rows(df.select("n"))]


def make_monthly_df(spark, *rows):
    return make_df(spark, MONTHLY_TABLE.columns, rows)


def test_unwritten_table_is_empty_with_declared_schema(store):
    assert UNPARTITIONED_TABLE not in store
    assert store.read(UNPARTITIONED_TABLE).dtypes == list(
        UNPARTITIONED_TABLE.types.items()
    )
    assert store.read(UNPARTITIONED_TABLE).isEmpty()


def test_save_conforms_rows_to_declared_schema(spark, store):
    saved_df = store.save(
        UNPARTITIONED_TABLE,
        make_df(spark, "extra string, price int, n int", [("x", 2, 1)]),
    )
    assert saved_df.dtypes == list(UNPARTITIONED_TABLE.types.items())
    assert collect_sorted_rows(saved_df) == [(1, 2)]
    assert Store(spark, store.root.path).tables() == [UNPARTITIONED_TABLE]


def test_writes_are_invisible_until_commit_and_readers_keep_their_snapshot(
    spark, store
):
    snapshot_df = store.save(MONTHLY_TABLE, make_monthly_df(spark, (1, "2024-01-05")))
    staged_write = store.write(MONTHLY_TABLE, make_monthly_df(spark, (2, "2024-01-06")))
    assert collect_n_values(Store(spark, store.root.path).read(MONTHLY_TABLE)) == [1]
    store.commit(append=[staged_write], notes={"step": 1})
    reopened_store = Store(spark, store.root.path)
    assert (
        collect_n_values(reopened_store.read(MONTHLY_TABLE)),
        reopened_store.notes,
    ) == ([1, 2], {"step": 1})
    assert collect_n_values(snapshot_df) == [1]


def test_partition_overwrite_preserves_other_partitions(spark, store):
    store.save(
        MONTHLY_TABLE,
        make_monthly_df(spark, (1, "2024-01-05"), (2, "2024-02-05"), (3, None)),
    )
    store.commit(
        replace_periods=[
            store.write(MONTHLY_TABLE, make_monthly_df(spark, (4, "2024-02-09")))
        ]
    )
    assert collect_n_values(store.read(MONTHLY_TABLE)) == [1, 3, 4]
    assert collect_n_values(store.read(MONTHLY_TABLE, [0, 202401])) == [1, 3]
    assert store.written_since(MONTHLY_TABLE, 1).periods == {202402}


def test_compaction_rewrites_only_fragmented_partitions(spark, store):
    store.save(
        MONTHLY_TABLE, make_monthly_df(spark, (1, "2024-01-05"), (2, "2024-02-05"))
    )
    for n in (3, 4):
        dfs_by_table = {
            MONTHLY_TABLE: make_monthly_df(spark, (n, "2024-02-09")),
            UNPARTITIONED_TABLE: make_df(
                spark, UNPARTITIONED_TABLE.columns, [(n, "1")]
            ),
        }
        store.commit(append=store.write_all(dfs_by_table))
    version = store.version
    for table in Store(spark, store.root.path).tables():
        store.compact(table)
    assert (
        collect_n_values(store.read(MONTHLY_TABLE)),
        collect_n_values(store.read(UNPARTITIONED_TABLE)),
    ) == ([1, 2, 3, 4], [3, 4])
    assert [
        len(store.current(table).folders)
        for table in (MONTHLY_TABLE, UNPARTITIONED_TABLE)
    ] == [2, 1]
    assert store.written_since(MONTHLY_TABLE, version).periods == {202402}


def test_period_filter_prunes_partitions(spark, store):
    store.save(
        MONTHLY_TABLE, make_monthly_df(spark, (1, "2024-01-05"), (2, "2024-02-05"))
    )
    february_df = store.read_with_period(MONTHLY_TABLE).filter("period = 202402")
    # Deliberately corrupt the January partition so that scanning it would fail.
    next(Path(store.root.path).glob("monthly/*/period=202401/*.parquet")).write_bytes(
        b"unreadable"
    )
    assert collect_n_values(february_df) == [2]


def test_store_expires_only_its_own_versions(spark, store):
    snapshot_df = store.save(
        UNPARTITIONED_TABLE, make_df(spark, UNPARTITIONED_TABLE.columns, [(1, "1")])
    )
    second_store = Store(spark, store.root.path)
    for n in (2, 3, 4, 5):
        second_store.save(
            UNPARTITIONED_TABLE, make_df(spark, UNPARTITIONED_TABLE.columns, [(n, "1")])
        )
    second_store.expire_own_versions(1)
    assert second_store.root.child("_versions").names() == [
        "0000000001.json",
        "0000000005.json",
    ]
    assert collect_n_values(spark.read.parquet(f"{store.root.path}/plain/*")) == [
        1,
        4,
        5,
    ] and collect_n_values(snapshot_df) == [1]
    with pytest.raises(FileExistsError):
        store.commit()


def test_commit_from_stale_writer_is_rejected(spark, store):
    stale_store = Store(spark, store.root.path)
    store.commit(notes={"writer": "first"})
    with pytest.raises(FileExistsError):
        stale_store.commit(notes={"writer": "second"})
    assert Store(spark, store.root.path).notes == {"writer": "first"}


def test_replaced_folders_are_listed_as_unused_but_not_deleted(spark, store):
    store.save(MONTHLY_TABLE, make_monthly_df(spark, (1, None)))
    assert store.unused_folders() == []
    store.save(MONTHLY_TABLE, make_monthly_df(spark, (2, None)))
    (unused_folder,) = store.unused_folders()
    assert collect_n_values(spark.read.parquet(unused_folder)) == [1]


def test_materialize_writes_to_shared_dir(spark):
    materialized_df = materialize(spark.range(3).toDF("n"))
    assert collect_n_values(materialized_df) == [0, 1, 2]
    shared_dir = Path(get_shared_dir(spark).removeprefix("file:"))
    assert all(
        Path(file.removeprefix("file:")).is_relative_to(shared_dir)
        for file in materialized_df.inputFiles()
    )


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    fake_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(fake_session)
