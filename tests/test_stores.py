"""Tests for keyed tables: upserts, deletes, atomic loads and compaction."""

import pytest
from pyspark.sql import functions as F

from tripmill.sinks import stores
from tripmill.sinks.stores import Store, Table

SCHEMA = "key string, value int, month int"
BUCKETED_TABLE = Table("large", SCHEMA, ["key"], bucket_by=["key"])
UNBUCKETED_TABLE = Table("small", SCHEMA, ["key"])


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path), BUCKETED_TABLE, UNBUCKETED_TABLE)


@pytest.fixture
def upsert(spark, store):
    """Return a function that upserts rows into both tables; a null value deletes its key."""

    def upsert(*rows, tables=(BUCKETED_TABLE, UNBUCKETED_TABLE)) -> None:
        df = spark.createDataFrame(list(rows), SCHEMA).coalesce(1)
        with store.load() as load:
            for table in tables:
                load.upsert(table, df, delete_if=F.isnull("value"))

    return upsert


def values(df) -> list[int]:
    return sorted(row.value for row in df.collect())


@pytest.mark.usefixtures("either_join")
def test_read_returns_latest_row_per_key(store, upsert):
    assert store.read(BUCKETED_TABLE).isEmpty()
    upsert(("a", 1, 1), (None, 2, 1), ("c", 3, 2), ("never there", None, 2))
    initial_snapshot = store.read(BUCKETED_TABLE)
    upsert((None, 7, 1), ("d", 4, 3), ("c", None, 2), ("a", None, 1))
    upsert((None, 8, 1), ("a", 5, 1))

    assert (
        values(store.read(BUCKETED_TABLE))
        == values(store.read(UNBUCKETED_TABLE))
        == [4, 5, 8]
    )
    assert values(initial_snapshot) == [1, 2, 3]


@pytest.mark.usefixtures("either_join")
def test_lookup_reflects_upserts_and_deletes(spark, store, upsert):
    upsert(("a", 1, 1), (None, 2, 1), ("b", 3, 1), ("unasked", 4, 1), ("c", 5, 2))
    upsert(("a", 6, 1), ("b", None, 1), ("d", 7, 2))
    lookup_df = spark.createDataFrame(
        [(key, 0, 2) for key in ("a", "b", None, "new")], SCHEMA
    )

    with store.load() as load:
        assert values(load.look_up(BUCKETED_TABLE, lookup_df)) == [2, 6]
        assert sorted(load.keys_with(BUCKETED_TABLE, "month", lookup_df).collect()) == [
            ("c",),
            ("d",),
        ]
        load.upsert(UNBUCKETED_TABLE, load.upsert(BUCKETED_TABLE, lookup_df))


@pytest.mark.usefixtures("no_broadcasts")
def test_lookup_and_read_do_not_shuffle_bucketed_base(spark, store, upsert, capsys):
    upsert(("a", 1, 1), ("b", 2, 1))
    upsert(("a", 3, 1))
    lookup_df = spark.createDataFrame([("b", 0, 1)], SCHEMA)

    with store.load() as load:
        for df in (load.look_up(BUCKETED_TABLE, lookup_df), load.read(BUCKETED_TABLE)):
            df.explain()
            plan_above_scan, bucketed_marker, _ = capsys.readouterr().out.partition(
                "Bucketed: true"
            )
            assert (
                bucketed_marker
                and "Exchange" not in plan_above_scan.rpartition("Join")[2]
            )
        load.upsert(UNBUCKETED_TABLE, load.upsert(BUCKETED_TABLE, lookup_df))


def test_partial_load_leaves_both_tables_unchanged(store, upsert):
    upsert(("a", 1, 1))
    with pytest.raises(ValueError, match="each table once"):
        upsert(("a", 2, 1), ("b", 3, 1), tables=[BUCKETED_TABLE])
    assert values(store.read(BUCKETED_TABLE)) == [1]

    upsert(("c", 4, 1))
    assert (
        values(store.read(BUCKETED_TABLE))
        == values(store.read(UNBUCKETED_TABLE))
        == [1, 4]
    )


def test_small_changes_are_compacted_without_rewriting_base(
    store, upsert, tmp_path, monkeypatch
):
    monkeypatch.setattr(stores, "MAX_CHANGE_FOLDERS", 2)
    upsert(("kept", 100, 1), ("0", 0, 0))
    base_files = set(tmp_path.glob("*/base-*/*"))
    for index in range(1, 7):
        upsert((str(index), index, index), (str(index - 1), None, index - 1))
        assert (
            values(store.read(BUCKETED_TABLE))
            == values(store.read(UNBUCKETED_TABLE))
            == [index, 100]
        )
    assert set(tmp_path.glob("*/base-*/*")) == base_files
    assert (
        len(list((tmp_path / "large").iterdir()))
        == len(list(tmp_path.rglob("_load-*")))
        == 5
    )


def test_large_changes_are_compacted_into_new_base(
    store, upsert, tmp_path, monkeypatch
):
    monkeypatch.setattr(stores, "REWRITE_BYTES", 0)
    upsert(("kept", 100, 1), ("0", 0, 0))
    for index in range(1, 4):
        upsert((str(index), index, index), (str(index - 1), None, index - 1))
        assert (
            values(store.read(BUCKETED_TABLE))
            == values(store.read(UNBUCKETED_TABLE))
            == [index, 100]
        )
    assert len(list(tmp_path.glob("large/base-*"))) == 2
