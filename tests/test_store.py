import dataclasses
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from retailtide.operators import histories
from retailtide.operators.keys import DuplicateKeyError
from retailtide.schemas import (
    BASKET_HISTORY,
    DAILY_HISTORY,
    LEGACY_TICKS,
    TICK_HISTORY,
    Table,
)
from retailtide.sources.scratch import materialize, scratch_scope, get_scratch_dir
from retailtide.sources.store import ConcurrentChangeError, Load
from retailtide.sources.tables import open_store, read_date_range, read_table
from tests.building import make_timestamp, bar, day, make_df, tick, values, write_table


def append(store, *ticks, on_duplicate="error"):
    with store.load() as load:
        return histories.append_ticks(
            load, make_df(store.spark, TICK_HISTORY, ticks), on_duplicate
        )


def get_input_paths(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_multi_table_writes_commit_atomically(spark, store):
    ticks_df = make_df(spark, TICK_HISTORY, [tick()])
    baskets_df = make_df(
        spark, BASKET_HISTORY, [{"basket": "market", "ts": make_timestamp("10:00")}]
    )
    with pytest.raises(KeyboardInterrupt), store.load() as load:
        load.append(TICK_HISTORY, ticks_df)
        raise KeyboardInterrupt
    with store.load() as load:
        load.append(TICK_HISTORY, ticks_df)
        assert (load.read(TICK_HISTORY).count(), store.read(TICK_HISTORY).count()) == (
            1,
            0,
        )
        load.append(BASKET_HISTORY, baskets_df)
    assert (store.read(TICK_HISTORY).count(), store.read(BASKET_HISTORY).count()) == (
        1,
        1,
    )
    assert len(store.unused_folders()) == 1


def test_concurrent_loads_conflict_only_on_same_table(spark, store):
    first_load = Load(store)
    conflicting_load = Load(store)
    independent_load = Load(store)
    first_load.append(TICK_HISTORY, make_df(spark, TICK_HISTORY, [tick("first")]))
    conflicting_load.append(TICK_HISTORY, make_df(spark, TICK_HISTORY, [tick("rival")]))
    independent_load.append(DAILY_HISTORY, make_df(spark, DAILY_HISTORY, [bar()]))
    first_load.publish()
    independent_load.publish()
    with pytest.raises(ConcurrentChangeError):
        conflicting_load.publish()
    assert values(store.read(TICK_HISTORY), "ticker") == ["first"]
    assert store.read("daily_history").count() == 1


def test_last_write_wins_for_outputs_with_same_name(spark, store):
    first_load, second_load = Load(store), Load(store)
    first_load.deliver("report", spark.range(1))
    second_load.deliver("report", spark.range(2))
    first_load.publish()
    second_load.publish()
    assert store.read("report").count() == 2


def test_in_place_write_preserves_existing_parquet_history(spark, tmp_path):
    data_dir = write_table(tmp_path, TICK_HISTORY, [tick("old")])
    append(open_store(spark, data_dir, data_dir), tick("new"))
    assert values(read_table(spark, data_dir, TICK_HISTORY), "ticker") == ["new", "old"]


def test_duplicate_key_fails_entire_append_or_is_skipped(store):
    append(store, tick("A", volume=1))
    with pytest.raises(DuplicateKeyError):
        append(store, tick("A", volume=2), tick("B"))
    with pytest.raises(DuplicateKeyError):
        append(store, tick("B"), tick("B"))
    inserted_df = append(
        store, tick("A", volume=2), tick("C", volume=3), on_duplicate="skip"
    )
    assert values(inserted_df, "ticker") == ["C"]
    assert values(store.read(TICK_HISTORY), "ticker", "volume") == [("A", 1), ("C", 3)]


def test_null_key_fails_write(store):
    with pytest.raises(Exception, match="ticker must not be null"):
        append(store, tick("A"), tick(None))
    assert store.read(TICK_HISTORY).isEmpty()


def test_schema_evolution_null_fills_new_columns_and_rejects_type_changes(spark, store):
    legacy_table = dataclasses.replace(LEGACY_TICKS, name=TICK_HISTORY.name)
    with store.load() as load:
        load.append(legacy_table, make_df(spark, LEGACY_TICKS, [tick("old")]))
    assert "volume" not in store.read("tick_history").columns
    append(store, tick("new", volume=5))
    assert values(store.read("tick_history"), "ticker", "volume") == [
        ("new", 5),
        ("old", None),
    ]
    with pytest.raises(ValueError, match="volume"), store.load() as load:
        load.widen(Table(TICK_HISTORY.name, {"volume": "double"}))


def test_upsert_into_imported_table_leaves_source_files_unchanged(spark, tmp_path):
    data_dir = write_table(
        tmp_path, DAILY_HISTORY, [bar("A", 0), bar("B", 0), bar("A", 1)]
    )
    original_bytes = (tmp_path / "daily_history.parquet").read_bytes()
    with open_store(spark, data_dir, data_dir, DAILY_HISTORY).load() as load:
        histories.upsert(
            load, DAILY_HISTORY, make_df(spark, DAILY_HISTORY, [bar("A", 0, volume=7)])
        )
    assert values(
        read_table(spark, data_dir, DAILY_HISTORY), "date", "ticker", "volume"
    ) == [
        (day(0), "A", 7),
        (day(0), "B", 1000),
        (day(1), "A", 1000),
    ]
    assert (tmp_path / "daily_history.parquet").read_bytes() == original_bytes


def test_store_can_be_initialised_from_another_store(spark, store):
    append(store, tick("A"))
    cloned_store = open_store(spark, store.root, None, TICK_HISTORY)
    append(cloned_store, tick("B"))
    assert (
        cloned_store.read(TICK_HISTORY).count(),
        store.read(TICK_HISTORY).count(),
    ) == (2, 1)


def test_read_date_range_prunes_partitions(spark, store):
    append(store, *(tick(day_number=day_number) for day_number in range(4)))
    date_range_df = read_date_range(spark, store.root, TICK_HISTORY, day(1), day(2))
    assert values(date_range_df, "ts") == [
        make_timestamp("10:00", 1),
        make_timestamp("10:00", 2),
    ]
    assert len(date_range_df.inputFiles()) == 2
    assert read_date_range(spark, store.root, TICK_HISTORY, end=day(2)).count() == 3


def test_compaction_rewrites_only_fragmented_partitions_without_breaking_readers(store):
    append(store, tick("A"), tick("A", day_number=1))
    append(store, tick("B"))
    append(store, tick("C"))
    before_df = store.read(TICK_HISTORY)
    histories.compact(store, TICK_HISTORY)
    after_df = store.read(TICK_HISTORY)
    assert values(histories.describe_tick_dates(after_df), "ticks", "files") == [
        (1, 1),
        (3, 1),
    ]
    assert values(after_df, *after_df.columns) == values(before_df, *before_df.columns)
    assert len(set(before_df.inputFiles()) & set(after_df.inputFiles())) == 1


def test_compaction_does_not_increase_file_count(store):
    for time in ("10:00", "11:00"):
        append(store, *(tick(str(i), time) for i in range(20)))
    histories.compact(store, TICK_HISTORY, rows_per_file=1)
    assert len(store.read(TICK_HISTORY).inputFiles()) <= 2
    assert store.read(TICK_HISTORY).count() == 40


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(store, monkeypatch):
    append(store, tick("A"))
    append(store, tick("B"))
    monkeypatch.setattr(Load, "publish", lambda load: None)
    histories.compact(store, TICK_HISTORY)
    assert values(store.read(TICK_HISTORY), "ticker") == ["A", "B"]


def test_scratch_dir_has_no_local_fallback_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_paths = get_input_paths(materialize(spark.range(3)))
        assert all(
            path.is_relative_to(urlparse(get_scratch_dir(spark)).path)
            for path in scoped_paths
        )
    assert not any(path.exists() for path in scoped_paths)
    assert unscoped_df.count() == 3
