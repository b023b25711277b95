import threading
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, when

from pricetide.runtime import run_concurrently
from pricetide.sources import store as store_module
from pricetide.sources.store import TableStore
from tests.comparison import collect_sorted_rows
from tests.interruptions import Stopped, reopen_store


def make_range_df(spark, start, end, value=0):
    return spark.range(start, end, numPartitions=1).withColumn("value", lit(value))


def test_replace_preserves_snapshot_for_existing_readers(spark, store):
    snapshot_df = store.replace("numbers", make_range_df(spark, 0, 2))
    store.replace("numbers", make_range_df(spark, 5, 6))
    assert collect_sorted_rows(snapshot_df) == [(0, 0), (1, 0)]
    assert collect_sorted_rows(reopen_store(store).read("numbers")) == [(5, 0)]


def test_transaction_isolates_uncommitted_writes_and_rolls_back_on_failure(
    spark, store
):
    store.replace("old", make_range_df(spark, 0, 1))
    with pytest.raises(Stopped), store.transaction():
        store.replace("old", make_range_df(spark, 1, 2))
        store.append("new", make_range_df(spark, 2, 3))
        store.set_note("progress", 1)
        assert store.names() == ["new", "old"]
        assert reopen_store(store).names() == ["old"]
        raise Stopped
    for reader in (store, reopen_store(store)):
        assert (reader.names(), reader.note("progress")) == (["old"], None)
        assert collect_sorted_rows(reader.read("old")) == [(0, 0)]


def test_rejects_concurrent_writer(spark, store):
    stale_writer = reopen_store(store)
    store.replace("numbers", make_range_df(spark, 0, 1))
    with pytest.raises(RuntimeError, match="another writer"):
        stale_writer.replace("numbers", make_range_df(spark, 1, 2))
    assert collect_sorted_rows(reopen_store(store).read("numbers")) == [(0, 0)]


@pytest.mark.parametrize(
    "size", [10, 50_000], ids=["patches folded in", "patches merged"]
)
def test_compaction_preserves_upserts_and_deletes(spark, store, monkeypatch, size):
    monkeypatch.setattr(store_module, "PATCHES_BEFORE_COMPACTION", 2)
    store.replace("numbers", make_range_df(spark, 0, size))
    expected = dict.fromkeys(range(size), 0)
    for step in range(1, 6):
        batch_df = make_range_df(spark, step - 3, step, step)
        store.upsert("numbers", batch_df, ["id"], delete_when=col("id") == step - 3)
        expected |= dict.fromkeys(range(step - 2, step), step)
        expected.pop(step - 3, None)
    assert collect_sorted_rows(reopen_store(store).read("numbers")) == sorted(
        expected.items()
    )


def test_repeated_appends_are_compacted(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "FOLDERS_BEFORE_COMPACTION", 3)
    for start in range(7):
        store.append("numbers", make_range_df(spark, start, start + 1))
    stored_df = reopen_store(store).read("numbers")
    assert collect_sorted_rows(stored_df) == [(row_id, 0) for row_id in range(7)]
    assert len({Path(file).parent for file in stored_df.inputFiles()}) == 3


def test_rollback_does_not_discard_writes_from_unrelated_thread(spark, store):
    unrelated_thread = threading.Thread(target=store.set_note, args=("other", 1))
    with pytest.raises(Stopped), store.transaction():
        run_concurrently(spark, [lambda: store.set_note("helper", 1)])
        unrelated_thread.start()
        unrelated_thread.join(timeout=0.5)
        raise Stopped
    unrelated_thread.join()
    assert (reopen_store(store).note("helper"), reopen_store(store).note("other")) == (
        None,
        1,
    )


def test_route_writes_matching_rows_and_columns_to_each_table(spark, store):
    target_table = when(col("id") % 2 == 0, "even").otherwise("odd")
    table_columns = {"even": ["id"], "odd": ["value", "id"], "neither": ["id"]}
    store.route(make_range_df(spark, 0, 3, 7), target_table, table_columns)
    store.route(make_range_df(spark, 3, 4, 8), target_table, table_columns, append=True)
    assert [collect_sorted_rows(store.read(name)) for name in table_columns] == [
        [(0,), (2,)],
        [(7, 1), (8, 3)],
        [],
    ]
    assert store.unused_folders() == []


def test_cleanup_only_deletes_files_from_current_run(spark, tmp_path):
    def write_version(store: TableStore) -> Path:
        store.replace("numbers", make_range_df(spark, 0, 1))
        return Path(store.location("numbers").removeprefix("file:"))

    previous_run_path = write_version(TableStore(spark, str(tmp_path)))
    store = TableStore(spark, str(tmp_path), grace_seconds=0)
    first = write_version(store)
    second = write_version(store)
    third = write_version(store)
    assert [path.exists() for path in (previous_run_path, first, second, third)] == [
        True,
        False,
        True,
        True,
    ]
    assert store.unused_folders() == sorted(
        f"file:{path}" for path in (previous_run_path, second)
    )
