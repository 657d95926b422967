"""Test the table store, the document collection and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError

from filmlake.session import settings
from filmlake.sources import store as store_module
from filmlake.sources.collection import Collection
from filmlake.sources.inputs import read_input
from filmlake.sources.scratch import materialize, get_checkpoint_dir
from filmlake.sources.store import TableStore
from tests.support import assert_same_rows, get_executed_plan, collect_sorted_rows


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path))


def create_range_df(spark, start, end, label="a"):
    return spark.range(start, end, numPartitions=1).selectExpr(
        "id", f"'{label}' AS label"
    )


def test_writes_are_invisible_until_commit(spark, store):
    store.replace(
        {"t": create_range_df(spark, 0, 1), "u": create_range_df(spark, 0, 1)}
    )
    old_snapshot = store.snapshot()
    txn = store.begin()
    txn.replace("t", create_range_df(spark, 5, 6))
    txn.append("u", create_range_df(spark, 5, 6))
    assert (
        collect_sorted_rows(store.table("t"))
        == collect_sorted_rows(store.table("u"))
        == [(0, "a")]
    )
    txn.commit()
    assert collect_sorted_rows(
        store.snapshot().sql("SELECT id FROM t JOIN u USING (id)")
    ) == [(5,)]
    assert collect_sorted_rows(old_snapshot.table("t")) == [(0, "a")]


def test_resumed_transaction_keeps_completed_writes_and_retries_partial_writes(
    spark, store, tmp_path
):
    interrupted_txn = store.begin("nightly")
    interrupted_txn.append("done", create_range_df(spark, 0, 1, "first attempt"))
    interrupted_txn.append("torn", create_range_df(spark, 0, 1, "first attempt"))
    next(tmp_path.glob("torn/*/_SUCCESS")).unlink()

    resumed_txn = store.begin("nightly")
    for table_name in ("done", "torn"):
        resumed_txn.append(table_name, create_range_df(spark, 0, 1, "second attempt"))
    resumed_txn.commit()
    assert collect_sorted_rows(store.table("done")) == [(0, "first attempt")]
    assert collect_sorted_rows(store.table("torn")) == [(0, "second attempt")]
    assert store.begin("nightly").is_committed


def test_reused_load_id_does_not_restore_stale_rows(spark, store):
    for load_id, label in [
        ("nightly", "old"),
        ("other", "between"),
        ("nightly", "new"),
    ]:
        txn = store.begin(load_id)
        txn.replace("t", create_range_df(spark, 0, 1, label))
        txn.commit()
    assert collect_sorted_rows(store.table("t")) == [(0, "new")]


def test_second_concurrent_transaction_fails_to_commit(spark, store):
    first_txn = store.begin()
    second_txn = store.begin()
    first_txn.replace("t", create_range_df(spark, 0, 1))
    second_txn.replace("t", create_range_df(spark, 1, 2))
    first_txn.commit()
    with pytest.raises(Py4JJavaError, match="already exists"):
        second_txn.commit()
    assert collect_sorted_rows(store.table("t")) == [(0, "a")]


def test_updates_do_not_rewrite_existing_files_until_compaction(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_REMOVALS", 2)
    original_files = set(
        store.replace({"t": create_range_df(spark, 0, 4)}).table("t").inputFiles()
    )
    txn = store.begin()
    txn.upsert("t", create_range_df(spark, 3, 5, "b"), ["id"])
    txn.delete(["t"], spark.range(1))
    txn.commit()
    assert original_files < set(store.table("t").inputFiles())

    txn = store.begin()
    txn.upsert("t", create_range_df(spark, 0, 2, "c"), ["id"])
    txn.commit()
    assert not original_files & set(store.table("t").inputFiles())
    assert len(store.snapshot().folders()) == 1
    assert collect_sorted_rows(store.table("t")) == [
        (0, "c"),
        (1, "c"),
        (2, "a"),
        (3, "b"),
        (4, "b"),
    ]


def test_missing_table_raises_unless_fallback_schema_is_given(store):
    with pytest.raises(LookupError):
        store.table("t")
    assert store.snapshot().table("t", if_absent="id int").isEmpty()


def test_appended_documents_get_new_ids_and_can_be_found_by_studio(spark, awkward):
    documents_df = read_input(spark, awkward, "film_docs")
    collection = Collection(spark)
    collection.append(documents_df)
    collection.append(documents_df)
    assert (
        collection.documents().select("doc_id").distinct().count()
        == 2 * documents_df.count()
    )
    condition = "array_contains(studios, 'Giant') AND release_year = 2005"
    expected_df = collection.documents().filter(condition)
    assert not expected_df.isEmpty()
    assert_same_rows(collection.find(studio="Giant", release_year=2005), expected_df)


def test_find_uses_partition_pruning_and_predicate_pushdown(spark, awkward):
    collection = Collection(spark, year_folders=True)
    collection.replace(read_input(spark, awkward, "film_docs"))
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(collection.find(release_year=2005, category="neutral"))
    assert "= 2005)]" in plan.split("PartitionFilters")[1].split("PushedFilters")[0]
    assert "EqualTo(genre_summary.category,neutral)" in plan


def test_materialize_writes_to_checkpoint_dir(spark):
    (file_uri,) = materialize(create_range_df(spark, 0, 1)).inputFiles()
    checkpoint_dir = get_checkpoint_dir(spark).removeprefix("file:")
    assert Path(file_uri.removeprefix("file:")).is_relative_to(checkpoint_dir)


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_store_tolerates_unrelated_files_and_archived_manifests(spark, store, tmp_path):
    for label in ("old", "new"):
        store.replace({"t": create_range_df(spark, 0, 1, label)})
    (tmp_path / "manifests" / "0000000001.json").rename(tmp_path / "archived.json")
    for filename in ("notes.txt", "0000000009.json.bak"):
        (tmp_path / "manifests" / filename).write_text("")
    assert collect_sorted_rows(store.table("t")) == [(0, "new")]
    assert store.replace({"t": create_range_df(spark, 0, 1)}).version == 3


def test_multiple_updates_are_merged_on_read_with_single_join(spark, store):
    txn = store.begin()
    txn.replace("t", create_range_df(spark, 0, 4))
    txn.delete(["t"], spark.range(3))
    txn.upsert("t", create_range_df(spark, 1, 3, "b"), ["id"])
    txn.delete(["t"], spark.range(2, 3))
    assert collect_sorted_rows(txn.table("t")) == [(1, "b"), (3, "a")]
    assert get_executed_plan(txn.table("t")).count("Join") == 1
