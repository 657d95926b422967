"""Test that lookups prune year partitions and that bucketed joins avoid full-table shuffles."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from filmlake.documents import (
    document_layout,
    load_documents_lenient,
    load_documents_strict,
    studio_film_lookup,
)
from filmlake.maintenance import refresh_document_ratings, relink_changed_films
from filmlake.plain_sql import load_plain_sql
from filmlake.plans.cleaning import clean_tables, clean_partitioned_tables
from filmlake.session import settings
from filmlake.sources import buckets
from filmlake.sources.collection import LAST_ID, Collection
from filmlake.sources.inputs import read_input, read_sources
from filmlake.sources.locator import build_locator_entries
from filmlake.sources.store import TableStore
from filmlake.steps import join_parent_child
from tests.support import (
    assert_same_rows,
    document,
    get_executed_plan,
    count_partitions_read,
    collect_sorted_rows,
    run_sql,
    write_tables,
)
from tests.test_plans import LARGE_DATA_CONF

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
YEARS = [*range(1995, 2007), None, 20_005]
DOCUMENTS = [
    document(
        n, release_year=year, match_key=f"film_{n}", studios=["Giant", f"Own {n}", None]
    )
    for n, year in enumerate(YEARS, 1)
] + [
    document(20, letterboxd_id=1, release_year=2000, match_key="film_2", studios=None),
    document(
        21, letterboxd_id=None, release_year=2000, match_key=None, studios=["Own 1"] * 2
    ),
]


@pytest.fixture(scope="module")
def films(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("films"), film_docs=DOCUMENTS)


@pytest.fixture(scope="module")
def collection(spark, films):
    studio_film_lookup(spark, films, f"{films}/out")
    return Collection(spark, f"{films}/out")


def run_lookup(collection, **filters):
    """Return the sorted IDs of matching documents and the number of year partitions read."""
    result_df = collection.find(**filters)
    partitions_read = count_partitions_read(result_df)
    return sorted(row.doc_id for row in result_df.collect()), partitions_read


def assert_locator_matches_documents(spark, store_dir):
    """Assert that the locator's net counts match entries rebuilt from the current documents."""
    snapshot = TableStore(spark, str(store_dir)).snapshot()
    net_counts_df = (
        snapshot.table("locator").groupBy("digest", "year_folder").sum("documents")
    )
    assert_same_rows(
        net_counts_df.filter(net_counts_df[2] != 0),
        build_locator_entries(snapshot.table("films")),
    )


@pytest.mark.parametrize(
    ("wanted", "ids", "folders"),
    [
        ({"studio": "Own 3"}, [3], 1),
        ({"studio": "Own 1"}, [1, 21], 2),
        ({"studio": "Giant"}, list(range(1, 15)), 13),
        ({"studio": "Own 13"}, [13], 1),
        ({"studio": "own 3"}, [], 0),
        ({"letterboxd_id": 1}, [1, 20], 2),
        ({"doc_id": 20}, [20], 1),
        ({"doc_id": 15}, [], 0),
        ({"match_key": "film_14"}, [14], 1),
        ({"match_key": None}, [], 0),
        ({"letterboxd_id": 1, "match_key": "film_2"}, [20], 1),
        ({"studio": "Giant", "release_year": 20_005}, [14], 1),
    ],
)
def test_lookup_reads_only_matching_partitions(spark, collection, wanted, ids, folders):
    with settings(spark, NO_BROADCAST_CONF):
        assert run_lookup(collection, **wanted) == (ids, folders)


@pytest.mark.parametrize(
    ("field", "values", "ids", "folders"),
    [
        ("letterboxd_id", [1, 1, 3, None, 99], [1, 3, 20], 3),
        ("doc_id", [1, 21, 21, None, 99], [1, 21], 2),
        ("match_key", ["film_13", "film_14"], [13, 14], 1),
        ("match_key", ["no such key"], [], 0),
        ("studio", ["Own 1", "Own 6", None], [1, 6, 21], 2),
        ("studio", ["Own 2", "Giant"], list(range(1, 15)), 13),
    ],
)
def test_bulk_lookup_reads_only_matching_partitions(
    spark, collection, field, values, ids, folders
):
    keys_df = spark.range(1).toDF("doc_id").withColumn(field, F.explode(F.lit(values)))
    with settings(spark, NO_BROADCAST_CONF):
        result_df = collection.find_all(keys_df, field)
        assert count_partitions_read(result_df) == folders
    assert sorted(row.doc_id for row in result_df.collect()) == ids
    assert result_df.columns == collection.documents().columns


def test_bulk_lookup_rejects_unindexed_fields(collection):
    with pytest.raises(ValueError, match="title"):
        collection.find_all(collection.documents(), "title")


@pytest.mark.parametrize(
    ("load", "job"),
    [
        (load_documents_lenient, refresh_document_ratings),
        (load_documents_strict, relink_changed_films),
    ],
)
def test_updates_via_locator_match_reference_sql(spark, awkward, tmp_path, load, job):
    load(spark, awkward, str(tmp_path), year_folders=True)
    assert_same_rows(
        job(spark, awkward, str(tmp_path)),
        run_sql(awkward, load_plain_sql(job.__name__)),
    )
    assert_locator_matches_documents(spark, tmp_path)


def test_lookup_reads_one_locator_bucket(collection, capsys):
    collection.find(letterboxd_id=3).explain()
    assert "SelectedBucketsCount: 1 out of 4" in capsys.readouterr().out


def test_locator_stays_in_sync_when_writer_does_not_specify_layout(
    spark, films, tmp_path
):
    result_df = document_layout(spark, films, str(tmp_path), studio="Own 3")
    assert collect_sorted_rows(
        result_df.filter("lookup = 'by_studio'").select("doc_id")
    ) == [(3,)]
    collection = Collection(spark, str(tmp_path))
    stored_df = collection.documents()
    moved_df = stored_df.filter("doc_id = 3").withColumn("release_year", F.lit(1950))
    collection.update(
        removed=stored_df.filter("doc_id IN (1, 3)").union(moved_df), added=moved_df
    )
    assert run_lookup(collection, studio="Own 3") == ([3], 1)
    assert run_lookup(collection, letterboxd_id=1) == ([20], 1)

    collection.append(moved_df.withColumn("release_year", F.lit(1951)))
    assert run_lookup(collection, match_key="film_3") == ([3, 22], 2)
    collection.replace(read_input(spark, films, "film_docs"))
    assert run_lookup(collection, match_key="film_3") == ([3], 1)
    Collection(spark, str(tmp_path), year_folders=False).replace(moved_df)
    assert run_lookup(collection, studio="Own 3") == ([3], 0)


def test_writes_read_only_partitions_with_removed_documents(spark, films, tmp_path):
    collection = Collection(spark, str(tmp_path), year_folders=True)
    input_df = read_input(spark, films, "film_docs")
    collection.replace(input_df)
    other_year_files = set(tmp_path.glob("films/*/*/*.parquet")) - set(
        tmp_path.glob("films/*/*=1997/*")
    )
    assert len(other_year_files) == 12
    original_contents = dict(
        zip(other_year_files, map(Path.read_bytes, other_year_files))
    )
    # Deliberately corrupt the files so that any write that reads another year partition fails.
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))

    moved_df = input_df.filter("doc_id = 3").withColumn("release_year", F.lit(1950))
    with settings(spark, NO_BROADCAST_CONF):
        collection.update(removed=moved_df, added=moved_df)
        collection.append(moved_df)
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert run_lookup(collection, match_key="film_3") == ([3, 22], 2)
    assert_locator_matches_documents(spark, tmp_path)


def test_removed_document_id_is_not_reused(spark, films, tmp_path):
    collection = Collection(spark, str(tmp_path))
    input_df = read_input(spark, films, "film_docs")
    collection.replace(input_df)
    transaction = TableStore(spark, str(tmp_path)).begin()
    transaction.drop(LAST_ID)
    transaction.commit()

    last_doc_df = input_df.filter("doc_id = 21")
    collection.update(removed=last_doc_df, added=last_doc_df.limit(0))
    collection.append(last_doc_df)
    assert collect_sorted_rows(
        collection.documents().filter("doc_id >= 20").select("doc_id")
    ) == [(20,), (22,)]
    collection.replace(last_doc_df.limit(0))
    collection.append(last_doc_df)
    assert collect_sorted_rows(collection.documents().select("doc_id")) == [(1,)]


def test_compaction_preserves_collection_partitioning(
    spark, films, tmp_path, monkeypatch
):
    monkeypatch.setattr("filmlake.sources.store.MAX_PARTS", 1)
    collection = Collection(spark, str(tmp_path), year_folders=True)
    collection.replace(read_input(spark, films, "film_docs"))
    before_df = collection.documents()
    moved_df = before_df.filter("doc_id = 3").withColumn("release_year", F.lit(1950))
    collection.update(removed=moved_df, added=moved_df)
    assert not set(before_df.inputFiles()) & set(collection.documents().inputFiles())
    assert_locator_matches_documents(spark, tmp_path)
    collection.update(removed=moved_df.limit(0), added=moved_df.limit(0))
    assert run_lookup(collection, studio="Own 3") == ([3], 1)


def test_document_load_can_partition_by_year(spark, folder_with, tmp_path):
    data_dir = folder_with(raw_movies=[(1, "A", 2000.0, 0.5), (2, "B", None, 0.5)])
    stored_df = load_documents_lenient(
        spark, data_dir, str(tmp_path), year_folders=True
    )
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(
        load_documents_lenient(spark, data_dir)
    )
    assert run_lookup(Collection(spark, str(tmp_path)), letterboxd_id=2)[1] == 1


def create_film_tables(spark, credit_count, film="id % 500"):
    movie_columns = [
        "id",
        "'F' AS name",
        "2000 AS release_year",
        "0.5D AS scaled_rating",
    ]
    return {
        "movies": spark.range(500).selectExpr(*movie_columns),
        "studios": spark.range(credit_count).selectExpr(
            f"{film} AS id", "md5(string(id)) AS studio"
        ),
    }


def get_bucket_ids(store_dir, table_name):
    """Return the bucket ID of each file in a stored table, in ascending order."""
    files = store_dir.glob(f"{table_name}/*/*.parquet")
    return sorted(int(re.search(r"_(\d+)\.", file.name)[1]) for file in files)


def test_cleaned_rows_are_repartitioned_for_different_bucket_count(
    spark, awkward, tmp_path, many_partitions
):
    sources = read_sources(spark, awkward, "movies", "studios")
    snapshot = TableStore(spark, str(tmp_path), buckets=3).replace(
        clean_partitioned_tables(sources), dealt=True
    )
    assert get_bucket_ids(tmp_path, "studios") == [0, 1, 2]
    assert_same_rows(snapshot.table("studios"), clean_tables(sources)["studios"])


def test_bucketing_shuffle_splits_skewed_key(spark):
    tables = create_film_tables(spark, 60_000, film="if(id % 3 = 0, 0, id % 500)")
    sources = {
        name: df.withColumnRenamed("release_year", "date").withColumn(
            "row_no", F.xxhash64("*")
        )
        for name, df in tables.items()
    }
    with settings(spark, LARGE_DATA_CONF):
        assert "skew=true" in get_executed_plan(
            clean_partitioned_tables(sources)["studios"]
        )


def test_join_after_update_shuffles_only_changed_rows(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), buckets=5)
    tables = create_film_tables(spark, 1000)
    store.replace(tables)
    transaction = store.begin()
    transaction.delete(list(tables), spark.range(10))
    for name, df in tables.items():
        transaction.append(name, df.filter("id < 3"))
    transaction.commit()
    with settings(spark, NO_BROADCAST_CONF):
        credits_df = join_parent_child(spark, "not read", str(tmp_path))
        plan = get_executed_plan(credits_df)
    assert plan.count("Bucketed: true") == 2
    assert collect_sorted_rows(
        credits_df.select("id", "studio")
    ) == collect_sorted_rows(tables["studios"].filter("id NOT BETWEEN 3 AND 9"))


@pytest.mark.parametrize("appended", [False, True])
def test_skewed_bucket_falls_back_to_skew_join(spark, tmp_path, monkeypatch, appended):
    monkeypatch.setattr(buckets, "SMALL_BYTES", 50_000)
    store = TableStore(spark, str(tmp_path), buckets=16)
    skewed_df = create_film_tables(spark, 60_000, film="if(id % 3 = 0, 0, id % 500)")[
        "studios"
    ]
    assert store.replace(create_film_tables(spark, 60_000)).buckets(
        "movies", "studios"
    ) == ("id", 16)
    transaction = store.begin()
    (transaction.append if appended else transaction.replace)("studios", skewed_df)
    transaction.commit()
    assert transaction.buckets("movies") and not transaction.buckets(
        "movies", "studios"
    )
    with settings(
        spark, LARGE_DATA_CONF | {"spark.sql.files.maxPartitionBytes": "100k"}
    ):
        credits_df = join_parent_child(spark, "not read", str(tmp_path))
        assert "skew=true" in get_executed_plan(
            credits_df.agg(F.max("studio"), F.avg("scaled_rating"))
        )
