"""Test that the partition count scales with input size, so that rows per task stay bounded."""

from pyspark.sql import functions as F

from filmlake.maintenance import merge_csv_delivery
from filmlake.operators import sizing
from filmlake.plain_sql import load_plain_sql
from filmlake.sources.store import TableStore
from tests.support import assert_same_rows, run_sql


def test_merged_table_bucket_count_scales_with_row_count(
    spark, folder_with, tmp_path, monkeypatch
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 10)
    data_dir = folder_with(
        raw_movies=[(film_id, "F", 2000.0, 0.5) for film_id in range(30)],
        raw_studios=[(i // 2, f"S{i}") for i in range(40)],
        csv_records=[("movies", "m.csv", "id,name,date,scaled_rating", "1,G,2001,0.5")],
    )
    merged_df = merge_csv_delivery(spark, data_dir, str(tmp_path))
    assert_same_rows(merged_df, run_sql(data_dir, load_plain_sql("merge_csv_delivery")))
    assert (
        TableStore(spark, str(tmp_path)).snapshot().buckets("movies", "studios").count
        == 7
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"


def test_detects_hot_key_exceeding_rows_per_task(spark):
    df = spark.range(6 * sizing.ROWS_PER_TASK)
    id_col = F.col("id")
    assert sizing.has_hot_key([(df, id_col), (df, id_col % 3)])
    assert not sizing.has_hot_key([(df, id_col % 30), (df, F.when(id_col < 5, id_col))])


def test_partition_count_scales_with_row_count(spark):
    repartition_by_key = sizing.gathering(
        [(spark.range(10 * sizing.ROWS_PER_TASK), F.col("id"))]
    )
    assert repartition_by_key(spark.range(1), "id").rdd.getNumPartitions() == 12
