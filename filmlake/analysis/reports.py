"""End-to-end reports for the three rating queries: a (years), b (moods) and c (studio tiers)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.analysis import questions
from filmlake.documents.loading import store_documents
from filmlake.operators.reshape import unpivot_metrics, union_with_label
from filmlake.operators.sizing import sized_tasks
from filmlake.plans.cleaning import count_rows, clean_partitioned_tables
from filmlake.plans.linking import link_documents, linked_by_year
from filmlake.schemas import BASE_SOURCES, ROW_NO, STUDY_YEARS, TABLES, Tables
from filmlake.sources.concurrent import run_per_table
from filmlake.sources.exports import export_csv
from filmlake.sources.inputs import read_sources
from filmlake.sources.scratch import materialize
from filmlake.sources.store import TableStore

# The mood chart divides film counts by this factor so that they fit on the rating axis.
FILMS_PER_UNIT = 10_000


def run_table_queries(tables: Tables, bucketed: bool = False) -> Tables:
    """Run the three queries on the tables. Set ``bucketed`` if films and studios are co-bucketed."""
    return {
        "a": questions.compute_yearly_ratings_from_tables(tables),
        "b": questions.compute_mood_stats_from_tables(tables),
        "c": questions.compute_tier_stats_from_tables(tables, bucketed=bucketed),
    }


def run_document_queries(documents: DataFrame) -> Tables:
    """Run the three queries on the documents."""
    return {
        "a": questions.compute_yearly_ratings_from_documents(documents),
        "b": questions.compute_mood_stats_from_documents(documents),
        "c": questions.compute_tier_stats_from_documents(documents),
    }


def _stack_metrics(results: Tables, label_col: str) -> DataFrame:
    return union_with_label(
        {name: unpivot_metrics(result) for name, result in results.items()}, label_col
    )


def build_table_report(store: TableStore, export_dir: str) -> DataFrame:
    """Export the three query results as CSV, and return their metrics with table row counts."""
    snapshot = store.snapshot()
    tables = snapshot.tables(*TABLES)
    exported = run_per_table(
        run_table_queries(tables, bucketed=bool(snapshot.buckets("movies", "studios"))),
        lambda query_id, result: export_csv(
            result, export_dir, f"query_{query_id}_results"
        ),
    )
    return _stack_metrics({"counts": count_rows(tables), **exported}, "section")


def run_analysis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, load: bool = True
) -> DataFrame:
    """Store the cleaned tables, build the report, and export query results to ``exports`` as CSV.

    If ``load`` is false, the report uses the existing tables in ``output_dir``.
    """
    store = TableStore(spark, output_dir)
    if load:
        store.replace(
            clean_partitioned_tables(read_sources(spark, data_dir)), dealt=True
        )
    return build_table_report(store, f"{store.folder.path}/exports")


def _to_chart_points(result: DataFrame) -> DataFrame:
    return unpivot_metrics(result).toDF("label", "series", "value")


def build_trend_chart(documents: DataFrame) -> DataFrame:
    """Build line chart data of yearly mean ratings, with one series per platform."""
    series_names = {
        column: platform for platform, column in questions.YEARLY_AVG_COLUMNS.items()
    }
    return _to_chart_points(
        questions.compute_yearly_ratings_from_documents(documents).withColumnsRenamed(
            series_names
        )
    )


def build_mood_chart(documents: DataFrame) -> DataFrame:
    """Build bar chart data of the mean rating and scaled film count per mood."""
    return _to_chart_points(
        questions.compute_mood_stats_from_documents(documents).select(
            "genre_category",
            F.col("avg_audience_rating").alias("avg_rating"),
            (F.col("total_films") / FILMS_PER_UNIT).alias("total_films_scaled"),
        )
    )


def build_tier_chart(documents: DataFrame) -> DataFrame:
    """Build bar chart data of the rating mean and standard deviation per studio tier."""
    return _to_chart_points(
        questions.compute_tier_stats_from_documents(documents).drop("total_films")
    )


def document_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and store strict documents from the raw sources, and return data for three charts."""
    with linked_by_year(read_sources(spark, data_dir), STUDY_YEARS) as linked:
        documents = store_documents(linked, output_dir, dealt=True).documents()
    charts = {
        "a": build_trend_chart(documents),
        "b": build_mood_chart(documents),
        "c": build_tier_chart(documents),
    }
    return union_with_label(charts, "chart")


def _run_queries_by_data_model(
    spark: SparkSession, sources: Tables
) -> dict[str, Tables]:
    """Clean the sources once and query both data models, reusing the buckets for joins by film."""
    snapshot = TableStore(spark).replace(
        clean_partitioned_tables(sources, extra=[ROW_NO]), dealt=True
    )
    tables = snapshot.tables(*TABLES)
    bucketed = bool(snapshot.buckets(*BASE_SOURCES))
    films = tables["movies"].withColumn("date", F.col("release_year").cast("double"))
    linked = link_documents(tables | {"movies": films}, bucketed)
    documents = materialize(
        linked.drop("title", "match_key", "genres", "source_metadata")
    )
    return {
        "table_value": run_table_queries(tables, bucketed),
        "document_value": run_document_queries(documents),
    }


def analysis_parity(
    spark: SparkSession, data_dir: str, tolerance: float = 1e-9
) -> DataFrame:
    """Reconcile table and document query results for the same input, metric by metric."""
    sources = read_sources(spark, data_dir)
    with sized_tasks(*sources.values()):
        results_by_model = _run_queries_by_data_model(spark, sources)
        metrics_by_model = {
            model: _stack_metrics(results, "question")
            for model, results in results_by_model.items()
        }
        all_metrics = materialize(union_with_label(metrics_by_model, "form"))
    table_value, document_value = map(F.col, results_by_model)
    within_tolerance = F.coalesce(
        F.abs(table_value - document_value) <= tolerance, F.lit(False)
    )
    return (
        all_metrics.groupBy("question", "item", "metric")
        .agg(
            *[
                F.max(F.when(F.col("form") == model, F.col("value"))).alias(model)
                for model in results_by_model
            ]
        )
        .withColumn("agrees", table_value.eqNullSafe(document_value) | within_tolerance)
    )
