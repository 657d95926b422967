"""Tests that alias resolution keeps shuffle volume low. All names are synthetic."""

from pyspark.sql import functions as F

from filmlake.matching import aliases
from filmlake.operators.joins import build_surrogate_key
from tests.support import collect_sorted_rows
from tests.traffic import shuffled_rows


def test_unmatched_dropped_word_variants_are_not_shuffled(spark):
    words = [first + second for first in "abcdefghij" for second in "abcdefghij"]
    names = [(f"{word} marrow lane film works", 5) for word in words] + [
        ("aa lane film works", 1)
    ]
    forms_df = spark.createDataFrame(names, "form string, mentions long")
    with shuffled_rows(spark) as shuffle_counts:
        edges = collect_sorted_rows(aliases._find_dropped_word_edges(forms_df))
    assert edges == [("aa lane film works", "aa marrow lane film works", 5)]
    assert sum(shuffle_counts) < 2.5 * len(names)


def test_surrogate_keys_stay_unique_on_hash_collision(spark, monkeypatch):
    names_df = spark.createDataFrame([("Tarn",), ("Fell",)], "name string")
    assert (
        names_df.select(build_surrogate_key(names_df, "name")).dtypes[0][1] == "bigint"
    )
    monkeypatch.setattr(F, "xxhash64", F.length)
    assert collect_sorted_rows(
        names_df.select(build_surrogate_key(names_df, "name"))
    ) == [("Fell",), ("Tarn",)]


def test_company_totals_shuffle_each_spelling_once_and_match_hot_key_fallback(
    spark, monkeypatch
):
    spellings = [(f"Tarn {i}", i, f"tarn {i}", i // 2, None) for i in range(100)]
    schema = (
        "spelling string, mentions long, form string, company long, is_derived boolean"
    )
    members_df = spark.createDataFrame(spellings, schema)
    film_counts_df = spark.createDataFrame([(0, 7)], "company long, films long")

    def compute_totals():
        totals_df = aliases._with_company_totals(members_df, film_counts_df)
        return totals_df.select(
            "spelling", "usual.form", "spellings", "studio_mentions", "films"
        )

    with shuffled_rows(spark) as shuffle_counts:
        totals = collect_sorted_rows(compute_totals())
    assert (
        totals[0] == ("Tarn 0", "tarn 1", 2, 1, 7)
        and sum(shuffle_counts) <= len(spellings) + 1
    )
    monkeypatch.setattr(aliases, "gathering", lambda _: None)
    assert collect_sorted_rows(compute_totals()) == totals
