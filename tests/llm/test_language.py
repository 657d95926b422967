"""Test language identification on held-out data and edge cases."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from filmlake.llm import language
from filmlake.llm.jobs import predict_languages, read_table
from filmlake.llm.language import identify_languages, train_language_model
from tests.llm.support import documents, create_df
from tests.support import collect_sorted_rows

TRAINING_SAMPLES = [
    ("the cat and the dog share the house", "en"),
    ("what they think of the weather", "en"),
    ("der hund und die katze über der straße", "de"),
    ("unlabelled words", None),
    (None, "fr"),
    ("12345", "es"),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        create_df(spark, TRAINING_SAMPLES, "text string, lang string"), bucket_bits=20
    )


def char_ngrams(text):
    padded = f" {text.lower()} "
    return [padded[i : i + n] for n in range(1, 5) for i in range(len(padded) - n + 1)]


def test_scores_match_reference_naive_bayes(spark, model):
    counts = {
        lang: Counter(
            g
            for text, label in TRAINING_SAMPLES
            if label == lang
            for g in char_ngrams(text)
        )
        for lang in ("de", "en")
    }
    texts = ["The", "und", "hat", "ß"]
    for _, text, predicted, score, _ in collect_sorted_rows(
        identify_languages(documents(spark, texts), model)
    ):
        posteriors = {"de": 1 / 3, "en": 2 / 3}
        for ngram in (
            g for g in char_ngrams(text) if counts["de"][g] or counts["en"][g]
        ):
            for lang, lang_counts in counts.items():
                posteriors[lang] *= (
                    (lang_counts[ngram] + 0.1) / (lang_counts.total() + 0.1 * 2**20)
                ) ** 0.25
        assert predicted == max(posteriors, key=posteriors.get)
        assert math.isclose(
            score, posteriors[predicted] / sum(posteriors.values()), rel_tol=1e-4
        )


def test_handles_edge_case_rows(spark, model):
    late_switch_text = "the house " * 2000 + "über die straße " * 30_000
    docs_df = documents(
        spark,
        [None, "", "12 + 3 😀", "漢字", late_switch_text, "THE WEATHER", "THE WEATHER"],
    )
    predictions_df = identify_languages(
        docs_df.withColumn("score", F.lit("clash")), model
    )
    rows = collect_sorted_rows(predictions_df.select("doc_id", "lang_pred", "score"))
    assert model.languages == ["de", "en"]
    assert predictions_df.columns == ["doc_id", "text", "lang_pred", "score", "purity"]
    assert [row[1] for row in rows] == ["und", "und", "und", "en", "de", "en", "en"]
    assert [row[2] for row in rows[:3]] == [0, 0, 0] and rows[3][2] < 0.8 < rows[4][
        2
    ] <= 1


def test_evenly_mixed_text_scores_low_regardless_of_length(spark):
    training_rows = [("abc " * 50, "x"), ("uvw " * 50, "y")]
    model = train_language_model(
        create_df(spark, training_rows, "text string, lang string")
    )
    texts = ["abc " * 900, "abc " * 460 + "uvw " * 450]
    pure, mixed = collect_sorted_rows(
        identify_languages(documents(spark, texts), model).drop("text")
    )
    assert pure[1] == mixed[1] == "x" and mixed[2] < 0.8 and pure[2] > 0.99


def test_trains_hundreds_of_languages_within_size_limits(spark, monkeypatch):
    training_rows = [(chr(0x4E00 + n % 300) * 9, f"l{n % 300}") for n in range(900)]
    docs_df = create_df(spark, training_rows, "text string, lang string")
    large_model = train_language_model(docs_df)
    assert large_model.log_probabilities.size <= language.MAX_MODEL_ENTRIES
    assert (
        identify_languages(docs_df, large_model).filter("lang = lang_pred").count()
        == 900
    )
    monkeypatch.setattr(language, "MAX_LANGUAGES", 299)
    with pytest.raises(ValueError, match="more than 299"):
        train_language_model(docs_df)


def test_breaks_ties_alphabetically(spark):
    tied_model = train_language_model(
        create_df(spark, [("a", "y"), ("a", "x")], "text string, lang string")
    )
    assert collect_sorted_rows(
        identify_languages(documents(spark, ["a"]), tied_model)
    ) == [(0, "a", "x", 0.5, 1)]


def test_predicts_undetermined_without_training_data(spark):
    empty_model = train_language_model(create_df(spark, [], "text string, lang string"))
    assert collect_sorted_rows(
        identify_languages(documents(spark, ["a"]), empty_model)
    ) == [(0, "a", "und", 0, 0)]
    assert identify_languages(documents(spark, []), empty_model).isEmpty()


def test_meets_held_out_accuracy_without_label_leakage(spark, sample, tmp_path):
    docs_df = read_table(spark, sample)
    predictions_df = predict_languages(spark, sample)
    joined_df = docs_df.join(predictions_df, "doc_id")
    is_correct = collect_sorted_rows(
        joined_df.filter("held_out").select(F.col("lang") == F.col("lang_pred"))
    )
    assert len(is_correct) > 300 and is_correct.count((True,)) >= 0.95 * len(is_correct)

    masked_df = joined_df.withColumn(
        "lang", F.when(F.col("held_out"), "xx").otherwise(F.col("lang"))
    )
    masked_df.select(*docs_df.columns).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rerun_df = predict_languages(spark, str(tmp_path))
    assert collect_sorted_rows(rerun_df.drop("score")) == collect_sorted_rows(
        predictions_df.drop("score")
    )
