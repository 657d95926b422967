"""Tests for text statistics against reference counts, and for held-out accuracy of learned rules."""

import json
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from filmlake.llm.corpus import store
from filmlake.llm.decision_lists import DecisionList, learn_decision_list
from filmlake.llm.jobs import judge_documents, read_table, review_quality_rules
from filmlake.llm.quality import (
    KEEP_ALL,
    apply_quality_rules,
    learn_quality_rules,
    build_rule_report,
)
from filmlake.llm.text_statistics import compute_text_statistics
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    random_text,
    run_reference_sql,
    add_dirty_data,
    words_of,
)
from tests.support import assert_same_rows, get_executed_plan, collect_sorted_rows


def reference_quality_counts(text):
    words = words_of(text)
    lines = [line for line in text.split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(lines),
        len(set(words)),
        max(Counter(words).values(), default=0),
        sum(any(map(str.isalpha, word)) for word in words),
        sum(map(str.isupper, words)),
    )


def labels(spark, rows):
    return create_df(spark, rows, "doc_id long, quality int")


def test_statistics_match_reference_counts_on_edge_cases(spark):
    rng = random.Random(1)
    fragments = [
        "a ",
        "a ",
        "a ",
        "a\n",
        "B ",
        "\n",
        "\r\n",
        " \n",
        "é|",
        "<😀> ",
        "\xa0",
        "\x0b",
        "7 ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(500)]
    texts += [
        *EDGE_CASE_TEXTS,
        *["a " * n for n in (4, 4, 7, 8, 8, 9)],
        random_text(1, 8),
        random_text(1, 8),
    ]
    texts += [f"{random_text(2, 9)} {random_text(3, 90_000)} {random_text(2, 9)}"]
    docs = add_dirty_data(documents(spark, texts), "n_words", "kept", "rule")
    expected = [
        (doc_id, *reference_quality_counts(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    assert (
        expected[-1][5] == 18
        and collect_sorted_rows(compute_text_statistics(docs)) == expected
    )
    assert collect_sorted_rows(compute_text_statistics(documents(spark, [None]))) == [
        (0, *reference_quality_counts(""))
    ]


def test_base_rules_at_threshold_boundaries(spark):
    repetitive_texts = [
        f"{random_text(1, 15)} {random_text(2, num_words)} {random_text(1, 15)}"
        for num_words in (70, 69)
    ]
    statistics = compute_text_statistics(
        documents(
            spark, [None, random_text(1, 19), random_text(1, 20), *repetitive_texts]
        )
    )
    classified_df = apply_quality_rules(
        statistics.withColumn("kept", F.lit("clash")), KEEP_ALL
    )
    assert collect_sorted_rows(
        classified_df.select("doc_id", "base_failed", "kept", "rule")
    ) == [
        (0, True, False, "n_words < 20"),
        (1, True, False, "n_words < 20"),
        (2, False, True, None),
        (3, False, True, None),
        (4, True, False, "100 * n_repeat_words > 30 * n_words"),
    ]


def test_recovers_ground_truth_rules_from_noisy_labels(spark):
    rng = np.random.default_rng(1)
    x, y, z, noise = rng.random((4, 6000))
    true_labels = np.select(
        [(x > 0.7) & (y <= 0.4), z > 0.75], ["rare", "some"], "most"
    )
    noisy_labels = np.where(
        rng.random(6000) < 0.1, rng.choice(["rare", "some", "most"], 6000), true_labels
    )
    table = pa.table(
        {
            "x": x,
            "y": y,
            "z": z,
            "noise": noise,
            "told": noisy_labels,
            "truth": true_labels,
        }
    )
    model = learn_decision_list(table.drop_columns("truth")[:4000], "told")

    rule_conditions = [
        {(c.feature, c.above) for c in rule.conditions} for rule in model.rules
    ]
    assert (
        rule_conditions == [{("x", True), ("y", False)}, {("z", True)}]
        and model.default == "most"
    )
    prediction = model.verdict({name: F.col(name) for name in table.column_names})
    test_df = spark.createDataFrame(table[4000:])
    assert test_df.filter(prediction != F.col("truth")).count() < 20
    assert test_df.filter(prediction != F.expr(str(model))).isEmpty()
    assert DecisionList.from_json(model.to_json()) == model


def test_learns_no_rules_from_random_labels():
    rng = np.random.default_rng(2)
    table = pa.table(
        {"x": rng.random(3000), "same": [1] * 3000, "good": rng.random(3000) > 0.1}
    )
    assert (
        learn_decision_list(table, "good")
        == learn_decision_list(table[:1], "good")
        == KEEP_ALL
    )


def test_learns_rules_from_dirty_labels_with_limited_sample_size(spark):
    texts = [
        random_text(n, 30).upper() if n % 4 == 0 else random_text(n, 30)
        for n in range(200)
    ] + [None]
    statistics = store(compute_text_statistics(documents(spark, texts)))
    label_rows = [(n, n % 4) for n in range(150)] + [
        (1, 0),
        (150, None),
        (200, 1),
        (999, 0),
    ]
    model = learn_quality_rules(
        statistics, add_dirty_data(labels(spark, label_rows), "kept", "n_words"), 80
    )
    (rule,) = model.rules
    assert (
        str(rule) == "capital_word_share > 0.5" and 10 < rule.right == rule.covered < 30
    )
    filtered_df = apply_quality_rules(statistics, model).filter("kept")
    assert collect_sorted_rows(filtered_df.select("doc_id")) == [
        (n,) for n in range(200) if n % 4
    ]
    assert "Arrow" not in get_executed_plan(filtered_df)


@pytest.mark.parametrize("texts", [[], [random_text(1, 30)]])
def test_only_base_rules_apply_without_labels(spark, texts):
    statistics = compute_text_statistics(documents(spark, texts))
    model = learn_quality_rules(statistics, labels(spark, []))
    assert apply_quality_rules(statistics, model).filter("kept").count() == len(texts)


def test_learned_rules_outperform_base_rules_on_held_out_documents(spark, sample):
    statistics = store(compute_text_statistics(read_table(spark, sample)))
    labels_df = read_table(spark, sample, "labels")
    is_held_out = F.col("doc_id") % 3 == 1
    classified_df = apply_quality_rules(
        statistics, learn_quality_rules(statistics, labels_df.filter(~is_held_out))
    )
    test_df = classified_df.join(labels_df.filter(is_held_out), "doc_id").select(
        "quality", "kept", "base_failed"
    )
    is_good, is_kept, base_failed = np.array(collect_sorted_rows(test_df), bool).T
    assert (is_kept == is_good).mean() >= 0.95 > (base_failed != is_good).mean()
    assert is_kept[is_good & ~base_failed].all()


def test_job_base_metrics_match_reference_sql(spark, sample):
    expected = run_reference_sql(sample, "base_quality")
    assert_same_rows(
        judge_documents(spark, sample).select(expected.column_names), expected
    )


def test_saved_rules_apply_to_unlabelled_corpus(spark, sample, tmp_path):
    rules_path = str(tmp_path / "rules.json")
    classified_df = judge_documents(spark, sample, new_rules_file=rules_path)
    assert classified_df.filter("NOT kept AND NOT base_failed").count()
    read_table(spark, sample).write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(
        judge_documents(spark, str(tmp_path), rules_file=rules_path), classified_df
    )
    report = review_quality_rules(spark, sample, rules_file=rules_path)
    assert_same_rows(
        report.select("rule", "documents"), classified_df.groupBy("rule").count()
    )
    with pytest.raises(FileExistsError):
        judge_documents(spark, sample, new_rules_file=rules_path)


def build_single_rule_model(*features):
    conditions = [
        {"feature": name, "above": True, "threshold": 0.5} for name in features
    ]
    rule = {"conditions": conditions, "outcome": False}
    return DecisionList.from_json(json.dumps({"rules": [rule], "default": True}))


def test_reports_custom_rule_against_dirty_labels(spark):
    texts = [
        None,
        "too short",
        random_text(1, 30).upper(),
        random_text(2, 40).upper(),
        random_text(3, 50),
    ]
    statistics = store(compute_text_statistics(documents(spark, texts)))
    classified_df = apply_quality_rules(
        statistics, build_single_rule_model("capital_word_share")
    )
    labels_df = labels(spark, [(0, 0), (1, None), (2, 0), (3, 0), (3, 1), (99, 1)])
    report = build_rule_report(
        classified_df.withColumn("good", F.lit(0)),
        add_dirty_data(labels_df, "rule", "kept"),
    )
    assert set(collect_sorted_rows(report)) == {
        ("n_words < 20", False, 2, 2, 1, 1),
        ("capital_word_share > 0.5", False, 2, 70, 2, 1),
        (None, True, 1, 50, 0, 0),
    }
    assert build_rule_report(classified_df.limit(0), labels_df).isEmpty()
    with pytest.raises(ValueError, match="capitals"):
        apply_quality_rules(statistics, build_single_rule_model("capitals"))
    with pytest.raises(ValueError, match="condition"):
        build_single_rule_model()
