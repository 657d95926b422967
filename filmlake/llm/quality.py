"""Quality filtering with two fixed base rules and a learned decision list.

The texts are scanned once to compute their statistics. The decision list is trained on a bounded
sample of labelled documents, then applied to the full corpus as a native Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.llm.corpus import ensure_unique_ids, materialize_and_count
from filmlake.llm.decision_lists import (
    RuleLearningConfig,
    DecisionList,
    learn_decision_list,
)
from filmlake.llm.selection import collect_sample

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MAX_EXAMPLES = 100_000
KEEP_ALL = DecisionList(rules=(), default=True)

#: Rule features besides ``n_words``, as ratios of two ``compute_text_statistics`` columns.
RATIO_FEATURES = {
    "word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "top_word_share": ("n_top_word", "n_words"),
    "letter_word_share": ("n_letter_words", "n_words"),
    "capital_word_share": ("n_capital_words", "n_words"),
}


def learn_quality_rules(
    stats_df: DataFrame,
    labels_df: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    config: RuleLearningConfig = RuleLearningConfig(),
) -> DecisionList:
    """Train a decision list on ``compute_text_statistics`` output and ``doc_id, quality`` labels.

    A ``quality`` of 0 means low quality. The training set is the labelled documents that pass the
    base rules, sampled down to ``max_examples`` by a hash of the id. Null labels, unmatched labels
    and extra columns are ignored. If a document has several labels, the highest is used. Returns
    ``KEEP_ALL`` if the training set is empty.
    """
    features = [column.alias(name) for name, column in _build_feature_columns().items()]
    examples_df, num_examples = materialize_and_count(
        stats_df.filter(_first_failed_base_rule().isNull())
        .select("doc_id", *features)
        .join(_prepare_labels(labels_df), "doc_id")
    )
    sample = collect_sample(
        examples_df, "doc_id", max_examples, num_examples
    ).drop_columns("doc_id")
    return learn_decision_list(sample, "good", config) if sample.num_rows else KEEP_ALL


def apply_quality_rules(stats_df: DataFrame, rules: DecisionList) -> DataFrame:
    """Add ``base_failed``, ``kept`` and the matching ``rule`` to ``compute_text_statistics`` rows.

    A document fails the base rules if it has fewer than ``MIN_WORDS`` words (including null or
    empty text), or if more than ``MAX_REPEAT_PERCENT`` percent of its words are in repeated
    windows. The decision list classifies the rest, and ``rule`` is null where its default applies.
    Rows are evaluated independently. Existing columns are preserved, except that any named like an
    output column are overwritten.
    """
    failed_rule = _first_failed_base_rule()
    features = _build_feature_columns()
    return stats_df.withColumns(
        {
            "base_failed": failed_rule.isNotNull(),
            "kept": failed_rule.isNull() & rules.verdict(features),
            "rule": F.coalesce(failed_rule, rules.reason(features)),
        }
    )


def build_rule_report(classified_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Aggregate ``apply_quality_rules`` output into per-rule metrics for the full corpus.

    Returns one row per matched ``rule`` with its prediction (``kept``), the number of ``documents``
    and ``words`` it covers, and how many of those documents are ``labelled`` and correctly
    classified (``right``). A null ``rule`` represents the default. Labels are prepared as for
    training, but are not sampled.
    """
    predictions_df = classified_df.select("doc_id", "rule", "kept", "n_words")
    return (
        predictions_df.join(_prepare_labels(labels_df), "doc_id", "left")
        .groupBy("rule", "kept")
        .agg(
            F.count("*").alias("documents"),
            F.sum("n_words").alias("words"),
            F.count("good").alias("labelled"),
            F.count_if(F.col("good") == F.col("kept")).alias("right"),
        )
    )


def _prepare_labels(labels_df: DataFrame) -> DataFrame:
    deduplicated_df = ensure_unique_ids(
        labels_df.filter(F.isnotnull("quality")), "doc_id", "quality"
    )
    return deduplicated_df.select(
        "doc_id", F.col("quality").cast("boolean").alias("good")
    )


def _build_feature_columns() -> dict[str, Column]:
    ratios = {
        name: F.try_divide(num, denom) for name, (num, denom) in RATIO_FEATURES.items()
    }
    return {"n_words": F.col("n_words"), **ratios}


def _first_failed_base_rule() -> Column:
    """Return the SQL text of the first base rule a document fails, or null if it passes both."""
    rules = (
        f"n_words < {MIN_WORDS}",
        f"100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words",
    )
    return F.coalesce(*[F.when(F.expr(rule), rule) for rule in rules])
