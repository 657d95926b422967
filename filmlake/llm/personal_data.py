"""Personal data (PII) detection by pattern bootstrapping, using only DataFrame operations.

Email addresses, IP addresses, card numbers and phone numbers are the seeds. Their surrounding words
are lexical patterns, which form a bipartite graph with the instances that fill their slots. Scoring
alternates between patterns, based on their known instances, and instances, based on their trusted
patterns. This discovers identifiers in any other format, such as account numbers and user names,
that appear in the same contexts as personal data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmlake.llm.bloom import apply_bloom_filter
from filmlake.llm.corpus import store, materialize_and_count, select_texts
from filmlake.llm.mentions import IDENTIFIER, extract_phrases, find_mentions
from filmlake.llm.selection import broadcast_if_small
from filmlake.operators.joins import lookup_join

_PATTERN_KEY = ["phrase", "side"]
_NUMBERS_PER_SPAN = 8


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds and weights for accepting patterns and instances."""

    #: Known instances required to trust a pattern; distinct, so duplicate texts add no support.
    min_support: int = 3
    min_confidence: float = 0.6
    #: Penalty weights for an unknown identifier and for an ordinary word in a pattern's slot.
    unknown_weight: float = 0.1
    ordinary_weight: float = 0.5
    #: Minimum fraction of an identifier's mentions that a single trusted pattern must cover.
    min_share: float = 0.1
    #: Maximum number of expansion steps from the seeds, which limits semantic drift.
    iterations: int = 4

    def confidence(self, known: Column, unknown: Column, ordinary: Column) -> Column:
        """Return the smoothed precision of a pattern."""
        return known / (
            known + self.unknown_weight * unknown + self.ordinary_weight * ordinary + 1
        )


def find_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return one row per span: ``doc_id, kind, start, end, start_byte, end_byte, confidence``.

    ``kind`` is ``email``, ``ip``, ``card`` or ``phone``, which may overlap each other, or
    ``identifier`` for bootstrapped values. Offsets are zero-based and end-exclusive. A null or empty
    text has no spans, and long texts are scanned in full, in linear time. Rows with a null
    ``doc_id`` are dropped, rows are deduplicated by ``doc_id``, other columns are ignored, and empty
    input returns no rows.
    """
    texts = select_texts(docs)
    mentions = store(find_mentions(texts))
    is_seed = F.col("kind") != IDENTIFIER
    known_instances = _expand_seed_instances(
        _build_pattern_graph(mentions, texts, config), config
    )
    seeds = mentions.filter(is_seed).withColumn("confidence", F.lit(1.0))
    discovered = lookup_join(mentions.filter(~is_seed), known_instances, "value")
    return seeds.unionByName(discovered).drop("value", "patterns")


def redact(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Replace each span in the ``text`` of ``docs`` (one row per id) with a ``<KIND>`` placeholder.

    Overlapping spans merge into one placeholder with the first span's kind. Texts without spans are
    unchanged.
    """
    spans, span_count = materialize_and_count(
        spans.select("doc_id", "kind", "start_byte", "end_byte")
    )
    preceding_window = (
        Window.partitionBy("doc_id")
        .orderBy("start_byte", F.desc("end_byte"), "kind")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_end = F.zeroifnull(F.max("end_byte").over(preceding_window))
    replacement = F.when(
        F.col("resume") <= F.col("start_byte"), F.struct("start_byte", "resume", "kind")
    )
    edit = F.struct(
        F.sort_array(F.collect_list(replacement)).alias("steps"),
        F.max("end_byte").alias("tail"),
    )
    edits = (
        spans.withColumn("resume", previous_end)
        .groupBy("doc_id")
        .agg(edit.alias("_edit"))
    )

    def apply_edits(text_bytes: Column) -> Column:
        def render_segment(step: Column) -> Column:
            prefix = F.substring(
                text_bytes, step["resume"] + 1, step["start_byte"] - step["resume"]
            )
            return F.concat(
                prefix.cast("string"), F.lit("<"), F.upper(step["kind"]), F.lit(">")
            )

        tail = F.substring(
            text_bytes, F.col("_edit.tail") + 1, F.length(text_bytes)
        ).cast("string")
        return F.concat(
            F.array_join(F.transform("_edit.steps", render_segment), ""), tail
        )

    # Bind the bytes to a lambda variable once, so slicing does not rescan the text for every span.
    redacted_text = F.transform(F.array(F.col("text").cast("binary")), apply_edits)[0]
    return (
        docs.drop("_edit")
        .join(
            broadcast_if_small(edits, _NUMBERS_PER_SPAN * span_count), "doc_id", "left"
        )
        .withColumn(
            "text", F.when(F.isnull("_edit"), F.col("text")).otherwise(redacted_text)
        )
        .drop("_edit")
    )


def _build_pattern_graph(
    mentions: DataFrame, texts: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Build the instance-pattern edges, keeping only patterns that could become trusted."""
    edges = store(
        mentions.select("value", "kind", F.inline("patterns"))
        .groupBy(*_PATTERN_KEY, "value")
        .agg(
            F.count("*").alias("uses"),
            F.bool_or(F.col("kind") != IDENTIFIER).alias("is_seed"),
        )
    )
    patterns, pattern_count = materialize_and_count(
        edges.groupBy(*_PATTERN_KEY)
        .agg(F.count("*").alias("instances"), F.sum("uses").alias("filled"))
        .filter(F.col("instances") >= config.min_support)
    )
    # Every other occurrence of a pattern's phrase has an ordinary word in its slot.
    phrases = apply_bloom_filter(
        extract_phrases(texts), patterns, "phrase", pattern_count
    )
    ordinary_count = F.greatest(F.col("count") - F.col("filled"), F.lit(0))
    max_confidence = config.confidence(F.col("instances"), F.lit(0), F.col("ordinary"))
    candidate_patterns = (
        patterns.join(phrases.groupBy("phrase").count().hint("merge"), "phrase")
        .select(*_PATTERN_KEY, "instances", ordinary_count.alias("ordinary"))
        .filter(max_confidence >= config.min_confidence)
    )
    mention_counts = mentions.groupBy("value").agg(F.count("*").alias("mentions"))
    return store(
        lookup_join(
            lookup_join(edges, candidate_patterns, _PATTERN_KEY),
            mention_counts,
            "value",
        )
    )


def _expand_seed_instances(graph: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Return ``value, confidence`` for the graph's seeds and all instances bootstrapped from them."""
    seeds = graph.filter("is_seed").select("value", F.lit(1.0).alias("confidence"))
    frequent_edges = graph.filter(F.col("uses") >= config.min_share * F.col("mentions"))
    confidence = config.confidence(
        F.sum("confidence"), F.col("instances") - F.count("*"), F.col("ordinary")
    )
    known_instances, known_count = materialize_and_count(seeds.distinct())
    previous_count = 0
    for _ in range(config.iterations):
        if known_count == previous_count:
            break
        trusted_patterns = (
            lookup_join(graph, known_instances, "value")
            .groupBy(*_PATTERN_KEY, "instances", "ordinary")
            .agg(confidence.alias("confidence"), F.count("*").alias("support"))
            .filter(F.col("support") >= config.min_support)
            .filter(F.col("confidence") >= config.min_confidence)
        )
        matches = lookup_join(
            frequent_edges,
            trusted_patterns.select(*_PATTERN_KEY, "confidence"),
            _PATTERN_KEY,
        )
        by_value = seeds.unionByName(matches.select("value", "confidence")).groupBy(
            "value"
        )
        previous_count = known_count
        known_instances, known_count = materialize_and_count(
            by_value.agg(F.max("confidence").alias("confidence"))
        )
    return known_instances
