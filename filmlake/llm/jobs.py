"""Jobs that run the corpus operators on the full tables in a data directory.

Each job returns one compact row per input row, with hashes in place of texts and token ids, so runs
can be compared and audited. Call the operators directly to get the texts, spans and sequences.
"""

from __future__ import annotations

import json
import logging
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.llm.clustering import cluster_vectors
from filmlake.llm.corpus import store, materialize_with_metrics
from filmlake.llm.decision_lists import DecisionList
from filmlake.llm.fingerprints import FINGERPRINT_SIZE, add_fingerprints
from filmlake.llm.hard_negatives import MiningConfig, hard_negatives
from filmlake.llm.language import identify_languages, train_language_model
from filmlake.llm.mentions import IDENTIFIER, MENTION_TYPES
from filmlake.llm.mixing import OTHER, MixtureRecipe, sample_mixture
from filmlake.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from filmlake.llm.neighbours import find_top_k
from filmlake.llm.packing import SEQUENCE_TOKENS, chunk_documents, pack
from filmlake.llm.personal_data import find_personal_data
from filmlake.llm.quality import (
    MAX_EXAMPLES,
    apply_quality_rules,
    learn_quality_rules,
    build_rule_report,
)
from filmlake.llm.substrings import WINDOW_WORDS, remove_repeats
from filmlake.llm.text_statistics import compute_text_statistics
from filmlake.llm.token_files import read_token_files, write_token_files
from filmlake.llm.tokens import tokenize
from filmlake.llm.vectors import quantize
from filmlake.llm.warc import UNKNOWN_DATE, read_warc, write_warc
from filmlake.operators.joins import lookup_join
from filmlake.operators.reshape import collect_ordered_list
from filmlake.sources.scratch import new_scratch_path

__all__ = [
    "archive_pages",
    "cluster_embeddings",
    "encode_documents",
    "fingerprint_documents",
    "group_near_duplicates",
    "judge_documents",
    "mine_hard_negatives",
    "mix_sources",
    "nearest_embeddings",
    "pack_documents",
    "predict_languages",
    "remove_repeated_substrings",
    "report_personal_data",
    "review_quality_rules",
]

log = logging.getLogger(__name__)

# Used when no recipe file is given. Downweights the bulk source in favour of the others.
DEFAULT_RECIPE = MixtureRecipe(
    domains={"bulk": 0.25, "general": 0.35, "curated": 0.4},
    languages={"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.14, OTHER: 0.02},
    sources={
        "bulk": {"src0": 4, OTHER: 1},
        "general": {f"src{number}": 1 for number in range(1, 13)},
        "curated": {
            f"src{number}": 3 if number < 15 else 1 for number in range(13, 20)
        },
    },
)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``pages`` Parquet table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def pack_documents(
    spark: SparkSession,
    data_dir: str,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Pack documents into as few training sequences as possible and return each chunk's position.

    A chunk's partition is packed optimally when ``sequences`` equals ``lower_bound``.
    """
    chunks = chunk_documents(read_table(spark, data_dir), capacity, tokenizer_file)
    checksummed = chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(checksummed, capacity).certified_pieces()


def remove_repeated_substrings(
    spark: SparkSession, data_dir: str, window: int = WINDOW_WORDS
) -> DataFrame:
    """Count the words in each document that duplicate an earlier passage, and hash the rest.

    ``kept_sha256`` is the hash of the remaining words, joined by single spaces.
    """
    deduplicated = remove_repeats(read_table(spark, data_dir), window)
    normalized_text = F.trim(F.regexp_replace("text", r"\s(?:\s+|(?<! ))", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def encode_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write all token ids to Huffman-coded files, then read them back and return checksums."""
    path = output_dir or new_scratch_path(spark, "tokens")
    write_token_files(read_table(spark, data_dir), path, tokenizer_file)
    return (
        read_token_files(spark, path)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 10, query_every: int = 100
) -> DataFrame:
    """Find the exact top ``k`` by inner product for each id divisible by ``query_every``."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"))
    return find_top_k(vectors.filter(F.col("vec_id") % query_every == 0), vectors, k)


def report_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the counts and spans of personal data (PII) in each document.

    ``spans`` lists ``kind:start:end`` ordered by kind and start. ``base_sha256`` hashes that list
    without the discovered identifiers, so it does not depend on other documents.
    """
    docs = read_table(spark, data_dir)
    kind = F.col("kind")
    base_kinds = [name for name in MENTION_TYPES if name != IDENTIFIER]

    def format_spans(condition: Column) -> Column:
        span = F.when(condition, F.concat_ws(":", "kind", "start", "end"))
        sort_key = F.struct(F.array_position(F.lit(list(MENTION_TYPES)), kind), "start")
        return F.array_join(collect_ordered_list(span, sort_key), ",")

    doc_ids = docs.select("doc_id").dropna().distinct()
    return (
        doc_ids.join(find_personal_data(docs), "doc_id", "left")
        .groupBy("doc_id")
        .agg(
            *[F.count_if(kind == name).alias(f"n_{name}") for name in base_kinds],
            F.sha2(format_spans(kind.isin(base_kinds)), 256).alias("base_sha256"),
            format_spans(kind.isNotNull()).alias("spans"),
        )
    )


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = read_table(spark, data_dir).select(
        "doc_id", "text", "lang", is_held_out.alias("held_out")
    )
    model = train_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def archive_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    date: str = UNKNOWN_DATE,
) -> DataFrame:
    """Write pages to WARC files, with duplicate payloads as revisits, and read back a summary."""
    path = output_dir or new_scratch_path(spark, "archive")
    write_warc(read_table(spark, data_dir, "pages"), path, date=date)
    output_cols = ["page_id", "payload_bytes", "payload_digest", "record_type"]
    records = store(
        read_warc(spark, path).select(*output_cols, "record_id", "refers_to_record")
    )
    is_revisit = F.col("record_type") == "revisit"
    responses = records.filter(~is_revisit)
    page_lookup = responses.select("record_id", "page_id").toDF(
        "refers_to_record", "refers_to"
    )
    revisits = lookup_join(
        records.filter(is_revisit), page_lookup, "refers_to_record", "left"
    )
    return revisits.unionByName(responses, allowMissingColumns=True).select(
        *output_cols, "refers_to"
    )


def mix_sources(
    spark: SparkSession,
    data_dir: str,
    share: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
    recipe_file: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Sample a mixture by the recipe's weights, with a budget of ``share`` times the corpus tokens.

    ``recipe_file`` contains a JSON object with ``domains``, ``languages`` and ``sources``.
    """
    recipe = (
        MixtureRecipe(**json.loads(Path(recipe_file).read_text()))
        if recipe_file
        else DEFAULT_RECIPE
    )
    token_counts, total_tokens = count_tokens(
        read_table(spark, data_dir), tokenizer_file
    )
    return sample_mixture(
        token_counts, recipe, int(share * total_tokens), max_epochs, seed
    )


def count_tokens(
    docs: DataFrame, tokenizer_file: str | None = None
) -> tuple[DataFrame, int]:
    """Return materialized ``doc_id, lang, source, n_tokens`` rows and the total token count."""
    token_counts = tokenize(
        docs, tokenizer_file, keep=["doc_id", "lang", "source"]
    ).drop("ids")
    materialized, metrics = materialize_with_metrics(
        token_counts, tokens=F.zeroifnull(F.sum("n_tokens"))
    )
    return materialized, metrics["tokens"]


def group_near_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Group documents by 5-word shingle similarity, and keep the first in each group."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir), SimilarityConfig(threshold)
    )


def fingerprint_documents(
    spark: SparkSession, data_dir: str, size: int = FINGERPRINT_SIZE
) -> DataFrame:
    """Compute the Lempel-Ziv phrase fingerprint of each document."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    return add_fingerprints(docs, size, fingerprint="text").drop("text")


def mine_hard_negatives(
    spark: SparkSession,
    data_dir: str,
    anchor_every: int = 100,
    positives: int = 5,
    negatives: int = 5,
    lowest_percent: int = 80,
    highest_percent: int = 100,
) -> DataFrame:
    """Find rows with a different label that are nearly as similar to an anchor as its positives."""
    config = MiningConfig(positives, negatives, lowest_percent, highest_percent)
    return build_training_triplets(
        read_table(spark, data_dir, "embeddings"), anchor_every, config
    )


def build_training_triplets(
    embeddings: DataFrame,
    anchor_every: int = 100,
    config: MiningConfig = MiningConfig(),
    scale: int = 256,
) -> DataFrame:
    """Run ``hard_negatives`` for each labelled embedding with an id divisible by ``anchor_every``."""
    vectors = quantize(embeddings.filter(F.isnotnull("label")), scale, keep=["label"])
    return hard_negatives(
        vectors.filter(F.col("vec_id") % anchor_every == 0), vectors, config
    )


def cluster_embeddings(
    spark: SparkSession,
    data_dir: str,
    clusters: int = 40,
    iterations: int = 5,
    seed: int = 2,
    components: int = 64,
    scale: int = 256,
) -> DataFrame:
    """Cluster the embeddings that have ``components`` dimensions, and report the inertia.

    ``cluster_inertia`` and ``inertia`` are the sums of squared distances per cluster and overall.
    ``centroid_sha256`` is the hash of the centroid's components, joined by commas.
    """
    embeddings = read_table(spark, data_dir, "embeddings").filter(
        F.size("embedding") == components
    )
    clustering = cluster_vectors(
        quantize(embeddings, scale), clusters, iterations, seed
    )
    cluster_stats = clustering.clusters.select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        F.lit(clustering.clusters.agg(F.sum("inertia")).first()[0])
        .cast("long")
        .alias("inertia"),
        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"),
    )
    # Safe to broadcast: there is one row per cluster, and the number of clusters is bounded.
    joined = clustering.members.join(F.broadcast(cluster_stats), "cluster")
    return joined.select(*clustering.members.columns, *cluster_stats.columns[1:])


def judge_documents(
    spark: SparkSession,
    data_dir: str,
    max_examples: int = MAX_EXAMPLES,
    rules_file: str | None = None,
    new_rules_file: str | None = None,
) -> DataFrame:
    """Compute text statistics and keep or reject each document by fixed and learned quality rules.

    Rules are learned from at most ``max_examples`` labelled documents and logged as SQL. They are
    saved as JSON to ``new_rules_file``, if given, which must not already exist. Pass a saved file
    as ``rules_file`` to apply its rules instead, in which case no labels are needed.
    """
    if new_rules_file and Path(new_rules_file).exists():
        raise FileExistsError(new_rules_file)
    statistics = compute_text_statistics(read_table(spark, data_dir))
    if rules_file:
        rules = DecisionList.from_json(Path(rules_file).read_text())
    else:
        statistics = store(statistics)
        rules = learn_quality_rules(
            statistics, read_table(spark, data_dir, "labels"), max_examples
        )
    log.info("documents that pass the fixed rules are kept by\n%s", rules)
    if new_rules_file:
        Path(new_rules_file).write_text(rules.to_json())
    return apply_quality_rules(statistics, rules)


def review_quality_rules(
    spark: SparkSession,
    data_dir: str,
    max_examples: int = MAX_EXAMPLES,
    rules_file: str | None = None,
) -> DataFrame:
    """Report each quality rule's document count, word count and accuracy against the labels.

    Without a ``rules_file``, the rules are learned here, so the evaluation includes training data.
    """
    classified = judge_documents(spark, data_dir, max_examples, rules_file)
    return build_rule_report(classified, read_table(spark, data_dir, "labels"))
