"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the output of the previous stage, and the data directory. All but the
last return only ``COLUMNS``. Every stage drops rows with a null ``doc_id``, deduplicates on
``doc_id``, processes texts without truncation, and returns no rows for empty input.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.llm.corpus import ensure_unique_ids, store, mark_ids_unique
from filmlake.llm.jobs import DEFAULT_RECIPE, count_tokens, read_table
from filmlake.llm.language import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from filmlake.llm.mixing import MixtureRecipe, sample_mixture
from filmlake.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from filmlake.llm.packing import chunk_documents, pack
from filmlake.llm.personal_data import find_personal_data, redact
from filmlake.llm.selection import filter_documents_by_id

log = logging.getLogger(__name__)

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MIN_LANGUAGE_PURITY = 0.55
NEAR_DUPLICATE_CONFIG = SimilarityConfig(threshold=0.8, shingle_words=5)
MIXTURE_TOKEN_FRACTION = 0.75


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Filter to documents written mostly in one known language, and fill in a missing ``lang``.

    Null texts, texts without letters and evenly mixed-language texts are dropped. A text is kept
    even if its language variant is ambiguous. Without a ``model``, one is trained on the labelled
    documents. If there are none, a warning is logged and every text containing a letter is kept.
    """
    docs = ensure_unique_ids(docs, *COLUMNS)
    model = model or train_language_model(docs)
    if not model.languages:
        log.warning(
            "languages are not checked: no document has a label, and no model was given"
        )
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    accepted = identify_languages(docs, model).filter(
        F.col("purity") >= MIN_LANGUAGE_PURITY
    )
    return accepted.withColumn("lang", F.coalesce("lang", "lang_pred")).select(COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate group. Texts without words are always kept."""
    docs = ensure_unique_ids(docs, *COLUMNS)
    return filter_documents_by_id(
        docs, find_near_duplicate_groups(docs, NEAR_DUPLICATE_CONFIG).filter("kept")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. Null texts stay null."""
    docs = ensure_unique_ids(docs, *COLUMNS)
    redacted = redact(docs, find_personal_data(docs))
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def mix_to_target_weights(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    recipe: MixtureRecipe = DEFAULT_RECIPE,
) -> DataFrame:
    """Sample ``MIXTURE_TOKEN_FRACTION`` of the tokens, matching recipe weights as sources allow.

    Sampling is without replacement, and a document that crosses a token budget is not truncated.
    A null language or source maps to the recipe's ``other``.
    """
    docs = ensure_unique_ids(docs, *COLUMNS)
    token_counts, total_tokens = count_tokens(docs)
    sampled = sample_mixture(
        mark_ids_unique(token_counts),
        recipe,
        int(MIXTURE_TOKEN_FRACTION * total_tokens),
        max_epochs=1,
    )
    return filter_documents_by_id(docs, sampled)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids``, ``sequence_id`` and ``offset``.

    A null or empty text yields a single-token chunk. ``assemble_sequences`` concatenates chunks.
    """
    return pack(chunk_documents(docs)).pieces


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("mixing", mix_to_target_weights),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    model: LanguageModel | None = None,
    recipe: MixtureRecipe = DEFAULT_RECIPE,
) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    stage_options = {"language_id": {"model": model}, "mixing": {"recipe": recipe}}
    docs = ensure_unique_ids(read_table(spark, sf_dir), *COLUMNS)
    for name, stage in STAGES:
        # No stage introduces duplicates, so the id uniqueness check can be skipped.
        docs = store(
            stage(spark, mark_ids_unique(docs), sf_dir, **stage_options.get(name, {}))
        )
    return docs
