"""Resolution of company name aliases from the three platforms to canonical studios."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filmlake.functions.films import classify_studio_tier
from filmlake.functions.text import folded_words, trimmed
from filmlake.operators.dedup import keep_first
from filmlake.operators.graphs import connected_components
from filmlake.operators.joins import bloom_prefilter, lookup_join, build_surrogate_key
from filmlake.operators.sizing import gathering, sized_tasks, estimate_num_partitions
from filmlake.plans.cleaning import union_sources_by_role
from filmlake.sources.inputs import read_sources
from filmlake.sources.scratch import materialize, materialize_and_measure

# Legal entity suffixes stripped from the end of company names.
LEGAL_SUFFIXES = (
    "ag co corp corporation gmbh inc incorporated limited llc ltd plc".split()
)

# Short names that differ by one letter are more likely to be distinct companies, so the frequency
# ratio required for a typo is multiplied by a penalty for each character below this length.
_MIN_UNPENALIZED_LENGTH = 8
_ODDS_PER_MISSING_CHARACTER = 4
# A form with a deletion, insertion or transposition must be this many times rarer than the correct one.
_TYPO_ODDS = 2
# A substitution often produces a plausible name, so it requires a higher ratio.
_SUBSTITUTION_ODDS = 10
# Variants are partitioned by the characters at these positions, in tenths of their length.
_PARTITION_POSITION_TENTHS = (1, 2, 4, 7)


def _normalize_name(name: str) -> Column:
    """Normalize case and strip accents, punctuation and legal suffixes; keep the original if empty."""
    normalized = F.regexp_replace(
        folded_words(name), rf"(?: (?:{'|'.join(LEGAL_SUFFIXES)})\b)++\z", ""
    )
    return F.coalesce(F.nullif(normalized, F.lit("")), name)


def _delete_char_at(place: Column) -> Column:
    return F.overlay("form", F.lit(""), place, F.lit(1))


def _partition_positions(length: Column) -> list[Column]:
    return [
        (length * tenths / 10).cast("int") + 1 for tenths in _PARTITION_POSITION_TENTHS
    ]


def _generate_deletion_variants(forms: DataFrame, num_partitions: int) -> DataFrame:
    """Generate each form and its deletion variant at each ``place``, co-locating equal variants.

    Deleting any character between two partition positions gives the same ``route``. A form is
    therefore shuffled once per segment regardless of its length, and exploded after the shuffle.
    """
    length, last = F.length("form"), F.col("last")
    bounds = [F.lit(0), *_partition_positions(length - 1), length, length + 1]
    segments = [
        F.struct((prev_end + 1).alias("first"), end.alias("last"))
        for prev_end, end in pairwise(bounds)
    ]
    # Names containing different digits are never treated as typos of each other.
    digits = F.regexp_replace("form", r"\P{N}+", "")
    text = F.col("text")
    sampled_chars = [
        F.substring(text, pos, 1) for pos in _partition_positions(F.length(text))
    ]
    partition_key = F.pmod(
        F.hash("digits", F.length(text), *sampled_chars), 16 * num_partitions
    )
    return (
        forms.withColumn("digits", digits)
        .select("*", F.inline(F.array(*segments)))
        .filter(F.col("first") <= last)
        .withColumn("text", _delete_char_at(last))
        .select(
            "form", "mentions", "digits", "first", last, partition_key.alias("route")
        )
        .repartition(num_partitions, "route")
        .withColumn("place", F.explode(F.sequence("first", last)))
        .withColumn("variant", F.xxhash64("digits", _delete_char_at(F.col("place"))))
    )


def _find_typo_edges(forms: DataFrame, num_partitions: int) -> DataFrame:
    """Return ``src, dst`` edges from each form to more frequent forms that are one typo away.

    Two forms are one typo apart if they are equal after deleting a character from one, or from both
    at the same or adjacent positions. Only the most frequent form of each deletion variant is a
    candidate, which avoids a pairwise self-join.
    """
    form, position = F.col("form"), F.col("place")
    candidate = F.when(F.col("mentions") > 1, F.struct("mentions", "form", "place"))
    best_candidate = F.max(candidate).over(Window.partitionBy("variant", "route"))

    best_form = F.col("best.form")
    form_chars, best_chars = (
        F.sort_array(F.split(text, "")) for text in (form, best_form)
    )
    position_gap = F.abs(position - F.col("best.place"))
    min_ratio = (
        F.when(F.length(form) != F.length(best_form), _TYPO_ODDS)
        .when((position_gap <= 2) & (form_chars == best_chars), _TYPO_ODDS)
        .when(F.levenshtein(form, best_form, 1) == 1, _SUBSTITUTION_ODDS)
    )
    missing_chars = F.greatest(_MIN_UNPENALIZED_LENGTH - F.length(form), F.lit(0))
    min_ratio *= F.pow(F.lit(_ODDS_PER_MISSING_CHARACTER), missing_chars)
    return (
        _generate_deletion_variants(forms, num_partitions)
        .withColumn("best", best_candidate)
        .filter(
            (form != best_form)
            & (F.col("best.mentions") >= min_ratio * F.col("mentions"))
        )
        .select(form.alias("src"), best_form.alias("dst"), "best.mentions")
    )


def _find_dropped_word_edges(forms: DataFrame) -> DataFrame:
    """Return ``src, dst`` edges from each form to a more frequent form with one extra word.

    The longer form must have at least two thirds of the mentions of all forms that shorten to the
    same words. Words containing digits are never dropped. The first word of a two-word name tends
    to be the distinctive one, so it is dropped only if it is "the".
    """
    words = F.col("words")

    def hash_without_word(word: Column, place: Column) -> Column:
        is_droppable = ~word.rlike(r"\p{N}") & (
            (place > 0) | (F.size(words) > 2) | (word == "the")
        )
        remaining_words = F.array_join(
            F.filter(words, lambda _, index: index != place), " "
        )
        return F.when(is_droppable, F.xxhash64(remaining_words))

    full_forms = forms.withColumn("stem", F.xxhash64("form"))
    shortened_forms = (
        forms.withColumn("words", F.split("form", " "))
        .select(
            "form",
            "mentions",
            F.explode(F.transform(words, hash_without_word)).alias("stem"),
        )
        .filter(F.isnotnull("stem"))
    )
    # Most stems match no existing form, so filter them out before the shuffle.
    dominant_forms = (
        bloom_prefilter(shortened_forms, full_forms, "stem")
        .groupBy("stem")
        .agg(
            F.max(F.struct("mentions", "form")).alias("best"),
            F.sum("mentions").alias("all"),
        )
        .filter(3 * F.col("best.mentions") >= 2 * F.col("all"))
    )
    matched = full_forms.join(dominant_forms.hint("merge"), "stem")
    edges = matched.filter(F.col("best.mentions") > F.col("mentions"))
    return edges.select("form", "best.form", "best.mentions").toDF(
        "src", "dst", "mentions"
    )


def _with_company_key(spellings: DataFrame) -> DataFrame:
    """Add each spelling's normalized ``form``, ``company`` key and ``is_derived`` flag."""
    spellings = materialize(spellings.withColumn("form", _normalize_name("spelling")))
    forms, metrics = materialize_and_measure(
        spellings.groupBy("form").agg(F.sum("mentions").alias("mentions")),
        variants=F.sum(F.length("form") + 1),
    )
    num_partitions = estimate_num_partitions(
        forms.sparkSession, metrics["variants"] or 0
    )
    edges = _find_typo_edges(forms, num_partitions).union(
        _find_dropped_word_edges(forms)
    )
    # Keep at most one outgoing edge per form, so an ambiguous form cannot merge two companies.
    parent_edges = materialize(
        keep_first(edges, ["src"], F.struct(-F.col("mentions"), "dst"))
    )
    derived_forms = parent_edges.select(
        F.col("src").alias("form"), F.lit(True).alias("is_derived")
    )
    companies = (
        connected_components(parent_edges)
        .toDF("form", "company")
        .join(derived_forms, "form", "left")
    )
    members = lookup_join(spellings, companies, "form", "left")
    members = members.withColumn("company", F.coalesce("company", "form"))
    company_key = build_surrogate_key(
        forms.select(F.col("form").alias("company")), "company"
    )
    return materialize(members.withColumn("company", company_key))


def _count_company_films(credits: DataFrame, members: DataFrame) -> DataFrame:
    """Return ``company, films``: the distinct film count across all of a company's spellings."""
    join_key = build_surrogate_key(members, "spelling").alias("key")
    company_credits = lookup_join(
        credits.select(join_key, "id"), members.select(join_key, "company"), "key"
    )
    return company_credits.groupBy("company").agg(F.count_distinct("id").alias("films"))


def _with_company_totals(members: DataFrame, films: DataFrame) -> DataFrame:
    """Add each company's canonical spelling (``usual``) and its totals.

    The totals are ``spellings``, ``studio_mentions`` and ``films``. The spellings are shuffled only
    once, unless a company has too many of them for a single task.
    """
    sort_key = F.struct(
        F.isnotnull("is_derived"), -F.col("mentions"), "spelling", "form"
    )
    aggregations = {
        "usual": F.min(sort_key),
        "spellings": F.count("*"),
        "studio_mentions": F.sum("mentions"),
    }
    if colocate := gathering([(members, F.col("company"))]):
        company_window = Window.partitionBy("company")
        window_cols = {
            name: agg.over(company_window) for name, agg in aggregations.items()
        }
        return (
            colocate(members, "company")
            .withColumns(window_cols)
            .join(films, "company", "left")
        )
    totals = members.groupBy("company").agg(
        *[agg.alias(name) for name, agg in aggregations.items()]
    )
    return lookup_join(members, totals.join(films, "company", "left"), "company")


def resolve_aliases(mentions: DataFrame) -> DataFrame:
    """Cluster the names in ``studio, id`` rows into companies. ``id`` may be null."""
    valid_mentions = mentions.select(trimmed("studio").alias("spelling"), "id").dropna(
        subset="spelling"
    )
    members = _with_company_key(
        valid_mentions.groupBy("spelling").agg(F.count("*").alias("mentions"))
    )
    with sized_tasks(mentions):
        film_counts = materialize(
            _count_company_films(valid_mentions.filter(F.isnotnull("id")), members)
        )

    word_arrays = [F.split(form, " ") for form in ("form", "usual.form")]
    differs_by = (
        F.when(F.col("spelling") == F.col("usual.spelling"), "nothing")
        .when(F.col("form") == F.col("usual.form"), "style")
        .when(F.size(F.array_except(*word_arrays)) == 0, "dropped_word")
        .otherwise("typo")
    )
    return _with_company_totals(members, film_counts).select(
        "spelling",
        F.col("usual.spelling").alias("studio"),
        differs_by.alias("differs_by"),
        "mentions",
        "spellings",
        "studio_mentions",
        F.zeroifnull("films").alias("studio_films"),
        classify_studio_tier(F.zeroifnull("films")).alias("studio_group"),
    )


def studio_alias_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each company's spellings on the three platforms to its canonical full name.

    Returns one row per trimmed ``spelling``, with its ``studio`` and what it ``differs_by``:
    ``style`` (case, accents, punctuation, legal suffix), a ``dropped_word`` or a ``typo``.
    ``studio_films`` and ``studio_group`` give the base film count and tier after merging.
    """
    sources = read_sources(spark, data_dir, "studios", "imdb", "rt")
    return resolve_aliases(union_sources_by_role(sources))
