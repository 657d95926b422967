"""Detect candidate personal data (PII) in text, along with its offsets and context words.

The regexes run in linear time and constant stack space on any input: they use possessive
quantifiers, and lookbehinds prevent a failed match from being retried within the same run of
characters.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

IDENTIFIER = "identifier"
_SEPARATORS = r"\s\p{Punct}"
_CONTEXT_CHARACTERS = 80
_OCTET_PATTERN = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


class MentionType(NamedTuple):
    """The regex for a kind of mention, and the validator that its matches must pass."""

    pattern: str
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_valid_card_number(value: Column) -> Column:
    """Check that the value has 16 to 19 digits and a valid Luhn checksum."""

    def luhn_value(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    reversed_digits = F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0)
    checksum = F.aggregate(
        F.transform(reversed_digits, luhn_value), F.lit(0), lambda acc, x: acc + x
    )
    return F.length(_extract_digits(value)).between(16, 19) & (checksum % 10 == 0)


#: The first four kinds are recognized as PII by format alone. The last matches any word containing
#: a digit, ``_`` or ``@``, and can only be classified as PII from its context.
MENTION_TYPES = {
    "email": MentionType(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    "ip": MentionType(
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda value: value.rlike(rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}$"),
    ),
    "card": MentionType(r"[0-9](?:[ -]?[0-9])++", _is_valid_card_number),
    "phone": MentionType(
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(8, 15),
    ),
    IDENTIFIER: MentionType(
        r"(?<![\p{L}0-9_@.-])[\p{L}.-]*+[0-9_@][\p{L}0-9_@.-]*(?<![.-])",
        lambda value: F.length(value) >= 6,
    ),
}


def find_mentions(docs: DataFrame) -> DataFrame:
    """Return the leftmost, non-overlapping matches of each kind that pass validation.

    Matches that fail validation are not retried. Each row has the matched ``value``, its ``start``
    and ``end`` offsets in code points and in bytes, and its context ``patterns``. Identifiers that
    overlap a mention of another kind are dropped.
    """
    matches_by_kind = [
        F.struct(
            F.lit(kind).alias("kind"), _extract_matches(spec.pattern).alias("matches")
        )
        for kind, spec in MENTION_TYPES.items()
    ]
    value = F.col("match.value")
    before = F.col("match.before")
    validity_checks = [
        F.when(F.col("kind") == kind, spec.is_valid(value))
        for kind, spec in MENTION_TYPES.items()
    ]
    matches = (
        docs.filter(F.col("text").rlike("[0123456789_@]"))
        .select("doc_id", F.inline(F.array(*matches_by_kind)))
        .select("doc_id", "kind", F.posexplode("matches").alias("number", "match"))
        .filter(value.isNotNull())
        .select(
            "doc_id",
            "kind",
            "number",
            value,
            F.coalesce(*validity_checks).alias("valid"),
            (F.length(before) + F.length(value)).alias("characters"),
            (F.octet_length(before) + F.octet_length(value)).alias("bytes"),
            _extract_context_patterns(before, F.col("match.after")).alias("patterns"),
        )
    )
    running_window = Window.partitionBy("doc_id", "kind").orderBy("number")
    end = F.sum("characters").over(running_window)
    end_byte = F.sum("bytes").over(running_window)
    mentions = (
        matches.repartition("doc_id")
        .withColumns({"end": end, "end_byte": end_byte})
        .filter("valid")
        .withColumn("start", F.col("end") - F.length("value"))
        .withColumn("start_byte", F.col("end_byte") - F.octet_length("value"))
    )
    return _drop_covered_mentions(mentions).select(
        "doc_id", "kind", "start", "end", "start_byte", "end_byte", "value", "patterns"
    )


def extract_phrases(docs: DataFrame) -> DataFrame:
    """Return one row with a ``phrase`` hash for every word unigram and bigram in the texts."""
    words = docs.select(F.split(F.lower("text"), f"[{_SEPARATORS}]+").alias("word"))
    next_words = F.slice("word", 2, F.size("word")).alias("next")
    phrase_hashes = F.array(
        F.xxhash64("word"), F.xxhash64("word", F.coalesce("next", F.lit("")))
    )
    bigrams = words.select(F.inline(F.arrays_zip("word", next_words)))
    return bigrams.select(F.explode(phrase_hashes).alias("phrase"))


def _extract_matches(pattern: str) -> Column:
    """Extract each match with the text ``before`` and ``after`` it, up to the adjacent matches."""
    values = F.regexp_extract_all("text", F.lit(pattern), 0)
    gaps = F.split("text", pattern)
    after = F.slice(gaps, 2, F.octet_length("text"))
    zipped = F.arrays_zip(
        values.alias("value"), gaps.alias("before"), after.alias("after")
    )
    return F.when(F.col("text").rlike(pattern), zipped)


def _extract_context_patterns(before: Column, after: Column) -> Column:
    """Hash a mention's context: the previous word, the previous two words and the next two."""
    context_size = F.lit(_CONTEXT_CHARACTERS)
    word_regex = F.lit(f"[^{_SEPARATORS}]+")
    left_words = F.regexp_extract_all(
        F.lower(F.right(before, context_size)), word_regex, 0
    )
    right_words = F.regexp_extract_all(
        F.lower(F.left(after, context_size)), word_regex, 0
    )

    def build_pattern(side: str, words: Column, *indices: int) -> Column:
        phrase_hash = F.xxhash64(
            *[F.try_element_at(words, F.lit(index)) for index in indices]
        )
        pattern = F.struct(phrase_hash.alias("phrase"), F.lit(side).alias("side"))
        return F.when(F.size(words) >= len(indices), pattern)

    return F.array_compact(
        F.array(
            build_pattern("before", left_words, -1),
            build_pattern("before", left_words, -2, -1),
            build_pattern("after", right_words, 1, 2),
        )
    )


def _drop_covered_mentions(mentions: DataFrame) -> DataFrame:
    is_base_kind = F.col("kind") != IDENTIFIER
    # Sort each identifier after exactly those base-kind mentions that start before it ends.
    window = Window.partitionBy("doc_id").orderBy(
        F.when(is_base_kind, F.col("start")).otherwise(F.col("end")), is_base_kind
    )
    max_base_end = F.zeroifnull(F.max(F.when(is_base_kind, F.col("end"))).over(window))
    return mentions.withColumn(
        "free", is_base_kind | (max_base_end <= F.col("start"))
    ).filter("free")
