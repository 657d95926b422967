"""Trimming, title normalization and the cross-platform join key."""

from __future__ import annotations

import re
import unicodedata
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from filmlake.functions.numbers import to_int

# Unicode White_Space and the separators U+001C to U+001F. Spark's ``trim`` only strips spaces.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Maps every character whose lowercase form contains an ASCII letter to that letter.
_UPPERCASE_LETTERS = (
    ascii_uppercase + "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}\N{KELVIN SIGN}"
)
_LOWERCASE_LETTERS = ascii_lowercase + "ik"


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing whitespace; null if the result is empty."""
    return F.nullif(F.btrim(text, F.lit(WHITE_SPACE)), F.lit(""))


def normalized_title(title: Column | str) -> Column:
    """Normalize a title to lowercase ASCII words, so that spelling variants compare equal.

    ``&`` becomes ``and``. Other characters are removed without inserting a space: ``Dusk-Ferry``
    becomes ``duskferry``. A null title returns an empty string.
    """
    lowered = F.translate(
        title,
        _UPPERCASE_LETTERS + WHITE_SPACE,
        _LOWERCASE_LETTERS + " " * len(WHITE_SPACE),
    )
    words = F.regexp_replace(
        F.replace(lowered, F.lit("&"), F.lit("and")), "[^a-z0-9 ]+", ""
    )
    return F.coalesce(F.trim(F.regexp_replace(words, " {2,}", " ")), F.lit(""))


def match_key(title: Column | str, year: Column | str) -> Column:
    """Build the join key ``<normalized title>_<year>``; null if either part is invalid."""
    int_year = to_int(year)
    # Checking the raw title lets a pushed-down null filter skip the normalization.
    has_words = F.rlike(title, F.lit(f"[a-z0-9&{_UPPERCASE_LETTERS}]"))
    return F.when(
        has_words & int_year.isNotNull(),
        F.concat_ws("_", normalized_title(title), int_year),
    )


def _build_accent_table() -> tuple[str, str]:
    """Build ``translate`` arguments mapping accented Latin letters to ASCII by Unicode name."""
    accented, unaccented = "", ""
    for letter in map(chr, range(0xC0, 0x250)):
        if match := re.match(
            r"LATIN \w+ LETTER ([A-Z]) WITH", unicodedata.name(letter)
        ):
            accented = accented + letter
            unaccented = unaccented + match[1].lower()
    return accented, unaccented


def folded_words(text: Column | str) -> Column:
    """Normalize text to lowercase words without accents, for fuzzy matching.

    Unlike ``normalized_title``, this keeps all scripts and treats punctuation as a word separator.
    """
    unaccented = F.translate(F.lower(text), *_build_accent_table())
    expanded = F.replace(
        F.regexp_replace(unaccented, r"[\p{M}']", ""), F.lit("&"), F.lit(" and ")
    )
    return F.trim(F.regexp_replace(expanded, r"[^\p{L}\p{N}]+", " "))


def trigrams(text: Column | str) -> Column:
    """Return the distinct character trigrams of a string."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(...))"), 1))


def jaccard(left: Column | str, right: Column | str) -> Column:
    """Compute the Jaccard similarity of two arrays; null if both are empty."""
    return F.try_divide(
        F.size(F.array_intersect(left, right)), F.size(F.array_union(left, right))
    )
