"""Text normalization and fuzzy matching for names and addresses."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accented Latin letters and their unaccented equivalents.
_ACCENTED_LETTERS = "".join(
    letter
    for letter in map(chr, range(0xE0, 0x180))
    if letter.islower() and len(unicodedata.normalize("NFD", letter)) > 1
)
_UNACCENTED_LETTERS = "".join(
    unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED_LETTERS
)

# Street suffixes and their standard abbreviations.
STREET_ABBREVIATIONS = {
    "avenue": "ave",
    "boulevard": "blvd",
    "drive": "dr",
    "lane": "ln",
    "place": "pl",
    "road": "rd",
    "square": "sq",
    "street": "st",
}

# In shorter strings, a one-character difference is as likely to be a distinct value as a typo.
MIN_LENGTH_FOR_TYPOS = 6


def is_case_variant(word: str, text: Column) -> Column:
    """Check whether trimmed `text` equals `word` in lower, upper or title case. Never null."""
    return F.trim(text).isin(word.lower(), word.upper(), word.title()).eqNullSafe(True)


def normalize_alphanumeric(text: Column) -> Column:
    """Lowercase, strip accents and keep only letters and digits. Return null if none remain."""
    unaccented = F.translate(F.lower(text), _ACCENTED_LETTERS, _UNACCENTED_LETTERS)
    alphanumeric = F.regexp_replace(
        unaccented, r"[^\p{L}\p{M}\p{N}]|\p{InCombiningDiacriticalMarks}", ""
    )
    return F.nullif(alphanumeric, F.lit(""))


def abbreviate_streets(address: Column) -> Column:
    """Replace street suffixes in an address with their abbreviations."""
    for suffix, abbreviation in STREET_ABBREVIATIONS.items():
        address = F.regexp_replace(address, rf"(?i)\b{suffix}\b", abbreviation)
    return address


def typo_variants(text: Column) -> Column:
    """Return hashes of the text and each of its single-character deletions.

    Two strings share a variant if they differ by one deletion, insertion, substitution or
    transposition, so fuzzy matches can be found by grouping instead of pairwise comparison.
    """
    length = F.length(text)
    start = F.when(length >= MIN_LENGTH_FOR_TYPOS, 0).otherwise(length)
    return F.transform(
        F.sequence(start, length),
        lambda index: F.xxhash64(
            F.concat(F.left(text, index), F.substr(text, index + 2))
        ),
    )
