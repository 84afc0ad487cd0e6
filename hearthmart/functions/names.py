"""Normalization of labels and place names."""

import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common abbreviations in US place names.
ABBREVIATIONS = {
    "e": "east",
    "ft": "fort",
    "hts": "heights",
    "mt": "mount",
    "n": "north",
    "s": "south",
    "spgs": "springs",
    "st": "saint",
    "ste": "sainte",
    "twp": "township",
    "w": "west",
}

# Legal designations, such as "city of" or "township", that are not part of the name itself.
_LEGAL_FORM_PATTERN = (
    r"\A(?:borough|city|town|township|village) of | (?:borough|cdp|township)\z"
)

_LATIN_BASE_LETTERS = {
    letter: base
    for letter in map(chr, range(0xC0, 0x180))
    if letter.islower() and (base := unicodedata.normalize("NFD", letter)[0]).isascii()
}


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_place_name(name: Column | str) -> Column:
    """Lowercase a place name, expand abbreviations, and strip accents, punctuation and legal designations."""
    cleaned = F.translate(
        F.lower(name),
        "".join(_LATIN_BASE_LETTERS) + "'’",
        "".join(_LATIN_BASE_LETTERS.values()),
    )
    words = F.regexp_extract_all(
        F.regexp_replace(cleaned, r"[̀-ͯ]", ""), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    abbreviation_map = F.expr(
        f"map({', '.join(f'{short!r}, {full!r}' for short, full in ABBREVIATIONS.items())})"
    )
    expanded_words = F.transform(
        words, lambda word: F.coalesce(F.try_element_at(abbreviation_map, word), word)
    )
    return F.regexp_replace(F.array_join(expanded_words, " "), _LEGAL_FORM_PATTERN, "")
