"""Normalize pitcher names into log keys, URL slugs and player register lookup tokens."""

import string
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Generational suffixes, which the player register omits.
SUFFIXES = ("jr", "sr", "ii", "iii", "iv", "v")

# Latin letters that Unicode does not decompose, with their ASCII spellings.
STROKED_LETTERS = {"ø": "o", "Ø": "O", "ł": "l", "Ł": "L", "đ": "d", "Đ": "D"}
LIGATURES = {"ß": "ss", "ẞ": "SS", "æ": "ae", "Æ": "AE", "œ": "oe", "Œ": "OE"}

# These predefined character classes are ASCII-only. Equivalent explicit ranges are many times slower on Java 17.
_UNSAFE_IN_KEY = r"[^\w-]"
_UNSAFE_IN_SLUG = r"\P{Alnum}+"

# Hangul syllables decompose into three letters (jamo), except every 28th, which decomposes into two.
_HANGUL = range(0xAC00, 0xD7A4)
_TWO_LETTER_SYLLABLE = f"[{''.join(map(chr, _HANGUL[::28]))}]"
_ANY_SYLLABLE = f"[{chr(_HANGUL[0])}-{chr(_HANGUL[-1])}]"


@cache
def _build_accent_translation() -> tuple[str, str]:
    """Build the ``translate`` arguments that map each accented letter to its single base letter."""
    translation = dict(STROKED_LETTERS)
    for letter in filter(unicodedata.decomposition, map(chr, range(0x80, _HANGUL[0]))):
        base = "".join(
            c
            for c in unicodedata.normalize("NFD", letter)
            if unicodedata.category(c)[0] != "M"
        )
        if len(base) == 1 and base != letter:
            translation[letter] = STROKED_LETTERS.get(base, base)
    return "".join(translation), "".join(translation.values())


def _is_ascii(text: Column) -> Column:
    return F.octet_length(text) == F.length(text)


def fold_accents(name: Column) -> Column:
    """Strip precomposed and combining accents and expand ligatures: ``Søren Peña`` becomes ``Soren Pena``."""
    normalized = F.regexp_replace(
        F.translate(name, *_build_accent_translation()), r"\p{M}", ""
    )
    for ligature, replacement in LIGATURES.items():
        normalized = F.replace(normalized, F.lit(ligature), F.lit(replacement))
    return F.when(_is_ascii(name), name).otherwise(normalized)


def pitcher_key(name: Column) -> Column:
    """Build a pitcher's log key by stripping accents and replacing filename-unsafe characters with ``_``."""
    normalized = F.regexp_replace(
        fold_accents(name), f"(?={_ANY_SYLLABLE}){_TWO_LETTER_SYLLABLE}", "__"
    )
    normalized = F.regexp_replace(normalized, _ANY_SYLLABLE, "___")
    return F.regexp_replace(
        F.when(_is_ascii(name), name).otherwise(normalized), _UNSAFE_IN_KEY, "_"
    )


def slug(name: Column) -> Column:
    """The name as it stands in a page address: ``Sam O'Dell Jr.`` becomes ``sam-o-dell-jr``."""
    hyphenated = F.btrim(
        F.regexp_replace(fold_accents(name), _UNSAFE_IN_SLUG, "-"), F.lit("-")
    )
    return F.translate(hyphenated, string.ascii_uppercase, string.ascii_lowercase)


def lookup_words(name: Column) -> Column:
    """Split a name into words, dropping suffixes such as ``Jr.``; register lookups use the first and last word."""
    ignore_pattern = rf"(?i)^(({'|'.join(SUFFIXES)})\.*)?\z"
    return F.filter(F.split(name, r"(?U)\s+"), lambda word: ~word.rlike(ignore_pattern))
