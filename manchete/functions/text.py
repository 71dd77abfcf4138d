"""Text cleaning expressions for the six hit fields."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_title(title: Column) -> Column:
    """True when a title is neither NULL nor exactly ''.

    Applied before trimming, so a title of spaces passes (and becomes '').
    """
    return title.isNotNull() & (title != "")


def trim_spaces(text: Column) -> Column:
    """Remove U+0020 from both ends; tabs and no-break spaces stay."""
    return F.trim(text)


def empty_if_null(text: Column) -> Column:
    """NULL becomes ''; any other value, including 'None', is kept."""
    return F.coalesce(text, F.lit(""))


def link_host(link: Column) -> Column:
    """Lower-cased host of an http(s) link, '' for anything else.

    The host is the text after '://' up to the first '/', '?' or '#'.
    """
    return F.when(
        link.startswith("http://") | link.startswith("https://"),
        F.lower(F.regexp_extract(link, r"^https?://([^/?#]*)", 1)),
    ).otherwise(F.lit(""))


def alnum_words(text: Column) -> Column:
    """Maximal runs of Unicode letters or digits, lower-cased, as an array."""
    return F.transform(
        F.regexp_extract_all(text, F.lit(r"([\p{L}\p{Nd}]+)"), 1), lambda w: F.lower(w)
    )


@cache
def _accented() -> tuple[str, str]:
    """Every letter that decomposes into one other letter and accents, and that letter."""
    pairs = []
    for point in range(0x80, sys.maxunicode + 1):
        letter = chr(point)
        if unicodedata.decomposition(letter)[:1] not in ("", "<"):
            bare = [c for c in unicodedata.normalize("NFD", letter) if unicodedata.category(c)[0] != "M"]
            if len(bare) == 1:
                pairs.append((letter, bare[0]))
    return "".join(a for a, _ in pairs), "".join(b for _, b in pairs)


def single_spaced(text: Column) -> Column:
    """Each run of Unicode white space as one space, with none at the ends."""
    return F.trim(F.regexp_replace(text, r"\p{IsWhite_Space}+", " "))


def folded(text: Column) -> Column:
    """Text for comparing names: without accents, lower-cased and single-spaced."""
    bare = F.regexp_replace(F.translate(text, *_accented()), r"\p{M}+", "")
    return single_spaced(F.lower(bare))


def any_standing(names: Column) -> Column:
    """A pattern for any of ``names`` with no letter or digit directly around it, longest first."""
    longest = F.array_sort(names, lambda a, b: F.length(b) - F.length(a))
    quoted = F.transform(
        longest, lambda name: F.concat(F.lit(r"\Q"), F.replace(name, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    )
    border = r"[\p{L}\p{Nd}]"
    return F.concat(F.lit(f"(?<!{border})(?:"), F.array_join(quoted, "|"), F.lit(f")(?!{border})"))
