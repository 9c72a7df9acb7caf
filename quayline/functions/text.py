"""Unicode-aware text expressions for trimming, tokenization, pattern matching and formatting."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayline.functions.core import ColumnOrName, as_column

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Word characters are letters, digits and underscores. Including one non-BMP letter makes Java's regex lookbehind
# step by code point instead of splitting surrogate pairs.
_WORD_CHARACTER = "[\\p{L}\\p{N}_\U00010400]"
_WORD_BOUNDARY = f"(?:(?<!{_WORD_CHARACTER})(?={_WORD_CHARACTER})|(?<={_WORD_CHARACTER})(?!{_WORD_CHARACTER}))"

# Case variants of ASCII letters that lowercasing does not map to ASCII: dotted capital I, dotless i and long s.
_SPECIAL_CASE_FOLDS = {"\u0130": "i", "\u0131": "i", "\u017f": "s"}


def or_empty(text: ColumnOrName) -> Column:
    return F.coalesce(text, F.lit(""))


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def first_line(text: ColumnOrName) -> Column:
    return F.substring_index(text, "\n", 1)


def words(text: ColumnOrName) -> Column:
    """Lowercase the text and split it on whitespace, preserving order, punctuation and duplicates."""
    return F.regexp_extract_all(
        F.lower(or_empty(text)), F.lit(r"\P{IsWhite_Space}+"), 0
    )


def search_tokens(text: ColumnOrName) -> Column:
    """Extract the distinct ASCII alphanumeric tokens from the lowercased text."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(or_empty(text)), F.lit("[a-z0-9]+"), 0)
    )


def fold_case(text: ColumnOrName) -> Column:
    """Lowercase the text, mapping Unicode case variants of ASCII letters to their ASCII equivalents."""
    folded_text = or_empty(text)
    for variant, ascii_letter in _SPECIAL_CASE_FOLDS.items():
        folded_text = F.replace(folded_text, F.lit(variant), F.lit(ascii_letter))
    return F.lower(folded_text)


def matches_folded(folded_text: ColumnOrName, pattern: str) -> Column:
    """Check whether an ASCII regex occurs in ``fold_case`` output, with Unicode-aware digits and word boundaries.

    Case-folding once up front enables literal search optimizations that case-insensitive matching cannot use.
    """
    lowercase_pattern = re.sub(r"(?<!\\)[A-Z]", lambda match: match[0].lower(), pattern)
    return as_column(folded_text).rlike(
        "(?U)" + lowercase_pattern.replace(r"\b", _WORD_BOUNDARY)
    )


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Check whether an ASCII regex occurs in the text, ignoring case."""
    return matches_folded(fold_case(text), pattern)


def contains_any_keyword(text: ColumnOrName, keywords: Iterable[str]) -> Column:
    """Check whether the lowercased text contains any keyword as a substring."""
    return F.lower(or_empty(text)).rlike("|".join(map(re.escape, keywords)))


def drop_null_strings(values: ColumnOrName) -> Column:
    """Remove nulls from a string array. A null array becomes an empty array."""
    return F.coalesce(F.array_compact(values), F.array().cast("array<string>"))


def format_signed_percent(rate: ColumnOrName) -> Column:
    """Format a rate as '+4.2%', '-0.3%' or '0.0%', or as a dash when it is null."""
    pct = F.round(as_column(rate) * 100, 1)
    return (
        F.when(pct.isNull(), "—")
        .when(pct == 0, "0.0%")
        .otherwise(F.format_string("%+.1f%%", pct))
    )
