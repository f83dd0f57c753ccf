"""Text cleaning and tokenization. Null text yields a null array unless otherwise noted."""

import re
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

END_OF_TEXT = "\x03"


def _extract_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def split_words(text: Column) -> Column:
    """Lowercase and split on runs of characters other than a-z, 0-9 and _, keeping empty tokens at either end."""
    return F.split(F.lower(text), r"\W+")


def tokenize_lowercase(text: Column) -> Column:
    """Lowercase the text and extract tokens consisting of a-z, 0-9 and _."""
    return _extract_matches(F.lower(text), r"\w+")


def tokenize_letters(text: Column) -> Column:
    """Extract tokens consisting of ASCII letters and +, preserving case."""
    return _extract_matches(text, r"[\p{Alpha}+]+")


def whitespace_words(text: Column, unicode: bool = False) -> Column:
    """Tokenize on ASCII whitespace, or Unicode whitespace if ``unicode`` is set, preserving case and punctuation."""
    return _extract_matches(text, r"(?U)\S+" if unicode else r"\S+")


def replace_non_letters(text: Column, replacement: str = "") -> Column:
    """Replace each character other than an ASCII letter, a space or + with ``replacement``."""
    # Skipping whole runs of allowed characters is seven times faster than a negated character class.
    return F.regexp_replace(
        text, r"(?s)\G([\p{Alpha} +]*+).", "$1" + re.escape(replacement)
    )


def fused_words(text: Column) -> Column:
    """Remove non-letters and split on spaces, preserving case, so that "U.S." becomes "US"."""
    return F.array_remove(F.split(replace_non_letters(text), " "), "")


def collapse_whitespace(text: Column) -> Column:
    """Collapse each run of Unicode whitespace to a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def remove_end_of_text_chars(text: Column) -> Column:
    """Remove the U+0003 control characters that terminate newswire messages."""
    return F.replace(text, F.lit(END_OF_TEXT), F.lit(""))


def clean_text(text: Column) -> Column:
    """Remove end-of-text characters, trim Unicode whitespace, and replace null with an empty string."""
    stripped = F.regexp_replace(
        remove_end_of_text_chars(text), r"(?U)\A\s++|\s(?<!\s\s)\s*+\z", ""
    )
    return F.coalesce(stripped, F.lit(""))


def strip_carriage_return(line: Column) -> Column:
    """Remove the trailing CR left by splitting CRLF text on LF."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def all_contain_keyword(keyword: str, *texts: Column) -> Column:
    """Return true if every text contains ``keyword`` as a case-insensitive substring; null never matches."""
    all_match = reduce(
        and_, (F.lower(text).contains(keyword.lower()) for text in texts)
    )
    return F.coalesce(all_match, F.lit(False))
