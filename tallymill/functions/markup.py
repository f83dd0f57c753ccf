"""Lenient extraction from flat tagged records. Tag and attribute names are case-insensitive."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Entities to decode. The ampersand must come last to avoid double decoding.
ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&#3;": "\x03", "&amp;": "&"}

_REPLACEMENT_CHAR = "\ufffd"
_ATTRIBUTES_PATTERN = r'(?=[\s>])(?:[^>"]++|"[^"]*+")*+>'


def _replace_each(text: Column, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def _element_body_pattern(tag: str) -> str:
    return rf"(?:[^<]++|<(?!/{tag}\s*>))*+"


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, dropping invalid bytes.

    Spark replaces invalid bytes with U+FFFD, so any U+FFFD already in the text is temporarily escaped.
    """
    text = content.cast("string")
    escaped = _replace_each(text, {"\x01": "\x01a", _REPLACEMENT_CHAR: "\x01b"})
    repaired = _replace_each(
        F.make_valid_utf8(escaped),
        {_REPLACEMENT_CHAR: "", "\x01b": _REPLACEMENT_CHAR, "\x01a": "\x01"},
    )
    return F.when(F.is_valid_utf8(text), text).otherwise(repaired)


def split_records(text: Column, tag: str) -> Column:
    """Split text into records, each running from its opening tag to the next closing tag or end of text."""
    return F.regexp_extract_all(
        text, F.lit(f"(?i)<{tag}{_ATTRIBUTES_PATTERN}{_element_body_pattern(tag)}"), 0
    )


def first_record_offset(content: Column, tag: str) -> Column:
    """Return the byte offset of the first opening ``tag``, counting invalid bytes, or null if it is absent."""
    prefix = F.get(
        F.regexp_extract_all(
            decode_utf8(content), F.lit(rf"(?is)\A(.*?)<{tag}{_ATTRIBUTES_PATTERN}"), 1
        ),
        0,
    )
    # Decoding never drops a "<", so the nth "<" in the decoded text is also the nth in the raw bytes.
    bracket_count = F.regexp_count(prefix, F.lit("<")) + 1
    return F.octet_length(
        F.call_function(
            "substring_index", content.cast("string"), F.lit("<"), bracket_count
        )
    )


def extract_attribute(record: Column, name: str) -> Column:
    """Extract an attribute value from the record's opening tag, or null if the attribute is missing."""
    pattern = rf'(?i)\A(?:[^">]*+"[^"]*+")*?[^">]*\s{name}\s*=\s*"([^"]*)"'
    return F.get(F.regexp_extract_all(record, F.lit(pattern), 1), 0)


def extract_element_text(record: Column, tag: str) -> Column:
    """Extract the text of the first ``tag`` element, stripping nested tags and decoding entities.

    An unclosed element extends to the end of the record. A missing element yields an empty string.
    """
    body = F.regexp_extract(
        record, f"(?i)<{tag}{_ATTRIBUTES_PATTERN}({_element_body_pattern(tag)})", 1
    )
    return _replace_each(F.regexp_replace(body, "<[^>]*+>", ""), ENTITIES)
