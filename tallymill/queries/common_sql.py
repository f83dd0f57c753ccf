"""DuckDB SQL fragments shared by the reference queries."""

UNICODE_SPACE = r"\t-\r\x{85}\pZ"
DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def try_cast_decimal(expr: str, data_type: str = "DOUBLE", padding: str = "") -> str:
    """Return SQL that parses ``expr`` as a finite decimal number, or null if invalid."""
    cast_expr = f"TRY_CAST(trim({expr}) AS {data_type})"
    matches_pattern = (
        f"regexp_full_match({expr}, '{padding}{DECIMAL_PATTERN}{padding}')"
    )
    return f"CASE WHEN {matches_pattern} AND isfinite({cast_expr}) THEN {cast_expr} END"


def try_cast_integer(expr: str, padding: str = "") -> str:
    """Return SQL that parses ``expr`` as a 64-bit integer, or null if invalid."""
    matches_pattern = f"regexp_full_match({expr}, '{padding}[+-]?[0-9]+{padding}')"
    return f"CASE WHEN {matches_pattern} THEN TRY_CAST(trim({expr}) AS BIGINT) END"


def replace_non_letters(expr: str, replacement: str = "") -> str:
    """Return SQL that replaces every character except ASCII letters, spaces and +."""
    return f"regexp_replace({expr}, '[^A-Za-z +]', '{replacement}', 'g')"


def build_trigrams(
    relation: str, trigram_expr: str = "words[start_no:start_no + 2]"
) -> str:
    """Return SQL that generates ``(id, start_no, shingle)`` trigrams from an ``(id, words)`` relation."""
    return f"""
        SELECT id, start_no, array_to_string({trigram_expr}, ' ') AS shingle
        FROM (SELECT id, words, unnest(range(1, len(words) - 1)) AS start_no FROM {relation})"""


def compute_set_overlaps(left: str, right: str) -> str:
    """Return SQL for the intersection and union sizes of overlapping sets in two ``(id, shingle)`` relations."""
    return f"""
        SELECT doc1, doc2, shared, l.size + r.size - shared AS total
        FROM (SELECT a.id AS doc1, b.id AS doc2, count(*) AS shared
              FROM {left} a JOIN {right} b USING (shingle) GROUP BY ALL)
        JOIN (SELECT id, count(*) AS size FROM {left} GROUP BY id) l ON l.id = doc1
        JOIN (SELECT id, count(*) AS size FROM {right} GROUP BY id) r ON r.id = doc2"""
