"""DuckDB reference SQL for the archive queries."""

from tallymill.queries.common_sql import (
    UNICODE_SPACE,
    try_cast_integer,
    replace_non_letters,
)

# Patterns matching well-formed UTF-8 byte sequences in hex-encoded content.
_UTF8_CONTINUATION_HEX = "[89AB]."
_VALID_UTF8_HEX = "|".join(
    [
        "[0-7].",
        f"(?:C[2-9A-F]|D.){_UTF8_CONTINUATION_HEX}",
        f"(?:E0[AB].|E[1-9ABCEF]{_UTF8_CONTINUATION_HEX}|ED[89].){_UTF8_CONTINUATION_HEX}",
        f"(?:F0[9AB].|F[1-3]{_UTF8_CONTINUATION_HEX}|F48.){_UTF8_CONTINUATION_HEX}{_UTF8_CONTINUATION_HEX}",
    ]
)


def _extract_attribute(name: str) -> str:
    return rf"""regexp_extract_all(opening, '(?i)\s{name}\s*=\s*"([^"]*)"', 1)[1]"""


def _extract_element_text(tag: str) -> str:
    inner_markup = (
        rf"regexp_extract(record, '(?is)<{tag}(?:\s[^>]*)?>(.*?)(?:</{tag}>|$)', 1)"
    )
    return f"""regexp_replace({inner_markup}, '<[^>]*>', '', 'g').replace('&lt;', '<').replace('&gt;', '>')
               .replace('&quot;', '"').replace('&#3;', chr(3)).replace('&amp;', '&')"""


def _collapse_whitespace(expr: str) -> str:
    return f"trim(regexp_replace({expr}, '[{UNICODE_SPACE}]+', ' ', 'g'), ' ')"


def _clean_text(expr: str) -> str:
    trim_pattern = f"^[{UNICODE_SPACE}]+|[{UNICODE_SPACE}]+$"
    return f"regexp_replace(replace(coalesce({expr}, ''), chr(3), ''), '{trim_pattern}', '', 'g')"


DECODED_FILES = rf"""
    SELECT file_name,
           decode(unhex(regexp_replace(hex(content), '((?:{_VALID_UTF8_HEX})+)|..', '\1', 'g')))
               AS file_text,
           octet_length(content) AS byte_count, byte_count - strlen(file_text) AS dropped_bytes
    FROM archive_files"""

FILE_TEXTS = f"SELECT file_name, file_text FROM ({DECODED_FILES})"

_RECORDS = rf"""
    SELECT file_name, {try_cast_integer(_extract_attribute("NEWID"))} AS new_id,
           {try_cast_integer(_extract_attribute("OLDID"))} AS old_id, {_extract_attribute("SPLIT")} AS train_test,
           {_extract_element_text("TITLE")} AS title, {_extract_element_text("BODY")} AS body, record_no
    FROM (SELECT *, regexp_extract(record, '<[^>]*>') AS opening
          FROM (SELECT file_name, unnest(records) AS record, unnest(range(len(records))) AS record_no
                FROM (SELECT file_name, regexp_extract_all(
                                 file_text, '(?is)<REC(?:\s[^>]*)?>.*?(?:</REC>|$)') AS records
                      FROM ({DECODED_FILES}))))"""

TAGGED_RECORDS = f"SELECT * EXCLUDE record_no FROM ({_RECORDS})"

_INCOMING_DOCUMENTS = f"""
    SELECT * REPLACE ({replace_non_letters(_collapse_whitespace("body"), " ")} AS body) FROM ({_RECORDS})"""

EXTRACTED_DOCUMENTS = (
    f"SELECT * EXCLUDE (file_name, record_no) FROM ({_INCOMING_DOCUMENTS})"
)

CLEANED_DOCUMENTS = f"""
    SELECT * REPLACE ({_clean_text("title")} AS title, {_clean_text("body")} AS body) FROM wire_documents"""

MERGED_STORE = f"""
    WITH winners AS (
        SELECT * EXCLUDE (file_name, record_no) FROM ({_INCOMING_DOCUMENTS}) WHERE new_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY new_id ORDER BY file_name DESC, record_no DESC) = 1)
    SELECT *, if(new_id IN (SELECT new_id FROM wire_documents), 'updated', 'inserted') AS outcome
    FROM winners
    UNION ALL
    SELECT *, 'kept' FROM wire_documents ANTI JOIN winners USING (new_id)"""

EXPORTED_DOCUMENTS = (
    "SELECT new_id, old_id, nullif(COLUMNS('train|title|body'), '') FROM wire_documents"
)

COLLAPSED_BODIES = (
    f"SELECT new_id, {_collapse_whitespace('body')} AS body FROM wire_documents"
)

FILE_SUMMARIES = f"""
    SELECT file_name, count(*) AS record_count, count(*) FILTER (new_id IS NULL) AS without_id,
           count(*) FILTER (title = '') AS without_title,
           sum(len(regexp_extract_all(body, '[A-Za-z+]+')))::BIGINT AS body_words
    FROM ({_INCOMING_DOCUMENTS}) GROUP BY file_name"""

FILE_SIZES = "SELECT file_name, octet_length(content) AS byte_count FROM archive_files"

# Each file is parsed by repeatedly matching its feed's pattern: group 1 is the bytes to skip, group 2 the record.
_CSV_RECORD_PATTERN = r'((?:\r?\n)*)((?:"[^"]*"|\r*[^"\r\n])*)'
_TAGGED_RECORD_PATTERN = (
    r"(?is)(.*?)(<¿*R¿*E¿*C¿*(?:\s[^>]*)?>.*?(?:<¿*/¿*R¿*E¿*C[\s¿]*>|$))"
)

# Replace each invalid byte with 0xFF. The query below maps each byte to one character, and 0xFF to ¿.
_CONTENT_WITH_INVALID_BYTE_MARKERS = rf"unhex(regexp_replace(hex(content) || 'FF', '((?:{_VALID_UTF8_HEX})*)..', '\1FF', 'g')[:-3])"

REPACKED_RECORDS = rf"""
    WITH files AS (
        SELECT feed, pattern, file_name, regexp_replace(
                   (content::VARCHAR).replace('\x0A', chr(10)).replace('\x0D', chr(13)).replace('\x09', chr(9))
                                     .replace('\x22', '"').replace('\xFF', '¿'), '\\x..', '?', 'g') AS letter_per_byte
        FROM (SELECT 'news' AS feed, '{_CSV_RECORD_PATTERN}' AS pattern, file_name, encode(content) AS content FROM news_files
              UNION ALL SELECT 'archive', '{_TAGGED_RECORD_PATTERN}', file_name, {_CONTENT_WITH_INVALID_BYTE_MARKERS} FROM archive_files)),
    steps AS (
        SELECT feed, file_name, length(unnest(skipped)) AS lead, length(unnest(records)) AS byte_count,
               unnest(range(len(records))) + (feed = 'archive')::INT AS record_no
        FROM (SELECT *, regexp_extract_all(letter_per_byte, pattern, 1) AS skipped,
                     regexp_extract_all(letter_per_byte, pattern, 2) AS records FROM files)),
    located AS (
        SELECT *, sum(lead + byte_count) OVER (PARTITION BY feed, file_name ORDER BY record_no) AS end_byte FROM steps)
    SELECT feed, file_name, record_no, (end_byte - byte_count)::BIGINT AS start_byte, byte_count,
           (sum(byte_count) OVER (PARTITION BY feed ORDER BY file_name, record_no) - byte_count)::BIGINT
               AS bytes_before,
           bytes_before // 1048576 AS pack_no
    FROM located WHERE record_no > 0 AND byte_count > 0"""
