"""Brute-force DuckDB reference SQL for the similarity queries."""

from tallymill.queries.archive_sql import EXTRACTED_DOCUMENTS, MERGED_STORE
from tallymill.queries.common_sql import (
    UNICODE_SPACE,
    compute_set_overlaps,
    build_trigrams,
)


def _tokenize_sql(documents_table: str) -> str:
    return f"(SELECT new_id AS id, regexp_extract_all(body, '[A-Za-z+]+') AS words FROM {documents_table})"


def _minhash_sql(shingles_table: str) -> str:
    return f"""
        SELECT id, hash_no, min((coef_a * x + coef_b) % 2147483647) AS min_hash
        FROM (SELECT id, ('0x' || md5(shingle)[1:8])::BIGINT AS x FROM {shingles_table}), hash_params
        GROUP BY ALL"""


def _lsh_bands_sql(hashes: str, rows_per_band: int = 5) -> str:
    return f"""
        SELECT id, (hash_no // {rows_per_band})::INT AS band_no, list(min_hash::INT ORDER BY hash_no) AS band
        FROM {hashes} GROUP BY ALL"""


def _candidates(hashes: str, rows_per_band: int = 5) -> str:
    bands_sql = _lsh_bands_sql(hashes, rows_per_band)
    return f"""
        SELECT DISTINCT a.id AS doc1, b.id AS doc2
        FROM ({bands_sql}) a JOIN ({bands_sql}) b USING (band_no, band) WHERE a.id < b.id"""


def _first_positions_sql(incidence_table: str) -> str:
    return f"""
        SELECT id, ordering_no, min(position) AS position
        FROM {incidence_table} JOIN orderings USING (shingle) GROUP BY ALL"""


def _band_overlaps_sql(incidence_table: str, threshold_tenths: int) -> str:
    return f""",
    band_values AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY id, band_no) AS size
        FROM (SELECT DISTINCT id, ordering_no // 4 AS band_no, position
              FROM ({_first_positions_sql(incidence_table)})))
    SELECT doc1, doc2, count(*) AS matching_bands
    FROM (SELECT a.id AS doc1, b.id AS doc2
          FROM band_values a JOIN band_values b USING (band_no, position) WHERE a.id < b.id
          GROUP BY a.id, b.id, band_no, a.size, b.size
          HAVING 10 * count(*) >= {threshold_tenths} * (a.size + b.size - count(*)))
    GROUP BY ALL"""


_LETTER_SHINGLE_CTES = f"""
    WITH stored AS (SELECT DISTINCT id, shingle FROM ({build_trigrams(_tokenize_sql("wire_documents"))})),
    hashes AS ({_minhash_sql("stored")}),
    overlapping AS (SELECT * FROM ({compute_set_overlaps("stored", "stored")}) WHERE doc1 <> doc2),
    candidates AS ({_candidates("hashes")})"""

_INCOMING_DOCUMENT_CTES = f"""{_LETTER_SHINGLE_CTES},
    records AS MATERIALIZED ({EXTRACTED_DOCUMENTS}),
    delivered AS (
        SELECT DISTINCT id, shingle FROM ({build_trigrams(_tokenize_sql("records"))}) WHERE id IS NOT NULL),
    delivered_hashes AS ({_minhash_sql("delivered")})"""

_SORTED_SHINGLE_CTES = rf"""
    WITH split AS (
        SELECT new_id AS id, regexp_extract_all(body, '[^\t-\r ]+') AS words FROM wire_documents),
    own AS (
        SELECT DISTINCT id, shingle, '(' || replace(shingle, ' ', ', ') || ')' AS label
        FROM ({build_trigrams("split", "list_sort(words[start_no:start_no + 2])")})),
    vocabulary AS (SELECT DISTINCT shingle FROM own),
    held AS (SELECT id, unnest(list_distinct(words)) AS word FROM split),
    rarest AS MATERIALIZED (
        SELECT shingle, arg_min(word, holders) AS word
        FROM (SELECT shingle, unnest(string_split(shingle, ' ')) AS word FROM vocabulary)
        JOIN (SELECT word, count(*) AS holders FROM held GROUP BY word) USING (word) GROUP BY shingle),
    contained AS (
        SELECT id, shingle
        FROM (SELECT id, shingle, unnest(string_split(shingle, ' ')) AS word
              FROM rarest JOIN held USING (word))
        JOIN held USING (id, word) GROUP BY ALL HAVING count(*) = 3),
    orderings AS (
        SELECT *, row_number() OVER (
                      PARTITION BY ordering_no
                      ORDER BY md5('42:' || ordering_no || ':' || shingle), shingle) AS position
        FROM (SELECT shingle, unnest(range(20))::INT AS ordering_no FROM vocabulary))"""

_TERM_CTES = f"""
    WITH split AS (
        SELECT new_id AS id,
               regexp_extract_all(replace(body, chr(3), ''), '[^{UNICODE_SPACE}]+') AS words
        FROM wire_documents),
    terms AS (
        SELECT *, dense_rank() OVER (ORDER BY term) - 1 AS term_id
        FROM (SELECT DISTINCT id, lower(unnest(words)) AS term FROM split WHERE len(words) >= 3)),
    hashes AS (
        SELECT id, hash_no, min((coef_a * term_id + coef_b) % 2147483647
                                % (SELECT count(DISTINCT term) FROM terms)) AS min_hash
        FROM terms, hash_params GROUP BY id, hash_no)"""

CONTAINMENT = f"{_SORTED_SHINGLE_CTES} SELECT id AS new_id, shingle FROM contained"
CONTAINMENT_CELLS = (
    f"{_SORTED_SHINGLE_CTES} SELECT id AS doc_id, shingle FROM contained"
)
CONTAINMENT_CANDIDATES = f"SELECT doc1, doc2 FROM ({_SORTED_SHINGLE_CTES}{_band_overlaps_sql('contained', 5)})"
SORTED_VOCABULARY = f"{_SORTED_SHINGLE_CTES} SELECT shingle, label, count(*) AS document_count FROM own GROUP BY ALL"
SORTED_SHINGLES = f"{_SORTED_SHINGLE_CTES} SELECT id AS doc_id, label FROM own"

FIRST_POSITIONS = f"""{_SORTED_SHINGLE_CTES}
    SELECT id AS new_id, ordering_no, position AS first_position FROM ({_first_positions_sql("own")})"""

PERMUTATION_SIGNATURES = f"""
    SELECT new_id AS doc_id, list(first_position ORDER BY ordering_no) AS signature
    FROM ({FIRST_POSITIONS}) GROUP BY new_id"""

HIGH_THRESHOLD_BAND_OVERLAPS = _SORTED_SHINGLE_CTES + _band_overlaps_sql("own", 8)
LOW_THRESHOLD_BAND_OVERLAPS = (
    f"SELECT doc1, doc2 FROM ({_SORTED_SHINGLE_CTES}{_band_overlaps_sql('own', 5)})"
)

TERM_INCIDENCE = f"{_TERM_CTES} SELECT id AS new_id, term, term_id FROM terms"
TERM_CELLS = f"{_TERM_CTES} SELECT id AS doc_id, term AS feature, term_id AS feature_id FROM terms"
TERM_HASHES = f"{_TERM_CTES} SELECT id AS new_id, hash_no, min_hash FROM hashes"
TERM_CANDIDATES = f"{_TERM_CTES} {_candidates('hashes')}"

TERM_SIGNATURES = f"""{_TERM_CTES}
    SELECT id AS doc_id, list(min_hash::INT ORDER BY hash_no) AS signature FROM hashes GROUP BY id"""

TERM_TILES = f"""{_TERM_CTES}
    SELECT feature, first_doc, array_to_string(list_transform(
               range(64), lambda step: list_contains(ids, first_doc + step)::INT), '') AS cells
    FROM (SELECT term AS feature, id - (id % 64 + 64) % 64 AS first_doc, list(id) AS ids
          FROM terms GROUP BY ALL)"""

POSITIONAL_SHINGLES = f"""{_TERM_CTES}
    SELECT id AS new_id, start_no::INT AS start_no, shingle FROM ({build_trigrams("split")})"""

SHINGLE_ARRAYS = f"""
    SELECT id AS new_id, coalesce(list_transform(
               range(1, len(words) - 1), lambda n: array_to_string(words[n:n + 2], ' ')), []) AS shingles
    FROM {_tokenize_sql("wire_documents")}"""

SHINGLE_MATRIX = f"""{_LETTER_SHINGLE_CTES}
    SELECT shingle, row_number() OVER (ORDER BY shingle) - 1 AS row_no, count(*) AS document_count,
           list(id ORDER BY id) AS doc_ids
    FROM stored GROUP BY shingle"""

SHINGLE_VOCABULARY = f"SELECT shingle, document_count FROM ({SHINGLE_MATRIX})"
SHINGLE_BANDS = f"{_LETTER_SHINGLE_CTES} SELECT id AS doc_id, band_no, band FROM ({_lsh_bands_sql('hashes')})"
SHINGLE_CANDIDATES = f"{_LETTER_SHINGLE_CTES} SELECT * FROM candidates"

SHARED_BUCKETS = f"""{_LETTER_SHINGLE_CTES}
    SELECT band_no, array_to_string(band, ',') AS bucket, count(*) AS document_count,
           min(id) AS first_doc, count(*) * (count(*) - 1) // 2 AS pair_count
    FROM ({_lsh_bands_sql("hashes")}) GROUP BY band_no, band HAVING count(*) > 1"""

VERIFIED_PAIRS = f"""{_LETTER_SHINGLE_CTES}
    SELECT doc1, doc2, shared / total AS jaccard, avg((a.min_hash = b.min_hash)::INT) AS estimate
    FROM candidates JOIN overlapping USING (doc1, doc2)
    JOIN hashes a ON a.id = doc1 JOIN hashes b ON b.id = doc2 AND b.hash_no = a.hash_no
    WHERE 2 * shared >= total GROUP BY ALL"""

SIMILAR_PAIRS = f"""{_LETTER_SHINGLE_CTES}
    SELECT doc1, doc2, shared AS shared_shingles, shared / total AS jaccard
    FROM overlapping WHERE doc1 < doc2 AND 5 * shared >= 4 * total"""

NEAREST_NEIGHBORS = f"""{_LETTER_SHINGLE_CTES}
    SELECT doc1 AS new_id,
           (row_number() OVER (PARTITION BY doc1 ORDER BY shared / total DESC, doc2))::INT AS place,
           doc2 AS neighbor_id, shared / total AS jaccard
    FROM overlapping WHERE 5 * shared >= total QUALIFY place <= 5"""

_BAND_TUNING_SELECTS = " UNION ALL ".join(
    f"""SELECT {band_count} AS band_count, count(*) AS candidate_pairs,
               (SELECT count(*) FROM alike) AS similar_pairs, count(shared) AS found_pairs
        FROM ({_candidates("hashes", 100 // band_count)}) LEFT JOIN alike USING (doc1, doc2)"""
    for band_count in (5, 10, 20, 25, 50)
)

BAND_TUNING = f"""{_LETTER_SHINGLE_CTES},
    alike AS (SELECT * FROM overlapping WHERE doc1 < doc2 AND 2 * shared >= total)
    SELECT *, found_pairs / nullif(candidate_pairs, 0) AS pair_precision,
           found_pairs / nullif(similar_pairs, 0) AS pair_recall
    FROM ({_BAND_TUNING_SELECTS})"""

CLUSTERS = f"""
    WITH RECURSIVE pairs AS MATERIALIZED ({SHINGLE_CANDIDATES}),
    reached (id, origin) AS (
        SELECT new_id, new_id FROM wire_documents
        UNION
        SELECT doc2, origin FROM reached
        JOIN (FROM pairs UNION ALL SELECT doc2, doc1 FROM pairs) ON doc1 = id)
    SELECT id AS new_id, min(origin) AS cluster_id,
           count(*) OVER (PARTITION BY min(origin)) AS cluster_size
    FROM reached GROUP BY id"""

DUPLICATE_FLAGS = f"{_LETTER_SHINGLE_CTES} SELECT doc2 AS new_id, min(doc1) AS original_id FROM candidates GROUP BY doc2"

INCOMING_CANDIDATES = f"{_INCOMING_DOCUMENT_CTES} {_candidates('delivered_hashes')}"

INCOMING_DUPLICATES = f"""{_INCOMING_DOCUMENT_CTES}
    SELECT doc1 AS delivered_id, doc2 AS stored_id, shared / total AS jaccard
    FROM ({compute_set_overlaps("delivered", "stored")}) WHERE doc1 <> doc2 AND 2 * shared >= total"""

REFRESHED_PAIRS = f"""{_LETTER_SHINGLE_CTES},
    merged AS MATERIALIZED ({MERGED_STORE}),
    merged_hashes AS ({_minhash_sql(f"({build_trigrams(_tokenize_sql('merged'))})")})
    SELECT doc1, doc2, if(count(*) = 2, 'kept', min(outcome)) AS outcome
    FROM (SELECT *, 'dropped' AS outcome FROM candidates
          UNION ALL SELECT *, 'added' FROM ({_candidates("merged_hashes")}))
    GROUP BY doc1, doc2"""

SHARED_PASSAGES = f"""
    WITH runs AS MATERIALIZED (
        SELECT id, start_no::INT AS start_no, array_to_string(words[start_no:start_no + 9], ' ') AS run
        FROM (SELECT *, unnest(range(1, len(words) - 8)) AS start_no FROM {_tokenize_sql("wire_documents")}))
    SELECT doc1, doc2, min(one) AS start1, min(other) AS start2, (count(*) + 9)::INT AS word_count
    FROM (SELECT *, one - row_number() OVER (PARTITION BY doc1, doc2, one - other ORDER BY one) AS island
          FROM (SELECT a.id AS doc1, b.id AS doc2, a.start_no AS one, b.start_no AS other
                FROM runs a JOIN runs b USING (run) WHERE a.id < b.id))
    GROUP BY doc1, doc2, one - other, island"""
