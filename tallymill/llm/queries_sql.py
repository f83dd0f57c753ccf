"""DuckDB reference queries for the corpus reports that can be expressed in SQL."""

EXACT_DUPLICATES = r"""
WITH bare AS (
    SELECT doc_id, length(coalesce(text, '')) AS characters,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER best AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       row_number() OVER best = 1 AS kept, text_sha256
FROM bare
WINDOW best AS (PARTITION BY text_sha256 ORDER BY characters DESC, doc_id NULLS LAST)
"""

_LOWER_ASCII_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

BOILERPLATE_LINES = rf"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, md5(coalesce(text, '')) AS version,
           string_split(coalesce(text, ''), chr(10)) AS parts
    FROM documents
), lines AS (
    SELECT row_no, doc_id, version, unnest(parts) AS line, generate_subscripts(parts, 1) AS position FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'), {_LOWER_ASCII_ARGS}) AS key
    FROM lines
), common AS (
    SELECT key, true AS dropped FROM keyed WHERE key <> '' GROUP BY key HAVING count(DISTINCT (doc_id, version)) >= 10
)
SELECT doc_id, count(*) AS n_lines, count(dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (dropped IS NULL), '')) AS kept_sha256
FROM keyed LEFT JOIN common USING (key)
GROUP BY row_no, doc_id
"""

NEAR_DUPLICATE_COMPONENTS = rf"""
WITH RECURSIVE worded AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all(translate(coalesce(text, ''), {_LOWER_ASCII_ARGS}), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), members AS MATERIALIZED (
    SELECT DISTINCT row_no, shingle FROM (
        SELECT row_no,
               unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
        FROM worded WHERE len(words) > 0
    )
), sizes AS MATERIALIZED (
    SELECT row_no, doc_id, count(shingle) AS n_shingles FROM worded LEFT JOIN members USING (row_no) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other FROM (
        SELECT a.row_no AS one, b.row_no AS other, count(*) AS common
        FROM members a JOIN members b ON a.shingle = b.shingle AND a.row_no <> b.row_no GROUP BY ALL
    ) JOIN sizes a ON a.row_no = one JOIN sizes b ON b.row_no = other
    WHERE 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)
), reached (row_no, other) AS (
    SELECT row_no, row_no FROM sizes
    UNION
    SELECT row_no, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT own.doc_id, own.n_shingles, min(met.doc_id) AS component_id
FROM sizes own JOIN reached USING (row_no) JOIN sizes met ON met.row_no = reached.other
GROUP BY own.row_no, own.doc_id, own.n_shingles
"""


def _assign_clusters_cte(iteration: int) -> str:
    return f"""assigned{iteration} AS MATERIALIZED (
    SELECT vec_id, point, cluster,
           list_sum([(point[i] - centroid[i]) * (point[i] - centroid[i]) FOR i IN range(1, 65)]) AS distance
    FROM points, centroids{iteration} QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY distance, cluster) = 1
)"""


def _update_centroids_cte(iteration: int) -> str:
    return f"""centroids{iteration + 1} AS MATERIALIZED (
    SELECT cluster, coalesce(mean, centroid) AS centroid FROM centroids{iteration} LEFT JOIN (
        SELECT cluster, list(((total - (total % size + size) % size) // size)::BIGINT ORDER BY axis) AS mean FROM (
            SELECT cluster, axis, sum(point[axis]) AS total, count(*) AS size
            FROM (SELECT *, unnest(range(1, 65)) AS axis FROM assigned{iteration}) GROUP BY ALL
        ) GROUP BY cluster
    ) USING (cluster)
)"""


EMBEDDING_CLUSTERS = f"""
WITH points AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, vec_id, [floor(64 * x::DOUBLE)::BIGINT FOR x IN embedding] AS point
    FROM embeddings WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), centroids0 AS MATERIALIZED (
    SELECT (row_number() OVER (ORDER BY sha256('1:' || vec_id), point) - 1)::INTEGER AS cluster, point AS centroid
    FROM points QUALIFY cluster < 16
), {", ".join(f"{_assign_clusters_cte(iteration)}, {_update_centroids_cte(iteration)}" for iteration in range(3))}, {_assign_clusters_cte(3)}
SELECT vec_id, cluster, distance::BIGINT AS distance,
       (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia, sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM assigned3 JOIN centroids3 USING (cluster)
"""
