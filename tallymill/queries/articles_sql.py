"""DuckDB reference SQL for the article queries."""

_BASE_CTES = r"""
    WITH dated AS (
        SELECT *,
               coalesce(CASE WHEN regexp_full_match(date_text, '[A-Za-z]+ \d\d?, \d{4}')
                             THEN try_strptime(date_text, '%B %d, %Y')::DATE END,
                        DATE '1970-01-01') AS publish_day,
               contains(lower(title), 'space') AND contains(lower(postexcerpt), 'space') AS featured
        FROM articles),
    texts AS (
        SELECT 'title' AS text_field, article_id, publish_day, title AS text FROM dated
        UNION ALL SELECT 'content', article_id, publish_day, content FROM dated),
    pieces AS (
        SELECT text_field, article_id, publish_day, text = '' AS from_empty,
               unnest(string_split(regexp_replace(lower(text), '\W+', ' ', 'g'), ' ')) AS word
        FROM texts)"""


def _format_percent(numerator: str, denominator: str) -> str:
    basis_points = (
        f"((20000 * {numerator} + {denominator}) // (2 * {denominator}))::BIGINT"
    )
    return f"printf('%d.%02d%%', {basis_points} // 100, {basis_points} % 100)"


WORD_COUNTS = f"{_BASE_CTES} SELECT text_field, word, count(*) AS word_count FROM pieces GROUP BY ALL"

DAILY_WORD_COUNTS = f"""{_BASE_CTES}
    SELECT text_field, publish_day, word, count(*) AS word_count FROM pieces GROUP BY ALL"""

CONTENT_WORD_COUNTS = (
    f"SELECT word, word_count FROM ({WORD_COUNTS}) WHERE text_field = 'content'"
)

DAILY_CONTENT_WORD_COUNTS = f"""
    SELECT publish_day, word, word_count FROM ({DAILY_WORD_COUNTS}) WHERE text_field = 'content'"""

DAY_SHARES = f"""{_BASE_CTES}
    SELECT publish_day, count(*) AS article_count,
           100 * count(*) / (SELECT count(*) FROM articles) AS percentage
    FROM dated GROUP BY publish_day"""

AUTHOR_COUNTS = f"""{_BASE_CTES}
    SELECT publish_day, author, count(*) AS article_count,
           (sum(count(*)) OVER (PARTITION BY publish_day))::BIGINT AS day_total
    FROM dated GROUP BY publish_day, author"""

AUTHOR_SHARES = (
    f"SELECT *, 100 * article_count / day_total AS percentage FROM ({AUTHOR_COUNTS})"
)

AUTHOR_SHARE_LINES = f"""
    SELECT concat_ws(' ', publish_day, coalesce(author, 'None'),
                     {_format_percent("article_count", "day_total")}) AS line
    FROM ({AUTHOR_COUNTS})"""

REPORT_LINES = f"""{_BASE_CTES}
    SELECT text_field || '_total' AS report, concat_ws(' ', word, count(*)) AS line
    FROM pieces WHERE NOT from_empty GROUP BY text_field, word
    UNION ALL
    SELECT text_field || '_daily', concat_ws(' ', publish_day, word, count(*))
    FROM pieces WHERE NOT from_empty GROUP BY text_field, publish_day, word
    UNION ALL
    SELECT 'day_share',
           concat_ws(' ', publish_day, {_format_percent("count(*)", "(SELECT count(*) FROM articles)")})
    FROM dated GROUP BY publish_day
    UNION ALL
    SELECT 'author_share', unnest(regexp_split_to_array(concat_ws(
        ' ', publish_day, coalesce(name, 'None'), {_format_percent("sum(article_count)", "day_total")}), '\\r\\n?|\\n'))
    FROM (SELECT *, nullif(author, '') AS name FROM ({AUTHOR_COUNTS}))
    GROUP BY publish_day, name, day_total"""

KEYWORD_MATCHES = (
    f"{_BASE_CTES} SELECT * EXCLUDE (date_text, featured) FROM dated WHERE featured"
)
KEYWORD_ROWS = (
    f"{_BASE_CTES} SELECT * EXCLUDE (publish_day, featured) FROM dated WHERE featured"
)
KEYWORD_ALERTS = f"{_BASE_CTES} SELECT DISTINCT article_id, title, publish_day FROM dated WHERE featured"

KEYWORD_TREND = f"""{_BASE_CTES}
    SELECT date_trunc('month', publish_day)::DATE AS month_start, count(*) AS article_count,
           count(*) FILTER (featured) AS match_count,
           100 * match_count / article_count AS percentage,
           count(DISTINCT author) FILTER (featured) AS matching_authors
    FROM dated GROUP BY month_start"""

EXPORTED_ARTICLES = (
    "SELECT article_id, nullif(COLUMNS(* EXCLUDE article_id), '') FROM articles"
)

PUBLISH_DAYS = f"{_BASE_CTES} SELECT article_id, date_text, publish_day FROM dated"

CONTENT_TOKENS = r"""
    SELECT article_id, string_split(regexp_replace(lower(content), '\W+', ' ', 'g'), ' ') AS words
    FROM articles"""

TITLE_TOKENS = f"{_BASE_CTES} SELECT article_id, publish_day, word FROM pieces WHERE text_field = 'title'"

TFIDF_KEYWORDS = r"""
    WITH terms AS MATERIALIZED (
        SELECT row_no, article_id, word, count(*) AS occurrences
        FROM (SELECT row_no, article_id, unnest(regexp_extract_all(lower(content), '\w+')) AS word
              FROM (SELECT *, row_number() OVER () AS row_no FROM articles))
        GROUP BY ALL),
    scored AS (
        SELECT *, occurrences * ln((SELECT count(DISTINCT row_no) FROM terms)
                                   / count(*) OVER (PARTITION BY word)) AS score
        FROM terms)
    SELECT article_id,
           (row_number() OVER (PARTITION BY row_no ORDER BY round(score, 9) DESC, word))::INT AS place,
           word, score
    FROM scored QUALIFY place <= 5"""
