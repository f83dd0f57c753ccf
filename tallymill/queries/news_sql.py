"""DuckDB reference SQL for the expected results of the news queries."""

from tallymill.plans.news import FILE_COLUMNS
from tallymill.queries.common_sql import (
    try_cast_decimal,
    try_cast_integer,
    replace_non_letters,
)


def _words(expr: str) -> str:
    return f"regexp_extract_all({replace_non_letters(expr)}, '[^ ]+')"


def _parse_timestamp_sql(expr: str) -> str:
    matches_format = (
        rf"regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d')"
    )
    return f"CASE WHEN {matches_format} THEN TRY_CAST({expr} AS TIMESTAMP) END"


_BASE_CTES = f"""
    WITH stories AS MATERIALIZED (
        SELECT *, row_number() OVER () AS row_no, publish_date::DATE AS day,
               {_words("title")} AS title_words, {_words("headline")} AS headline_words
        FROM topic_news),
    words AS (
        SELECT 'title' AS text_field, row_no, topic, day, collected_at, unnest(title_words) AS word
        FROM stories
        UNION ALL
        SELECT 'headline', row_no, topic, day, collected_at, unnest(headline_words) FROM stories),
    held AS (SELECT DISTINCT text_field, row_no, topic, word FROM words),
    titles AS (SELECT * FROM held WHERE text_field = 'title'),
    leaders AS (
        SELECT text_field, topic, word, count(*) AS word_count,
               rank() OVER (PARTITION BY text_field, topic ORDER BY count(*) DESC) AS word_rank
        FROM words GROUP BY text_field, topic, word QUALIFY word_rank <= 100),
    listed AS (SELECT * FROM held SEMI JOIN leaders USING (text_field, word)),
    together AS (
        SELECT text_field, a.word AS word1, b.word AS word2, count(*) AS n
        FROM listed a JOIN listed b USING (text_field, row_no) GROUP BY ALL),
    cells AS (
        SELECT text_field, topic, word1, word2, coalesce(n, 0) AS n
        FROM (SELECT text_field, topic, a.word AS word1, b.word AS word2
              FROM leaders a JOIN leaders b USING (text_field, topic))
        LEFT JOIN together USING (text_field, word1, word2)),
    links AS (
        SELECT topic, a.word AS word1, b.word AS word2, count(*) AS pair_count
        FROM titles a JOIN titles b USING (topic, row_no) WHERE a.word <> b.word GROUP BY ALL)"""


def _cooccurrence_matrix_sql(text_field: str) -> str:
    return f"""{_BASE_CTES}
        SELECT topic, word1 AS word, row_number() OVER (PARTITION BY topic ORDER BY word1) AS word_no,
               list(n ORDER BY word2) AS cells
        FROM cells WHERE text_field = '{text_field}' GROUP BY topic, word1"""


def _top_words_sql(text_field: str) -> str:
    return f"""{_BASE_CTES}
        SELECT row_number() OVER (ORDER BY count(*) DESC, word) AS place, word, count(*) AS word_count
        FROM words WHERE text_field = '{text_field}' GROUP BY word QUALIFY place <= 20"""


def _filter_titles_sql(query: str) -> str:
    return f"SELECT * EXCLUDE text_field FROM ({query}) WHERE text_field = 'title'"


WORD_COUNTS = f"{_BASE_CTES} SELECT text_field, word, count(*) AS word_count FROM words GROUP BY ALL"

TOPIC_WORD_COUNTS = f"""{_BASE_CTES}
    SELECT text_field, topic, word, count(*) AS word_count FROM words GROUP BY ALL"""

TOP_WORD_BY_DAY = f"""{_BASE_CTES}
    SELECT text_field, day::VARCHAR AS publish_day, word, count(*) AS word_count,
           rank() OVER (PARTITION BY text_field, day ORDER BY count(*) DESC) AS word_rank
    FROM words GROUP BY text_field, day, word QUALIFY word_rank = 1"""

TOP_WORDS_BY_TOPIC = f"{_BASE_CTES} SELECT * FROM leaders"
TOP_WORD_BY_TOPIC = (
    f"{_BASE_CTES} SELECT * EXCLUDE word_rank FROM leaders WHERE word_rank = 1"
)
TOP_TITLE_WORD_BY_DAY = _filter_titles_sql(TOP_WORD_BY_DAY)
TOP_TITLE_WORD_BY_TOPIC = _filter_titles_sql(TOP_WORD_BY_TOPIC)
TOP_TITLE_WORDS_BY_TOPIC = _filter_titles_sql(TOP_WORDS_BY_TOPIC)
TOP_HEADLINE_WORDS = _top_words_sql("headline")
TOP_TITLE_WORDS = _top_words_sql("title")

COOCCURRENCE = f"{_BASE_CTES} SELECT * RENAME (n AS story_count) FROM cells WHERE n > 0"
TITLE_COOCCURRENCE = _filter_titles_sql(
    f"{_BASE_CTES} SELECT * RENAME (n AS pair_count) FROM cells WHERE n > 0"
)
TITLE_LOWER_TRIANGLE = _filter_titles_sql(
    f"{_BASE_CTES} SELECT * EXCLUDE n FROM cells WHERE word1 >= word2"
)
HEADLINE_MATRICES = _cooccurrence_matrix_sql("headline")
TITLE_MATRICES = f"SELECT * REPLACE (array_to_string(cells, ',') AS cells) FROM ({_cooccurrence_matrix_sql('title')})"

MERGED_WORD_COUNTS = f"""{_BASE_CTES}
    SELECT topic, word, count(*) AS word_count, strftime(min(collected_at), '%Y-%m') AS first_load,
           strftime(max(collected_at), '%Y-%m') AS last_load
    FROM words WHERE text_field = 'headline' GROUP BY topic, word"""

SAVED_SEARCH_MATCHES = f"""{_BASE_CTES},
    wanted AS (
        SELECT search_id, unnest(list_distinct(s.words)) AS word, list_unique(s.words) AS size
        FROM saved_searches s),
    matched AS (
        SELECT search_id, row_no FROM wanted JOIN held USING (word) WHERE text_field = 'headline'
        GROUP BY search_id, row_no, size HAVING count(*) = size)
    SELECT search_id, id_link, count(*) AS matching_rows
    FROM matched JOIN stories USING (row_no) GROUP BY ALL"""

_WORD_OVERLAP = f"""{_BASE_CTES}
    SELECT id_link, coalesce(len(list_intersect(title_words, headline_words)), 0) AS shared_words,
           list_unique(coalesce(title_words, []) || coalesce(headline_words, []))::BIGINT AS all_words,
           shared_words / nullif(all_words, 0) AS jaccard, (title || headline) IS NULL AS lacking
    FROM stories"""

TITLE_HEADLINE_OVERLAP = f"SELECT * EXCLUDE lacking FROM ({_WORD_OVERLAP})"
TITLE_HEADLINE_JACCARD = (
    f"SELECT id_link, if(lacking, NULL, jaccard) AS jaccard FROM ({_WORD_OVERLAP})"
)

SYNDICATION = f"""{_BASE_CTES}
    SELECT array_to_string(headline_words, ' ') AS headline_text,
           count(DISTINCT source_name) AS source_count, count(DISTINCT id_link) AS story_count,
           min(publish_date) AS first_published, max(publish_date) AS last_published
    FROM stories WHERE len(headline_words) > 0 GROUP BY headline_text HAVING source_count > 1"""

FIRST_PUBLISHER_STATS = f"""{_BASE_CTES},
    runs AS (
        SELECT source_name, min(publish_date) AS ran_at, min(min(publish_date)) OVER same AS first_at
        FROM stories
        WHERE len(headline_words) > 0 AND source_name IS NOT NULL AND publish_date IS NOT NULL
        GROUP BY headline_words, source_name
        WINDOW same AS (PARTITION BY headline_words) QUALIFY count(*) OVER same > 1)
    SELECT source_name, count(*) AS shared_headlines, count(*) FILTER (ran_at = first_at) AS ran_first,
           avg(date_sub('second', first_at, ran_at) / 60) AS mean_lag_minutes
    FROM runs GROUP BY source_name"""

SENTIMENT_BY_TOPIC = """
    SELECT topic, sum(sentiment_title) AS title_sum, sum(sentiment_headline) AS headline_sum,
           avg(sentiment_title) AS title_mean, avg(sentiment_headline) AS headline_mean
    FROM topic_news GROUP BY topic"""

SENTIMENT_TREND = """
    WITH scores AS (
        SELECT topic, publish_date::DATE AS day, sentiment_headline AS score
        FROM topic_news WHERE publish_date IS NOT NULL AND sentiment_headline IS NOT NULL)
    SELECT d.topic, d.day AS publish_day, count(*) FILTER (s.day = d.day) AS score_count,
           avg(score) FILTER (s.day = d.day) AS day_mean, count(*) AS week_count,
           avg(score) AS week_mean
    FROM (SELECT DISTINCT topic, day FROM scores) d
    JOIN scores s ON s.topic IS NOT DISTINCT FROM d.topic AND s.day BETWEEN d.day - 6 AND d.day
    GROUP BY d.topic, d.day"""

WORD_ASSOCIATIONS = f"""{_BASE_CTES},
    holders AS (SELECT topic, word, count(*) AS n FROM titles GROUP BY ALL)
    SELECT l.topic, word1, word2, a.n AS count1, b.n AS count2, pair_count,
           pair_count * total / (a.n * b.n) AS lift
    FROM links l
    JOIN (SELECT topic, count(DISTINCT row_no) AS total FROM titles GROUP BY topic) USING (topic)
    JOIN holders a ON a.topic = l.topic AND a.word = word1
    JOIN holders b ON b.topic = l.topic AND b.word = word2
    WHERE word1 < word2 AND pair_count >= 3"""

TRENDING_WORDS = f"""{_BASE_CTES},
    daily AS (
        SELECT day, word, count(*) AS n FROM words
        WHERE text_field = 'headline' AND day IS NOT NULL GROUP BY ALL),
    grown AS (
        SELECT d.day AS publish_day, d.word, d.n AS word_count,
               coalesce(sum(p.n), 0)::BIGINT AS prior_count, 7 * d.n / (prior_count + 7) AS growth
        FROM daily d LEFT JOIN daily p ON p.word = d.word AND p.day BETWEEN d.day - 7 AND d.day - 1
        GROUP BY d.day, d.word, d.n)
    SELECT publish_day,
           (row_number() OVER (PARTITION BY publish_day ORDER BY growth DESC, word))::INT AS place,
           word, word_count, prior_count, growth
    FROM grown WHERE word_count >= 3 AND growth >= 2 QUALIFY place <= 10"""

_PAGERANK_CTES = ",".join(f"""
    step{step + 1} AS MATERIALIZED (
        SELECT s.topic, word2 AS word, size, count(*) AS neighbor_count,
               0.15::DOUBLE / size + 0.85 * sum(s.score * share) AS score
        FROM step{step} s JOIN shares l ON l.topic = s.topic AND word1 = s.word
        GROUP BY s.topic, word2, size)""" for step in range(20))

WORD_CENTRALITY = f"""{_BASE_CTES},
    shares AS MATERIALIZED (
        SELECT *, pair_count / sum(pair_count) OVER (PARTITION BY topic, word1) AS share FROM links),
    step0 AS (
        SELECT topic, word1 AS word, count(*) OVER (PARTITION BY topic) AS size, 1 / size AS score
        FROM (SELECT DISTINCT topic, word1 FROM shares)),
    {_PAGERANK_CTES}
    SELECT topic, word, neighbor_count, score FROM step20"""

_ITEMSET_CTES = ",".join(
    f"""
    level{size} AS (
        SELECT row_no, s.word_set || ' ' || w.word AS word_set, w.word, {size} AS set_size
        FROM level{size - 1} s JOIN level1 w USING (row_no) WHERE w.word > s.word)"""
    for size in (2, 3, 4)
)

FREQUENT_ITEMSETS = f"""{_BASE_CTES},
    level1 AS (
        SELECT row_no, word AS word_set, word FROM titles
        QUALIFY count(*) OVER (PARTITION BY word) >= 3),
    {_ITEMSET_CTES}
    SELECT word_set, set_size, count(*) AS title_count,
           count(*) / (SELECT count(*) FROM topic_news) AS support
    FROM (FROM level2 UNION ALL FROM level3 UNION ALL FROM level4)
    GROUP BY word_set, set_size
    HAVING count(*) >= 3 AND 500 * count(*) >= (SELECT count(*) FROM topic_news)"""

TITLE_ASSOCIATION_RULES = f"""
    WITH sets AS MATERIALIZED (
        SELECT word_set, string_split(word_set, ' ') AS words, title_count
        FROM (SELECT word_set, title_count FROM ({FREQUENT_ITEMSETS})
              UNION ALL ({_BASE_CTES} SELECT word, count(*) FROM titles GROUP BY word)))
    SELECT g.word_set AS given, implied, w.title_count, w.title_count / g.title_count AS confidence,
           confidence * (SELECT count(*) FROM topic_news) / i.title_count AS lift
    FROM (SELECT *, unnest(words) AS implied FROM sets) w
    JOIN sets g ON g.words = list_filter(w.words, lambda word: word <> implied)
    JOIN sets i ON i.word_set = implied
    WHERE 2 * w.title_count >= g.title_count"""

FREQUENT_HEADLINE_PAIRS = f"""{_BASE_CTES}
    SELECT a.word AS word1, b.word AS word2, (SELECT count(*) FROM topic_news) AS row_total,
           count(*) AS estimated_count
    FROM held a JOIN held b USING (text_field, row_no)
    WHERE text_field = 'headline' AND a.word < b.word
    GROUP BY a.word, b.word HAVING 100 * count(*) >= (SELECT count(*) FROM topic_news)"""

_PARSED_RECORDS = r"""
    SELECT file_name, list_transform(fields, lambda field: nullif(
               if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')) AS f
    FROM (SELECT file_name, regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^,]*)', 1) AS fields
          FROM (SELECT file_name,
                       unnest(regexp_extract_all(content, '(?:"[^"]*"|[^"\r\n])+')[2:]) AS record
                FROM news_files))
    WHERE len(fields) = 8"""

LOADED_STORIES = f"""
    SELECT file_name, {try_cast_integer("f[1]")} AS id_link, f[2] AS title, f[3] AS headline,
           f[4] AS source_name, f[5] AS topic, {_parse_timestamp_sql("f[6]")} AS publish_date,
           {try_cast_decimal("f[7]")} AS sentiment_title, {try_cast_decimal("f[8]")} AS sentiment_headline
    FROM ({_PARSED_RECORDS}) WHERE id_link IS NOT NULL"""

INFERRED_TYPES = f"""
    SELECT column_no::INT AS column_no, {list(FILE_COLUMNS)}[column_no] AS column_name,
           count(cell) AS value_count,
           CASE count(cell) WHEN 0 THEN 'string'
                            WHEN count({try_cast_integer("cell")}) THEN 'bigint'
                            WHEN count({try_cast_decimal("cell")}) THEN 'double'
                            WHEN count({_parse_timestamp_sql("cell")}) THEN 'timestamp'
                            ELSE 'string' END AS inferred_type
    FROM (SELECT unnest(f) AS cell, unnest(range(1, 9)) AS column_no FROM ({_PARSED_RECORDS}))
    GROUP BY column_no"""

EXPORTED_STORIES = """
    SELECT * REPLACE (nullif(title, '') AS title, nullif(headline, '') AS headline,
                      nullif(source_name, '') AS source_name, nullif(topic, '') AS topic)
    FROM topic_news"""

SENTIMENT_GAPS = """
    SELECT id_link, source_name AS outlet, sentiment_title - sentiment_headline AS sentiment_gap
    FROM topic_news"""

MARKET_STORIES = (
    "SELECT * FROM topic_news WHERE topic = 'markets' AND headline IS NOT NULL"
)

STORIES_WITH_WORDS = f"""
    SELECT * FROM topic_news WHERE list_has_all({_words("headline")}, ['said', 'year'])"""

PUBLISH_DAYS = (
    "SELECT id_link, strftime(publish_date, '%Y-%m-%d') AS publish_day FROM topic_news"
)

HEADLINE_TOKENS = r"""
    SELECT id_link, regexp_extract_all(headline, '[^\t-\r ]+') AS words FROM topic_news"""

STRIPPED_STORIES = f"""
    SELECT * REPLACE ({replace_non_letters("title")} AS title, {replace_non_letters("headline")} AS headline,
                      {replace_non_letters("source_name")} AS source_name)
    FROM topic_news"""

WEEKLY_TOP_WORDS = f"""{_BASE_CTES}
    SELECT *, rank() OVER (PARTITION BY topic, week_start ORDER BY word_count DESC) AS word_rank
    FROM (SELECT topic, date_trunc('week', day)::DATE AS week_start, word, count(*) AS word_count
          FROM words WHERE text_field = 'title' AND day IS NOT NULL GROUP BY ALL)
    QUALIFY word_rank <= 5"""

SENTIMENT_WINDOWS = """
    SELECT topic, time_bucket(INTERVAL 6 HOUR, publish_date) - to_hours(back) AS window_start,
           count(*) AS story_count, avg(sentiment_title) AS title_mean,
           avg(sentiment_headline) AS headline_mean
    FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM topic_news WHERE publish_date IS NOT NULL)
    GROUP BY ALL"""

LATEST_STORIES = """
    SELECT * FROM topic_news
    QUALIFY row_number() OVER (
        PARTITION BY id_link
        ORDER BY collected_at DESC, title DESC, headline DESC, source_name DESC, topic DESC,
                 publish_date DESC, sentiment_title DESC, sentiment_headline DESC) = 1"""

STORY_VERSIONS = """
    WITH states AS (
        SELECT *, (title, headline, source_name, topic, publish_date, sentiment_title, sentiment_headline) AS content
        FROM topic_news
        QUALIFY row_number() OVER (
            PARTITION BY id_link, collected_at
            ORDER BY title DESC, headline DESC, source_name DESC, topic DESC,
                     publish_date DESC, sentiment_title DESC, sentiment_headline DESC) = 1)
    SELECT id_link, (row_number() OVER story)::INT AS version_no, collected_at AS valid_from,
           lead(collected_at) OVER story AS valid_to, * EXCLUDE (id_link, collected_at, content)
    FROM (FROM states QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY id_link ORDER BY collected_at))
    WINDOW story AS (PARTITION BY id_link ORDER BY collected_at)"""

REPORT_RECORD_COUNTS = f"""
    SELECT report, subject, count(*) AS record_count
    FROM (SELECT 'word_count' AS report, text_field AS subject FROM ({WORD_COUNTS})
          UNION ALL SELECT 'top_word_by_day', text_field FROM ({TOP_WORD_BY_DAY})
          UNION ALL SELECT 'top_word_by_topic', text_field FROM ({TOP_WORD_BY_TOPIC})
          UNION ALL SELECT 'popularity_hourly', platform FROM popularity
          UNION ALL SELECT 'popularity_daily', platform FROM popularity
          UNION ALL SELECT 'sentiment', 'all' FROM ({SENTIMENT_BY_TOPIC})
          UNION ALL SELECT 'cooccurrence_' || text_field, topic FROM ({TOP_WORDS_BY_TOPIC})
                    WHERE topic IS NOT NULL)
    GROUP BY ALL"""

RELEVANT_STORIES = f"""
    WITH held AS MATERIALIZED (
        SELECT id_link, lower(word) AS word, count(*) AS f, sum(count(*)) OVER (PARTITION BY id_link) AS size
        FROM (SELECT id_link, unnest({_words("concat_ws(' ', title, headline)")}) AS word FROM ({LATEST_STORIES}))
        GROUP BY id_link, lower(word)),
    terms AS (
        SELECT DISTINCT search_id, lower(unnest({_words("entry")})) AS word
        FROM (SELECT search_id, unnest(words) AS entry FROM saved_searches)),
    scored AS (
        SELECT search_id, id_link,
               sum(ln(1 + (n - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * size / mean_size)) AS score
        FROM (SELECT *, count(*) OVER (PARTITION BY word) AS d FROM held) JOIN terms USING (word),
             (SELECT count(DISTINCT id_link) AS n, sum(f) / n AS mean_size FROM held)
        GROUP BY ALL)
    SELECT search_id,
           (row_number() OVER (PARTITION BY search_id ORDER BY round(score, 9) DESC, id_link))::INT AS place,
           id_link, score
    FROM scored QUALIFY place <= 10"""
