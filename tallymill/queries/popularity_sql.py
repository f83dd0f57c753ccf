"""DuckDB reference SQL for the expected results of the popularity queries."""

from tallymill.plans.popularity import PLATFORMS
from tallymill.queries.common_sql import replace_non_letters
from tallymill.sources.tables import SLOT_COUNT

_SLOT_COLUMNS = ", ".join(f"ts{slot}" for slot in range(1, SLOT_COUNT + 1))

_BASE_CTES = f"""
    WITH slots AS (
        SELECT row_no, id_link, platform, topic, unnest([{_SLOT_COLUMNS}]) AS x,
               unnest(range({SLOT_COUNT}))::INT AS slot
        FROM (SELECT *, row_number() OVER () AS row_no FROM popularity)),
    hours AS (
        SELECT row_no, id_link, platform, topic, slot // 3 + 1 AS hour_no,
               if(count(x) = 3, sum(x) / 3, NULL) AS mean, min(x) >= 0 AS seen
        FROM slots GROUP BY ALL),
    days AS (
        SELECT row_no, id_link, platform, slot // 72 + 1 AS day_no,
               if(count(x) = 72, sum(x) / 72, NULL) AS mean
        FROM slots GROUP BY ALL),
    finals AS (
        SELECT platform, topic, id_link, max(ts144) AS shares
        FROM popularity WHERE ts144 >= 0 GROUP BY ALL)"""

HOURLY_MEANS = f"{_BASE_CTES} SELECT platform, id_link, hour_no, mean AS mean_popularity FROM hours"
DAILY_MEANS = (
    f"{_BASE_CTES} SELECT platform, id_link, day_no, mean AS mean_popularity FROM days"
)

WIDE_DAILY_MEANS = f"""{_BASE_CTES}
    SELECT platform, id_link, max(mean) FILTER (day_no = 1) AS day_1,
           max(mean) FILTER (day_no = 2) AS day_2
    FROM days GROUP BY row_no, platform, id_link"""

SHARD_AUDIT = f"""{_BASE_CTES},
    series AS (
        SELECT platform, topic, id_link, count(x) < count(*) AS has_gap,
               count(*) FILTER (x = -1) = count(*) AS never_seen,
               count(*) OVER (PARTITION BY platform, id_link) > 1 AS repeated
        FROM slots GROUP BY row_no, platform, topic, id_link)
    SELECT platform, count(DISTINCT topic) AS shard_count, count(*) AS row_count,
           count(DISTINCT id_link) AS story_count,
           count(DISTINCT id_link) FILTER (repeated) AS repeated_stories,
           count(*) FILTER (has_gap) AS rows_with_gaps, count(*) FILTER (never_seen) AS never_seen_rows,
           count(*) FILTER (id_link NOT IN (SELECT id_link FROM topic_news)) AS unknown_story_rows
    FROM series GROUP BY platform"""

_PLATFORM_PIVOT_COLUMNS = ", ".join(
    f"max(mean) FILTER (platform = '{platform}' AND day_no = {day}) AS {platform}_day_{day}"
    for platform in PLATFORMS
    for day in (1, 2)
)

DAILY_MEANS_BY_PLATFORM = f"""{_BASE_CTES}
    SELECT id_link, {_PLATFORM_PIVOT_COLUMNS} FROM days WHERE platform IN {PLATFORMS}
    GROUP BY id_link HAVING count(DISTINCT platform) = {len(PLATFORMS)}"""

FINAL_SHARES_BY_PLATFORM = f"""{_BASE_CTES}
    SELECT id_link, {", ".join(f"max(shares) FILTER (platform = '{p}') AS {p}" for p in PLATFORMS)}
    FROM finals WHERE platform IN {PLATFORMS}
    GROUP BY id_link HAVING count(DISTINCT platform) = {len(PLATFORMS)}"""

TOPIC_CURVES = f"""{_BASE_CTES}
    SELECT platform, topic, hour_no, count(*) AS series_count, avg(mean) AS mean_popularity,
           median(mean) AS median_popularity, max(mean) AS max_popularity
    FROM hours WHERE seen AND mean IS NOT NULL GROUP BY ALL"""

HALF_LIVES = f"""{_BASE_CTES}
    SELECT platform, topic, count(*) AS series_count, avg(hours) AS mean_hours,
           median(hours) AS median_hours, max(hours) AS max_hours
    FROM (SELECT s.platform, s.topic, (min(s.slot) + 1) / 3 AS hours
          FROM slots s JOIN slots final USING (row_no)
          WHERE final.slot = {SLOT_COUNT - 1} AND final.x > 0 AND 2 * s.x >= final.x
          GROUP BY row_no, s.platform, s.topic)
    GROUP BY ALL"""

TOP_STORIES = f"""{_BASE_CTES}
    SELECT *, (SELECT title FROM topic_news n WHERE n.id_link = best.id_link AND title IS NOT NULL
               ORDER BY collected_at DESC, title DESC LIMIT 1) AS title
    FROM (SELECT *, rank() OVER (PARTITION BY platform, topic ORDER BY shares DESC) AS story_rank
          FROM finals QUALIFY story_rank <= 10) best"""

SENTIMENT_CORRELATION = f"""{_BASE_CTES}
    SELECT platform, topic, count(*) AS story_count, avg(shares) AS mean_shares,
           nullif(corr(sentiment, ln(1 + shares)), 'NaN') AS correlation
    FROM finals
    JOIN (SELECT id_link, avg(DISTINCT sentiment_title) AS sentiment FROM topic_news
          WHERE sentiment_title IS NOT NULL GROUP BY id_link) USING (id_link)
    GROUP BY platform, topic"""

SOURCE_SCORECARD = f"""{_BASE_CTES},
    named AS (SELECT {replace_non_letters("source_name")} AS outlet, * FROM topic_news),
    won AS (
        SELECT outlet, sum(shares) AS shares
        FROM (SELECT DISTINCT outlet, id_link FROM named)
        JOIN (SELECT id_link, max(shares) AS shares FROM finals GROUP BY id_link, platform)
        USING (id_link) GROUP BY outlet)
    SELECT n.outlet, count(DISTINCT id_link) AS story_count, count(DISTINCT topic) AS topic_count,
           avg(sentiment_title) AS mean_sentiment, coalesce(max(shares), 0) AS total_shares
    FROM named n LEFT JOIN won ON won.outlet IS NOT DISTINCT FROM n.outlet GROUP BY n.outlet"""

UNIONED_SHARDS = "SELECT * FROM popularity"

MILESTONES = f"""{_BASE_CTES}
    SELECT *, published_at + to_minutes(20 * slot_no) AS reached_at
    FROM (SELECT platform, id_link, min(slot) + 1 AS slot_no FROM slots WHERE x >= 100 GROUP BY ALL)
    LEFT JOIN (SELECT id_link, min(publish_date) AS published_at FROM topic_news GROUP BY id_link)
    USING (id_link)"""

TIMELINE = f"""{_BASE_CTES},
    levels AS (
        SELECT platform, topic, id_link, slot,
               greatest(max(max(x)) OVER (PARTITION BY platform, topic, id_link ORDER BY slot), 0) AS level
        FROM slots GROUP BY platform, topic, id_link, slot),
    gains AS (
        SELECT *, level - lag(level, 1, 0) OVER (PARTITION BY platform, topic, id_link ORDER BY slot) AS gain
        FROM levels)
    SELECT platform, topic, date_trunc('hour', published + to_minutes(20 * slot)) AS hour_start,
           sum(gain) AS shares_won, count(DISTINCT id_link) AS story_count
    FROM gains LEFT JOIN (SELECT id_link, min(publish_date) AS published FROM topic_news GROUP BY ALL) USING (id_link)
    WHERE gain > 0 GROUP BY ALL"""
