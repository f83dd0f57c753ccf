"""DuckDB reference SQL for the meter queries."""

from itertools import combinations

from tallymill.plans.meters import (
    CIRCUITS,
    FILE_COLUMNS,
    FILE_MEASURES,
    MEASURES,
    TEXT_COLUMNS,
)
from tallymill.queries.common_sql import try_cast_decimal, try_cast_integer

_KEY_COLUMNS = "meter_id, reading_date, reading_time"


def _is_missing_sql(cell: str) -> str:
    return f"(coalesce({cell}, '') IN ('', '?'))"


def _parse_measure_sql(cell: str) -> str:
    return try_cast_decimal(cell, "FLOAT", " *")


def _parse_timestamp_sql(date_expr: str, time_expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({date_expr}, '\d\d?/\d\d?/\d{{4}}')
                      AND regexp_full_match({time_expr}, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                     THEN try_strptime({date_expr} || ' ' || {time_expr}, '%d/%m/%Y %H:%M:%S') END"""


def _min_max_scale_sql(value: str, window: str = "") -> str:
    min_expr = f"min({value}) OVER ({window})"
    max_expr = f"max({value}) OVER ({window})"
    return f"""CASE WHEN {value} IS NULL THEN NULL WHEN {min_expr} = {max_expr} THEN 0.5
                    ELSE ({value} - {min_expr}) / ({max_expr} - {min_expr}) END"""


def _unpivot_sql(source: str, measures: tuple[str, ...]) -> str:
    selects = (
        f"SELECT *, '{name}' AS measure, {name} AS x FROM {source}" for name in measures
    )
    return " UNION ALL ".join(selects)


COMPLETE_READINGS = f"SELECT * FROM meter_readings WHERE NOT ({' OR '.join(map(_is_missing_sql, TEXT_COLUMNS))})"

_BASE_CTES = f"""
    WITH cleaned AS (
        SELECT {_KEY_COLUMNS}, {", ".join(f"({_parse_measure_sql(name)})::DOUBLE AS {name}" for name in MEASURES)}
        FROM ({COMPLETE_READINGS})),
    stacked AS ({_unpivot_sql("cleaned", MEASURES)}),
    timed AS (
        SELECT meter_id, {_parse_timestamp_sql("reading_date", "reading_time")} AS read_at,
               {try_cast_decimal("global_active_power", padding=" *")} AS power,
               {_is_missing_sql("global_active_power")} AS silent
        FROM meter_readings WHERE read_at IS NOT NULL)"""

_SUMMARY_AGGREGATES = """min(x) AS min_value, max(x) AS max_value, count(x) AS value_count,
                 avg(x) AS mean_value, stddev_samp(x) AS std_dev"""

_PARSED_LINES = r"""
    SELECT file_name, line, string_split(line, ';') AS f
    FROM (SELECT file_name, unnest(regexp_split_to_array(content, '\r?\n')[2:]) AS line
          FROM meter_files)
    WHERE line <> ''"""

EXPORT_CELLS = f"""
    SELECT {", ".join(f"nullif(f[{index}], '') AS {name}" for index, name in enumerate(FILE_COLUMNS, 1))}
    FROM ({_PARSED_LINES}) WHERE trim(line) <> ''"""

EXPORT_PROFILE = f"""
    WITH cleaned AS (
        SELECT {", ".join(f"({_parse_measure_sql(name)})::DOUBLE AS {name}" for name in FILE_MEASURES)}
        FROM (SELECT * FROM ({EXPORT_CELLS}) WHERE NOT ({" OR ".join(map(_is_missing_sql, FILE_COLUMNS))})))
    SELECT measure, {_SUMMARY_AGGREGATES}, avg(scaled) AS scaled_mean
    FROM (SELECT measure, x, {_min_max_scale_sql("x", "PARTITION BY measure")} AS scaled
          FROM ({_unpivot_sql("cleaned", FILE_MEASURES)}))
    GROUP BY measure"""

_FIELD_CASTS = {
    "meter_id": try_cast_integer("f[1]", " *"),
    "read_at": _parse_timestamp_sql("f[2]", "f[3]"),
    **{
        name: _parse_measure_sql(f"f[{index}]")
        for index, name in enumerate(MEASURES, 4)
    },
}
_VALIDATED_FIELDS = [
    *_FIELD_CASTS.values(),
    *(try_cast_decimal(f"f[{index}]", padding=" *") for index in (8, 9, 10)),
]

CLASSIFIED_LINES = f"""
    SELECT file_name, line,
           CASE WHEN len(f) <> 10 THEN 'malformed'
                WHEN list_has_any(f, ['', '?']) THEN 'incomplete'
                WHEN {" OR ".join(f"({field}) IS NULL" for field in _VALIDATED_FIELDS)} THEN 'invalid'
                ELSE 'ok' END AS status,
           {", ".join(f"if(status = 'ok', {expr}, NULL) AS {name}" for name, expr in _FIELD_CASTS.items())}
    FROM ({_PARSED_LINES})"""

PROFILE = (
    f"{_BASE_CTES} SELECT measure, {_SUMMARY_AGGREGATES} FROM stacked GROUP BY measure"
)
MEASURE_RANGES = f"SELECT measure, min_value, max_value, value_count FROM ({PROFILE})"
MOMENTS = f"SELECT measure, mean_value, std_dev FROM ({PROFILE})"

PROFILE_BY_METER = f"""{_BASE_CTES}
    SELECT meter_id, measure, {_SUMMARY_AGGREGATES} FROM stacked WHERE x IS NOT NULL GROUP BY ALL"""

SCALED_READINGS = f"""{_BASE_CTES}
    SELECT {_KEY_COLUMNS}, {", ".join(f"{_min_max_scale_sql(name)} AS normalized_{name}" for name in MEASURES)}
    FROM cleaned"""

_MISSING_COUNT_EXPR = " + ".join(
    f"{_is_missing_sql(name)}::INT" for name in TEXT_COLUMNS
)

MISSING_VALUE_AUDIT = " UNION ALL ".join(f"""SELECT '{name}' AS column_name,
               count(*) FILTER (coalesce({name}, '') = '') AS blank_count,
               count(*) FILTER ({name} = '?') AS marked_count,
               count(*) FILTER ({_is_missing_sql(name)} AND {_MISSING_COUNT_EXPR} = 1) AS sole_cause_count,
               count(*) FILTER ({_MISSING_COUNT_EXPR} = 0) AS complete_rows
        FROM meter_readings""" for name in TEXT_COLUMNS)

LOAD_PROFILE = f"""{_BASE_CTES}
    SELECT meter_id, isodow(read_at) >= 6 AS weekend, hour(read_at)::INT AS hour_of_day,
           count(*) AS reading_count, avg(power) AS mean_power, median(power) AS median_power,
           max(power) AS max_power
    FROM timed WHERE power IS NOT NULL GROUP BY ALL"""

DAILY_ENERGY = f"""
    WITH parsed AS (
        SELECT meter_id, {_parse_timestamp_sql("reading_date", "reading_time")} AS read_at,
               {try_cast_decimal("global_active_power", padding=" *")} * 1000 / 60 AS total_wh,
               {", ".join(f"{try_cast_decimal(name, padding=' *')} AS {name}_wh" for name in CIRCUITS)}
        FROM meter_readings),
    minutes AS (
        SELECT meter_id, date_trunc('minute', read_at) AS minute, avg(COLUMNS('_wh'))
        FROM parsed WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL)
    SELECT *, total_wh - {" - ".join(f"{name}_wh" for name in CIRCUITS)} AS unmetered_wh
    FROM (SELECT meter_id, minute::DATE AS reading_day, count(*) AS minute_count, sum(COLUMNS('_wh'))
          FROM minutes GROUP BY ALL)"""

CORRELATIONS = _BASE_CTES + " UNION ALL ".join(
    f""" SELECT '{measure1}' AS measure1, '{measure2}' AS measure2,
                count({measure1} + {measure2}) AS pair_count,
                nullif(corr({measure1}, {measure2}), 'NaN') AS correlation
         FROM cleaned""" for measure1, measure2 in combinations(sorted(MEASURES), 2)
)

OUTLIERS = f"""{_BASE_CTES}
    SELECT {_KEY_COLUMNS}, measure, x AS measured_value,
           (x - avg(x) OVER same) / nullif(stddev_samp(x) OVER same, 0) AS z_score
    FROM stacked WINDOW same AS (PARTITION BY measure) QUALIFY abs(z_score) > 3"""

CONCATENATED_LINES = f"SELECT concat_ws(',', meter_id, {', '.join(TEXT_COLUMNS)}) AS line FROM ({COMPLETE_READINGS})"

NULL_NORMALIZED_READINGS = f"""
    SELECT meter_id, {", ".join(f"nullif({name}, '?') AS {name}" for name in TEXT_COLUMNS)}
    FROM meter_readings"""

FLOAT_READINGS = f"""
    SELECT * REPLACE ({", ".join(f"{_parse_measure_sql(name)} AS {name}" for name in MEASURES)})
    FROM meter_readings"""

HOURLY_LOAD = f"""{_BASE_CTES}
    SELECT meter_id, date_trunc('hour', read_at) AS hour_start, count(*) AS reading_count,
           avg(power) AS mean_power, max(power) AS max_power
    FROM (SELECT DISTINCT meter_id, read_at, power FROM timed WHERE power IS NOT NULL)
    GROUP BY ALL"""

OUTAGES = f"""{_BASE_CTES},
    marked AS (
        SELECT *, read_at > lag(read_at) OVER (PARTITION BY meter_id ORDER BY read_at)
                            + INTERVAL 300 SECOND AS opens
        FROM (SELECT DISTINCT meter_id, read_at FROM timed WHERE silent))
    SELECT meter_id, min(read_at) AS started_at, max(read_at) AS ended_at, count(*) AS missing_count
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY meter_id ORDER BY read_at) AS outage
          FROM marked)
    GROUP BY meter_id, outage"""

MINUTE_SERIES = f"""{_BASE_CTES},
    measured AS (
        SELECT meter_id, date_trunc('minute', read_at)::TIMESTAMP AS first, avg(power) AS power, count(*) AS n
        FROM timed WHERE power IS NOT NULL GROUP BY ALL),
    spans AS (
        SELECT *, date_diff('minute', first, lead(first) OVER later) AS gap, lead(power) OVER later AS next
        FROM measured WINDOW later AS (PARTITION BY meter_id ORDER BY first))
    SELECT meter_id, first + to_minutes(step) AS minute_start,
           if(step = 0, power, (power * (gap - step) + next * step) / gap) AS power,
           if(step = 0, n, 0) AS reading_count
    FROM (SELECT *, unnest(range(if(gap <= 60, gap, 1))) AS step FROM spans)"""

INCOMING_DATA_DRIFT = f"""{_BASE_CTES},
    delivered AS MATERIALIZED ({CLASSIFIED_LINES}),
    ranked AS (
        SELECT *, min(x) FILTER (old) OVER whole AS low, max(x) FILTER (old) OVER whole AS high,
               abs(sum(old::INT) OVER up_to / nullif(sum(old::INT) OVER whole, 0)
                   - sum(1 - old::INT) OVER up_to / nullif(sum(1 - old::INT) OVER whole, 0)) AS gap
        FROM (SELECT measure, x, true AS old FROM stacked
              UNION ALL SELECT measure, x, false FROM ({_unpivot_sql("delivered", MEASURES)}))
        WHERE x IS NOT NULL WINDOW whole AS (PARTITION BY measure), up_to AS (PARTITION BY measure ORDER BY x))
    SELECT measure, count(*) FILTER (old) AS stored_count, count(*) FILTER (NOT old) AS delivered_count,
           if(count(gap) > 0, count(*) FILTER (x < low), NULL) AS below_range,
           if(count(gap) > 0, count(*) FILTER (x > high), NULL) AS above_range, max(gap) AS distance
    FROM (SELECT unnest({list(MEASURES)}) AS measure) LEFT JOIN ranked USING (measure) GROUP BY measure"""
