"""Independent SQL statements (DuckDB dialect) stating what the data-quality reports
return; see ``playmetrics.plans.star_sql`` for how they are used."""

from __future__ import annotations

from playmetrics.plans.star_sql import (
    APP_CANDIDATES_CTES,
    CATALOG_CTES,
    ENRICHED_CTES,
    FACT_CTES,
    clean_field_sql,
    split_sql,
)
from playmetrics.schemas import EXPECTED_SERIES_DAYS

INCOMPLETE_SERIES_DAILY_SQL = f"""
WITH c AS (SELECT app_id, count(*) AS n FROM player_daily WHERE app_id IS NOT NULL GROUP BY app_id)
SELECT d.app_id, d.Time, d.Playercount, c.n AS date_count
FROM player_daily d LEFT JOIN c ON d.app_id = c.app_id
WHERE c.n IS NULL OR c.n <> {EXPECTED_SERIES_DAYS}
"""

INCOMPLETE_SERIES_HOURLY_SQL = f"""
WITH {FACT_CTES},
c AS (SELECT appid, count(*) AS n FROM hourly_part GROUP BY appid)
SELECT h.appid, h.date, CAST(h.Playercount AS DOUBLE) AS Playercount, c.n AS date_count
FROM hourly_part h JOIN c USING (appid)
WHERE c.n <> {EXPECTED_SERIES_DAYS}
"""

ROWS_WITH_NULLS_DAILY_SQL = """
SELECT * FROM player_daily WHERE app_id IS NULL OR Time IS NULL OR Playercount IS NULL
"""

ROWS_WITH_NULLS_PRICES_SQL = """
SELECT * FROM price_history
WHERE app_id IS NULL OR Date IS NULL OR Initialprice IS NULL OR Finalprice IS NULL OR Discount IS NULL
"""

DUPLICATE_READINGS_DAILY_SQL = """
WITH c AS (SELECT app_id, Time, count(*) AS copies FROM player_daily GROUP BY app_id, Time HAVING count(*) > 1)
SELECT d.app_id, d.Time, d.Playercount, c.copies
FROM player_daily d JOIN c ON d.app_id IS NOT DISTINCT FROM c.app_id AND d.Time = c.Time
"""

DUPLICATE_READINGS_HOURLY_SQL = """
WITH c AS (SELECT app_id, Time, count(*) AS copies FROM player_hourly GROUP BY app_id, Time HAVING count(*) > 1)
SELECT h.app_id, h.Time, h.Playercount, h.received_at, c.copies
FROM player_hourly h JOIN c ON h.app_id IS NOT DISTINCT FROM c.app_id AND h.Time = c.Time
"""

DUPLICATE_FACT_ROWS_SQL = f"""
WITH {FACT_CTES},
c AS (SELECT appid, date, count(*) AS copies FROM facts GROUP BY appid, date HAVING count(*) > 1)
SELECT f.*, c.copies FROM facts f JOIN c USING (appid, date)
"""

DUPLICATE_FACT_ROW_COUNT_SQL = f"""
WITH {FACT_CTES},
c AS (SELECT count(*) AS n FROM facts GROUP BY appid, date HAVING count(*) > 1)
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS duplicate_rows FROM c
"""

PRICE_DAYS_PER_APP_SQL = """
SELECT app_id, count(*) AS price_rows, count(DISTINCT Date) AS distinct_dates,
       min(TRY_CAST(Date AS DATE)) AS first_date, max(TRY_CAST(Date AS DATE)) AS last_date
FROM price_history GROUP BY app_id
"""

ALL_NULL_DAYS_HOURLY_SQL = """
SELECT app_id, CAST(TRY_CAST(Time AS TIMESTAMP) AS DATE) AS date, count(*) AS readings
FROM player_hourly
WHERE app_id IS NOT NULL AND TRY_CAST(Time AS TIMESTAMP) IS NOT NULL
GROUP BY 1, 2 HAVING count(Playercount) = 0
"""

NULL_ONLY_SERIES_SQL = """
SELECT app_id, count(*) AS row_count FROM player_daily
WHERE app_id IS NOT NULL GROUP BY app_id HAVING count(Playercount) = 0
"""

FINAL_PRICE_CONSISTENCY_SQL = """
SELECT *, Initialprice * (100 - Discount) / 100 AS expected_final
FROM price_history
WHERE Finalprice IS NULL OR abs(Finalprice - Initialprice * (100 - Discount) / 100) > 0.01
"""

LATE_READINGS_SQL = """
SELECT app_id, Time, Playercount, received_at,
       date_diff('microsecond', TRY_CAST(Time AS TIMESTAMP), timezone('UTC', received_at)) / 3600000000.0
         AS delay_hours
FROM player_hourly
WHERE timezone('UTC', received_at)
      > CAST(CAST(TRY_CAST(Time AS TIMESTAMP) AS DATE) AS TIMESTAMP) + INTERVAL 72 HOUR
"""

DUPLICATE_NAMES_SQL = """
SELECT a.* FROM app_info a
WHERE (SELECT count(*) FROM app_info b WHERE b.name IS NOT DISTINCT FROM a.name) > 1
ORDER BY a.name NULLS LAST, a.line_no
"""

_APPS = f"""
{APP_CANDIDATES_CTES},
apps AS (
  SELECT appid, type, name, parsed AS releasedate, CAST(trunc(freetoplay) AS BIGINT) AS freetoplay
  FROM app_cand WHERE parsed IS NOT NULL AND freetoplay IS NOT NULL
)"""

ORPHAN_FACTS_SQL = f"""
WITH {_APPS},
src AS (
  SELECT 'player_hourly' AS source, app_id FROM player_hourly
  UNION ALL SELECT 'player_daily', app_id FROM player_daily
  UNION ALL SELECT 'price_history', app_id FROM price_history
)
SELECT source, app_id, count(*) AS row_count FROM src
WHERE app_id IS NULL OR app_id NOT IN (SELECT appid FROM apps WHERE appid IS NOT NULL)
GROUP BY source, app_id
"""

FEED_OVERLAP_SQL = f"""
WITH {FACT_CTES},
h AS (SELECT DISTINCT appid, date FROM hourly_part),
d AS (SELECT DISTINCT appid, date FROM daily_part)
SELECT appid,
       (SELECT count(*) FROM h WHERE h.appid = a.appid) AS hourly_days,
       (SELECT count(*) FROM d WHERE d.appid = a.appid) AS daily_days,
       (SELECT count(*) FROM h JOIN d USING (appid, date) WHERE h.appid = a.appid) AS shared_days
FROM (SELECT appid FROM h INTERSECT SELECT appid FROM d) a
"""

ENRICHED_FANOUT_SQL = f"""
WITH {ENRICHED_CTES}
SELECT appid, date, count(*) AS row_count FROM enriched GROUP BY appid, date HAVING count(*) > 1
"""

DIMENSION_KEY_DUPLICATES_SQL = f"""
WITH {ENRICHED_CTES},
keyed AS (
  SELECT 'app' AS dimension, appid FROM apps
  UNION ALL SELECT 'developer', appid FROM devs
  UNION ALL SELECT 'publisher', appid FROM pubs
  UNION ALL SELECT 'language_count', appid FROM (SELECT DISTINCT appid, language_count FROM lang_bridge)
)
SELECT dimension, appid, count(*) AS row_count FROM keyed
WHERE appid IS NOT NULL GROUP BY dimension, appid HAVING count(*) > 1
"""

DIMENSION_COVERAGE_SQL = f"""
WITH {ENRICHED_CTES},
genre_rows AS (
  SELECT TRY_CAST(fields[1] AS BIGINT) AS appid, unnest([fields[2], fields[3], fields[4]]) AS genre
  FROM cat_parsed WHERE file = 'genres'
),
fact_apps AS (SELECT DISTINCT appid FROM facts WHERE appid IN (SELECT appid FROM apps)),
dims AS (
  SELECT 'developer' AS dimension, appid FROM devs
  UNION ALL SELECT 'publisher', appid FROM pubs
  UNION ALL SELECT 'language', appid FROM lang_bridge
  UNION ALL SELECT 'genre', appid FROM genre_rows
    WHERE appid IS NOT NULL AND genre IS NOT NULL AND genre <> '60'
  UNION ALL SELECT 'price', appid FROM prices
),
names AS (SELECT unnest(['developer', 'publisher', 'language', 'genre', 'price']) AS dimension),
c AS (
  SELECT n.dimension, (SELECT count(*) FROM fact_apps) AS fact_apps,
         (SELECT count(*) FROM fact_apps f
           WHERE f.appid IN (SELECT appid FROM dims d WHERE d.dimension = n.dimension)) AS covered_apps
  FROM names n
)
SELECT dimension, fact_apps, covered_apps, CAST(covered_apps AS DOUBLE) / fact_apps AS share FROM c
"""

FACTS_BEFORE_RELEASE_SUMMARY_SQL = f"""
WITH {ENRICHED_CTES},
b AS (SELECT appid, release_date, count(*) AS before_rows FROM enriched
      WHERE release_date > date GROUP BY appid, release_date),
f AS (SELECT appid, min(date) AS first_date FROM enriched GROUP BY appid)
SELECT b.appid, b.release_date, b.before_rows, f.first_date,
       CAST(date_diff('day', f.first_date, b.release_date) AS BIGINT) AS days_early
FROM b JOIN f USING (appid)
"""

APPS_WITHOUT_FACTS_SQL = f"""
WITH {ENRICHED_CTES}
SELECT * FROM apps WHERE appid NOT IN (SELECT appid FROM facts)
"""


def _profile(table: str, columns: list[str]) -> str:
    parts = [
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
        f"count(*) - count({c}) AS null_count, count(DISTINCT {c}) AS distinct_count FROM {table}"
        for c in columns
    ]
    return "\nUNION ALL ".join(parts)


PROFILE_RAW_TABLES_SQL = "\nUNION ALL ".join([
    _profile("app_info", ["line_no", "appid", "type", "name", "releasedate", "freetoplay"]),
    _profile("catalog_lines", ["line_id", "file", "line"]),
    _profile("player_hourly", ["app_id", "Time", "Playercount", "received_at"]),
    _profile("player_daily", ["app_id", "Time", "Playercount"]),
    _profile("price_history", ["app_id", "Date", "Initialprice", "Finalprice", "Discount"]),
])

PROFILE_CATALOG_FILES_SQL = f"""
WITH {CATALOG_CTES},
counted AS (
  SELECT c.file, c.line,
         CASE WHEN c.line <> '' THEN len({split_sql("c.line")}) END AS n,
         TRY_CAST({clean_field_sql(split_sql("c.line") + "[1]")} AS BIGINT) AS app,
         w.width
  FROM catalog_lines c LEFT JOIN cat_widths w USING (file)
)
SELECT file, count(*) AS lines, count(*) FILTER (WHERE line = '') AS blank_lines,
       count(*) FILTER (WHERE line <> '' AND n > width) AS over_long,
       count(*) FILTER (WHERE line <> '' AND n <= width) AS kept,
       count(DISTINCT CASE WHEN line <> '' AND n <= width THEN app END) AS distinct_apps,
       CAST(max(n) AS BIGINT) AS max_fields, CAST(width AS BIGINT) AS width
FROM counted GROUP BY file, width
"""

TAG_BRIDGE_CTE = f"""
tag_lines AS (
  SELECT {split_sql("line")} AS raw
  FROM catalog_lines WHERE file = 'tags' AND line <> ''
),
tag_pairs AS (
  SELECT DISTINCT appid, tag FROM (
    SELECT TRY_CAST({clean_field_sql('raw[1]')} AS BIGINT) AS appid,
           unnest(list_transform(raw[2:], lambda f: {clean_field_sql('f')})) AS tag
    FROM tag_lines)
  WHERE appid IS NOT NULL AND tag IS NOT NULL
)"""

TAG_BRIDGE_SQL = f"""
WITH {TAG_BRIDGE_CTE}
SELECT appid, tag FROM tag_pairs
"""

TAG_POPULARITY_SQL = f"""
WITH {TAG_BRIDGE_CTE}
SELECT tag, count(DISTINCT appid) AS apps FROM tag_pairs GROUP BY tag
"""

PACKAGE_BRIDGE_SQL = f"""
WITH {CATALOG_CTES}
SELECT DISTINCT TRY_CAST(fields[1] AS BIGINT) AS appid, TRY_CAST(fields[2] AS BIGINT) AS packageid,
       fields[3] AS title
FROM cat_parsed
WHERE file = 'packages' AND TRY_CAST(fields[1] AS BIGINT) IS NOT NULL AND TRY_CAST(fields[2] AS BIGINT) IS NOT NULL
"""
