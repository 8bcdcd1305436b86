"""Independent SQL statements (DuckDB dialect) stating the final results of the streaming
jobs once the whole input has arrived; see ``playmetrics.plans.star_sql`` for their use."""

from __future__ import annotations

from playmetrics.plans.star_sql import enriched_ctes
from playmetrics.schemas import LATENESS_HOURS

ON_TIME_CTE = f"""
on_time AS (
  SELECT app_id, Time, Playercount, CAST(TRY_CAST(Time AS TIMESTAMP) AS DATE) AS date
  FROM player_hourly
  WHERE timezone('UTC', received_at)
        <= CAST(CAST(TRY_CAST(Time AS TIMESTAMP) AS DATE) AS TIMESTAMP) + INTERVAL {LATENESS_HOURS + 24} HOUR
)"""

STREAM_HOURLY_TO_DAILY_SQL = f"""
WITH {ON_TIME_CTE}
SELECT app_id AS appid, date, CAST(round_even(avg(Playercount), 0) AS DOUBLE) AS Playercount,
       count(Playercount) AS readings
FROM on_time WHERE app_id IS NOT NULL AND date IS NOT NULL
GROUP BY 1, 2 HAVING count(Playercount) > 0
"""

# The enriched view with the hourly part of the facts taken from on-time readings only.
STREAM_PLAYER_COUNTS_ENRICHED_SQL = f"""
WITH {ON_TIME_CTE},
{enriched_ctes("on_time")}
SELECT * FROM enriched
"""

HOURLY_READING_UPSERT_SQL = """
SELECT app_id, reading_time, Playercount, received_at FROM (
  SELECT app_id, TRY_CAST(Time AS TIMESTAMP) AS reading_time, Playercount, received_at,
         row_number() OVER (PARTITION BY app_id, TRY_CAST(Time AS TIMESTAMP)
                            ORDER BY received_at DESC, Playercount DESC NULLS LAST) AS rn
  FROM player_hourly
  WHERE app_id IS NOT NULL AND TRY_CAST(Time AS TIMESTAMP) IS NOT NULL)
WHERE rn = 1
"""

LATE_READING_BACKFILL_SQL = f"""
WITH timed AS (
  SELECT app_id AS appid, CAST(TRY_CAST(Time AS TIMESTAMP) AS DATE) AS date, Playercount,
         timezone('UTC', received_at) > CAST(CAST(TRY_CAST(Time AS TIMESTAMP) AS DATE) AS TIMESTAMP)
                                        + INTERVAL {LATENESS_HOURS + 24} HOUR AS late
  FROM player_hourly)
SELECT appid, date, CAST(round_even(avg(Playercount) FILTER (NOT late), 0) AS DOUBLE) AS published_players,
       CAST(round_even(avg(Playercount), 0) AS DOUBLE) AS corrected_players,
       count(Playercount) FILTER (late) AS late_count
FROM timed WHERE appid IS NOT NULL AND date IS NOT NULL
GROUP BY 1, 2 HAVING count(Playercount) FILTER (late) > 0
"""
