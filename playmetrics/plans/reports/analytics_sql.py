"""Independent SQL statements (DuckDB dialect) stating what the series, price, genre and
portfolio reports return; see ``playmetrics.plans.star_sql`` for how they are used."""

from __future__ import annotations

from playmetrics.plans.star_sql import ENRICHED_CTES, FACT_CTES, GENRE_INDICATOR_CTE, PRICE_FACT_CTE
from playmetrics.schemas import GENRE_GROUPS, GENRE_INDICATORS

_NINE = ", ".join(f"'{g}'" for g in GENRE_INDICATORS)

# ---------------------------------------------------------------------------------------------
# Series
# ---------------------------------------------------------------------------------------------
WEEKLY_PLAYER_COUNTS_SQL = f"""
WITH {FACT_CTES}
SELECT appid, year, week, min(week_start_date) AS week_start_date, count(*) AS days,
       avg(Playercount) AS mean_players, max(Playercount) AS max_players
FROM facts GROUP BY appid, year, week
"""

TOP_APPS_PER_WEEK_SQL = f"""
WITH {FACT_CTES},
w AS (SELECT year, week, appid, avg(Playercount) AS mean_players FROM facts GROUP BY year, week, appid),
r AS (SELECT *, row_number() OVER (PARTITION BY year, week ORDER BY mean_players DESC, appid) AS rank FROM w)
SELECT year, week, CAST(rank AS BIGINT) AS rank, appid, mean_players FROM r WHERE rank <= 10
"""

ROLLING_7DAY_PLAYERS_SQL = f"""
WITH {FACT_CTES},
d AS (SELECT appid, date, count(*) AS n, sum(Playercount) AS s FROM facts GROUP BY appid, date)
SELECT appid, date,
       CAST(sum(n) OVER w AS BIGINT) AS rows_in_window, sum(s) OVER w / sum(n) OVER w AS rolling_mean
FROM d
WINDOW w AS (PARTITION BY appid ORDER BY date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
"""

DAY_OVER_DAY_CHANGE_SQL = f"""
WITH {FACT_CTES},
d AS (SELECT appid, date, avg(Playercount) AS value FROM facts GROUP BY appid, date),
p AS (SELECT *, lag(date) OVER w AS prev_date, lag(value) OVER w AS prev_value
      FROM d WINDOW w AS (PARTITION BY appid ORDER BY date))
SELECT appid, date, value, prev_date, prev_value, value - prev_value AS change,
       CASE WHEN prev_value <> 0 THEN (value - prev_value) / prev_value END AS pct_change
FROM p
"""

SERIES_GAPS_SQL = f"""
WITH {FACT_CTES},
d AS (SELECT DISTINCT appid, date FROM facts),
n AS (SELECT appid, date, lead(date) OVER (PARTITION BY appid ORDER BY date) AS nxt FROM d)
SELECT appid, CAST(date + INTERVAL 1 DAY AS DATE) AS gap_start, CAST(nxt - INTERVAL 1 DAY AS DATE) AS gap_end,
       CAST(date_diff('day', date, nxt) - 1 AS BIGINT) AS missing_days
FROM n WHERE date_diff('day', date, nxt) > 1
"""

WEEKDAY_PROFILE_SQL = f"""
WITH {FACT_CTES},
w AS (SELECT appid, CAST(isodow(date) AS BIGINT) AS weekday, avg(Playercount) AS weekday_mean
      FROM facts GROUP BY 1, 2),
a AS (SELECT appid, avg(Playercount) AS app_mean FROM facts GROUP BY appid)
SELECT appid, weekday, weekday_mean, app_mean,
       CASE WHEN app_mean <> 0 THEN weekday_mean / app_mean END AS ratio
FROM w JOIN a USING (appid)
"""

MONTHLY_SEASONALITY_SQL = f"""
WITH {FACT_CTES},
m AS (SELECT appid, CAST(month(date) AS BIGINT) AS month, avg(Playercount) AS mm, count(*) AS n
      FROM facts GROUP BY 1, 2),
a AS (SELECT appid, avg(Playercount) AS am FROM facts GROUP BY appid),
j AS (SELECT month, n, CASE WHEN am <> 0 THEN mm / am END AS idx FROM m JOIN a USING (appid))
SELECT month, count(idx) AS apps, avg(idx) AS mean_index, CAST(sum(n) AS BIGINT) AS fact_rows
FROM j GROUP BY month
"""

HOURLY_PROFILE_SQL = """
SELECT app_id, CAST(hour(TRY_CAST(Time AS TIMESTAMP)) AS BIGINT) AS hour, count(*) AS readings,
       avg(Playercount) AS mean_players
FROM player_hourly
WHERE app_id IS NOT NULL AND Playercount IS NOT NULL AND TRY_CAST(Time AS TIMESTAMP) IS NOT NULL
GROUP BY 1, 2
"""

PEAK_PLAYERS_SQL = """
WITH r AS (SELECT app_id, TRY_CAST(Time AS TIMESTAMP) AS t, Playercount FROM player_hourly
           WHERE app_id IS NOT NULL),
m AS (SELECT app_id, count(*) AS readings, max(Playercount) AS max_players FROM r GROUP BY app_id)
SELECT m.app_id, m.readings, m.max_players,
       (SELECT min(t) FROM r WHERE r.app_id = m.app_id AND r.Playercount = m.max_players) AS peak_time
FROM m
"""

APPS_REPORTING_PER_DAY_SQL = f"""
WITH {FACT_CTES},
tagged AS (SELECT appid, date, 'hourly' AS feed FROM hourly_part
           UNION ALL SELECT appid, date, 'daily' FROM daily_part)
SELECT date, count(DISTINCT appid) FILTER (WHERE feed = 'hourly') AS hourly_apps,
       count(DISTINCT appid) FILTER (WHERE feed = 'daily') AS daily_apps,
       count(DISTINCT appid) AS all_apps
FROM tagged GROUP BY date
"""

APP_SERIES_SQL = """
SELECT * FROM player_hourly WHERE app_id = 7370
"""

# ---------------------------------------------------------------------------------------------
# Prices
# ---------------------------------------------------------------------------------------------
PRICE_CHANGES_SQL = f"""
WITH {PRICE_FACT_CTE},
d AS (SELECT appid, date, min(Initialprice) AS initialprice, max(Discount) AS discount
      FROM prices WHERE appid IS NOT NULL AND date IS NOT NULL GROUP BY appid, date),
p AS (SELECT *, lag(date) OVER w AS prev_date, lag(initialprice) OVER w AS prev_initialprice,
             lag(discount) OVER w AS prev_discount
      FROM d WINDOW w AS (PARTITION BY appid ORDER BY date))
SELECT appid, date, prev_date, prev_initialprice, initialprice, prev_discount, discount
FROM p
WHERE prev_date IS NOT NULL
  AND (initialprice IS DISTINCT FROM prev_initialprice OR discount IS DISTINCT FROM prev_discount)
"""

PROMOTIONS_CTE = f"""
{PRICE_FACT_CTE},
disc AS (SELECT appid, date, max(Discount) AS d FROM prices
         WHERE appid IS NOT NULL AND date IS NOT NULL AND Discount > 0 GROUP BY appid, date),
isl AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY appid ORDER BY date) AS INTEGER) AS grp FROM disc),
promos AS (SELECT appid, min(date) AS start_date, max(date) AS end_date, count(*) AS days,
                  max(d) AS max_discount
           FROM isl GROUP BY appid, grp)"""

PROMOTION_PERIODS_SQL = f"""
WITH {PROMOTIONS_CTE}
SELECT * FROM promos
"""

PROMOTION_UPLIFT_SQL = f"""
WITH {PROMOTIONS_CTE},
{FACT_CTES},
m AS (
  SELECT p.appid, p.start_date, p.end_date,
         avg(f.Playercount) FILTER (WHERE f.date BETWEEN p.start_date AND p.end_date) AS during_mean,
         avg(f.Playercount) FILTER (WHERE f.date BETWEEN p.start_date - INTERVAL 7 DAY
                                                   AND p.start_date - INTERVAL 1 DAY) AS before_mean
  FROM promos p LEFT JOIN facts f
    ON f.appid = p.appid AND f.date BETWEEN p.start_date - INTERVAL 7 DAY AND p.end_date
  GROUP BY p.appid, p.start_date, p.end_date
)
SELECT appid, start_date, end_date, during_mean, before_mean,
       CASE WHEN before_mean <> 0 THEN during_mean / before_mean - 1 END AS uplift
FROM m
"""

DISCOUNT_EFFECT_SQL = f"""
WITH {FACT_CTES},
{PRICE_FACT_CTE},
j AS (SELECT f.appid, f.Playercount, p.Discount FROM facts f JOIN prices p USING (appid, date)),
a AS (SELECT appid, count(*) FILTER (WHERE Discount > 0) AS discount_rows,
             count(*) FILTER (WHERE Discount = 0) AS full_price_rows,
             avg(Playercount) FILTER (WHERE Discount > 0) AS mean_players_discount,
             avg(Playercount) FILTER (WHERE Discount = 0) AS mean_players_full
      FROM j GROUP BY appid)
SELECT *, CASE WHEN mean_players_full <> 0 THEN mean_players_discount / mean_players_full - 1 END AS uplift
FROM a
"""

PRICE_ASOF_PLAYER_COUNTS_SQL = f"""
WITH {FACT_CTES},
{PRICE_FACT_CTE},
pd AS (SELECT DISTINCT appid, date AS price_date FROM prices WHERE date IS NOT NULL),
fa AS (SELECT f.appid, f.date, f.Playercount, pd.price_date
       FROM facts f ASOF LEFT JOIN pd ON f.appid = pd.appid AND f.date >= pd.price_date)
SELECT fa.appid, fa.date, fa.Playercount, fa.price_date, p.Initialprice, p.Discount,
       CAST(date_diff('day', fa.price_date, fa.date) AS BIGINT) AS days_since_price
FROM fa LEFT JOIN prices p ON p.appid = fa.appid AND p.date = fa.price_date
"""

PRICE_COVERAGE_SQL = f"""
WITH {FACT_CTES},
{PRICE_FACT_CTE},
fd AS (SELECT DISTINCT appid, date FROM facts),
pd AS (SELECT DISTINCT appid, date FROM prices WHERE date IS NOT NULL),
c AS (SELECT fd.appid, count(*) AS fact_dates, count(pd.date) AS priced_dates
      FROM fd LEFT JOIN pd USING (appid, date) GROUP BY fd.appid),
s AS (SELECT appid, min(date) AS first_price_date, max(date) AS last_price_date FROM prices GROUP BY appid)
SELECT c.appid, c.fact_dates, c.priced_dates, s.first_price_date, s.last_price_date,
       CAST(c.priced_dates AS DOUBLE) / c.fact_dates AS coverage
FROM c LEFT JOIN s USING (appid)
"""

# ---------------------------------------------------------------------------------------------
# Genres
# ---------------------------------------------------------------------------------------------
_APP_GROUPS = f"""
{GENRE_INDICATOR_CTE},
app_groups AS (SELECT DISTINCT appid, grp AS genre_group FROM genre_pairs WHERE grp IN ({_NINE}))"""

GENRE_GROUP_DAILY_PLAYERS_SQL = f"""
WITH {_APP_GROUPS},
{FACT_CTES}
SELECT g.genre_group, f.date, count(DISTINCT f.appid) AS apps, sum(f.Playercount) AS total_players
FROM app_groups g JOIN facts f USING (appid) GROUP BY 1, 2
"""

WEEKLY_GENRE_SHARE_SQL = f"""
WITH {_APP_GROUPS},
{FACT_CTES},
gw AS (SELECT f.year, f.week, g.genre_group, sum(f.Playercount) AS group_players
       FROM app_groups g JOIN facts f USING (appid) GROUP BY 1, 2, 3),
w AS (SELECT year, week, sum(Playercount) AS week_players FROM facts GROUP BY 1, 2)
SELECT gw.year, gw.week, gw.genre_group, gw.group_players, w.week_players,
       CASE WHEN w.week_players <> 0 THEN gw.group_players / w.week_players END AS share
FROM gw JOIN w USING (year, week)
"""

PLAYERS_BY_GENRE_LABEL_SQL = f"""
WITH {GENRE_INDICATOR_CTE},
{FACT_CTES},
pairs AS (SELECT DISTINCT appid, genre FROM genre_long)
SELECT p.genre, count(DISTINCT p.appid) AS apps, count(*) AS fact_rows, avg(f.Playercount) AS mean_players
FROM pairs p JOIN facts f USING (appid) GROUP BY p.genre
"""

GENRE_COOCCURRENCE_SQL = f"""
WITH {_APP_GROUPS}
SELECT a.genre_group AS group_a, b.genre_group AS group_b, count(DISTINCT a.appid) AS apps
FROM app_groups a JOIN app_groups b ON a.appid = b.appid AND a.genre_group < b.genre_group
GROUP BY 1, 2
"""

# ---------------------------------------------------------------------------------------------
# Portfolios
# ---------------------------------------------------------------------------------------------
_APP_STATS = """
app_stats AS (SELECT appid, count(*) AS fact_rows, sum(Playercount) AS s, avg(Playercount) AS app_mean
              FROM facts GROUP BY appid)"""

LANGUAGE_COUNT_VS_PLAYERS_SQL = f"""
WITH {ENRICHED_CTES},
{_APP_STATS},
lc AS (SELECT appid, count(*) AS language_count FROM lang_bridge GROUP BY appid),
j AS (SELECT a.appid, a.app_mean, CAST(coalesce(lc.language_count, 0) AS BIGINT) AS language_count
      FROM app_stats a LEFT JOIN lc USING (appid))
SELECT language_count, count(*) AS apps, avg(app_mean) AS mean_app_players,
       CAST(language_count > 5 AS BIGINT) AS many_languages
FROM j GROUP BY language_count
"""

FREE_TO_PLAY_COMPARISON_SQL = f"""
WITH {ENRICHED_CTES}
SELECT a.freetoplay AS is_free_to_play, f.year, count(DISTINCT f.appid) AS apps, count(*) AS fact_rows,
       avg(f.Playercount) AS mean_players
FROM facts f JOIN apps a USING (appid) GROUP BY 1, 2
"""


def _portfolio_sql(source: str, key: str) -> str:
    return f"""
WITH {ENRICHED_CTES},
{_APP_STATS},
pairs AS (SELECT DISTINCT appid, {key} FROM {source})
SELECT p.{key}, count(DISTINCT p.appid) AS apps,
       count(DISTINCT CASE WHEN s.fact_rows IS NOT NULL THEN p.appid END) AS apps_with_facts,
       CAST(coalesce(sum(s.fact_rows), 0) AS BIGINT) AS fact_rows,
       sum(s.s) / sum(s.fact_rows) AS mean_players
FROM pairs p LEFT JOIN app_stats s USING (appid) GROUP BY p.{key}
"""


DEVELOPER_PORTFOLIO_SQL = _portfolio_sql("devs", "developerfirm")
PUBLISHER_PORTFOLIO_SQL = _portfolio_sql("pubs", "publisher")

RELEASE_YEAR_COHORTS_SQL = f"""
WITH {ENRICHED_CTES},
{_APP_STATS},
c AS (SELECT DISTINCT appid, CAST(year(releasedate) AS BIGINT) AS release_year FROM apps)
SELECT c.release_year, count(DISTINCT c.appid) AS apps,
       count(DISTINCT CASE WHEN s.fact_rows IS NOT NULL THEN c.appid END) AS apps_with_facts,
       CAST(coalesce(sum(s.fact_rows), 0) AS BIGINT) AS fact_rows,
       sum(s.s) / sum(s.fact_rows) AS mean_players
FROM c LEFT JOIN app_stats s USING (appid) GROUP BY c.release_year
"""

_GROUP_FLAGS = ", ".join(
    "max(CASE WHEN genre IN (" + ", ".join("'" + x + "'" for x in labels) + f") THEN 1 ELSE 0 END) AS genre_{grp}"
    for grp, labels in GENRE_GROUPS.items()
)

APP_FEATURE_TABLE_SQL = f"""
WITH {ENRICHED_CTES},
{_APP_STATS},
base AS (SELECT appid, CAST(min(year(releasedate)) AS BIGINT) AS release_year, max(freetoplay) AS is_free_to_play
         FROM apps WHERE appid IS NOT NULL GROUP BY appid),
lc AS (SELECT appid, count(*) AS language_count FROM lang_bridge GROUP BY appid),
g_long AS (
  SELECT appid, genre FROM (
    SELECT TRY_CAST(fields[1] AS BIGINT) AS appid, unnest([fields[2], fields[3], fields[4]]) AS genre
    FROM cat_parsed WHERE file = 'genres')
  WHERE appid IS NOT NULL AND genre IS NOT NULL AND genre <> '60'
),
g AS (SELECT appid, {_GROUP_FLAGS} FROM g_long GROUP BY appid),
pr AS (SELECT appid, count(*) AS price_days, avg(Discount / 100.0) AS mean_discount FROM prices GROUP BY appid)
SELECT b.appid, b.release_year, b.is_free_to_play,
       CAST(coalesce(lc.language_count, 0) AS BIGINT) AS language_count,
       CAST(coalesce(lc.language_count, 0) > 5 AS BIGINT) AS many_languages,
       {", ".join(f"CAST(coalesce(g.genre_{x}, 0) AS BIGINT) AS genre_{x}" for x in GENRE_INDICATORS)},
       CAST(coalesce(s.fact_rows, 0) AS BIGINT) AS fact_rows, s.app_mean AS mean_players,
       CAST(coalesce(pr.price_days, 0) AS BIGINT) AS price_days, pr.mean_discount
FROM base b LEFT JOIN lc USING (appid) LEFT JOIN g USING (appid) LEFT JOIN app_stats s USING (appid)
LEFT JOIN pr USING (appid)
"""

APP_LIFETIME_SUMMARY_SQL = f"""
WITH {FACT_CTES},
a AS (SELECT appid, min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS active_days,
             count(*) AS fact_rows, max(Playercount) AS peak_players, avg(Playercount) AS mean_players
      FROM facts GROUP BY appid)
SELECT appid, first_date, last_date, active_days,
       CAST(date_diff('day', first_date, last_date) + 1 AS BIGINT) AS span_days,
       active_days / (date_diff('day', first_date, last_date) + 1) AS coverage,
       fact_rows, peak_players, mean_players
FROM a
"""

PRICE_TIER_PLAYERS_SQL = f"""
WITH {FACT_CTES},
{PRICE_FACT_CTE},
j AS (SELECT f.appid, f.year, f.Playercount, p.Initialprice FROM facts f JOIN prices p USING (appid, date)
      WHERE p.Initialprice IS NOT NULL)
SELECT CASE WHEN Initialprice >= 40 THEN '40 and over' WHEN Initialprice >= 20 THEN '20 to 40'
            WHEN Initialprice >= 10 THEN '10 to 20' WHEN Initialprice >= 5 THEN '5 to 10'
            WHEN Initialprice >= 0.01 THEN 'under 5' WHEN Initialprice >= 0 THEN 'free' END AS price_band,
       year, count(DISTINCT appid) AS apps, count(*) AS fact_rows, avg(Playercount) AS mean_players
FROM j GROUP BY 1, 2
"""

LAUNCH_SUCCESS_SQL = f"""
WITH {ENRICHED_CTES},
rel AS (SELECT DISTINCT appid, releasedate FROM apps WHERE appid IS NOT NULL AND releasedate IS NOT NULL),
l AS (SELECT r.appid, r.releasedate, count(*) AS launch_rows, count(DISTINCT f.date) AS launch_active_days,
             avg(f.Playercount) AS launch_mean_players, max(f.Playercount) AS launch_peak_players
      FROM rel r JOIN facts f ON f.appid = r.appid
        AND f.date BETWEEN r.releasedate AND r.releasedate + INTERVAL 29 DAY
      GROUP BY 1, 2),
a AS (SELECT r.appid, r.releasedate, avg(f.Playercount) AS later_mean_players
      FROM rel r JOIN facts f ON f.appid = r.appid AND f.date >= r.releasedate + INTERVAL 30 DAY
      GROUP BY 1, 2)
SELECT r.appid, r.releasedate AS release_date,
       CAST(coalesce(l.launch_rows, 0) AS BIGINT) AS launch_rows,
       CAST(coalesce(l.launch_active_days, 0) AS BIGINT) AS launch_active_days,
       l.launch_mean_players, l.launch_peak_players, a.later_mean_players,
       CASE WHEN l.launch_mean_players <> 0 THEN a.later_mean_players / l.launch_mean_players END AS retention
FROM rel r LEFT JOIN l USING (appid, releasedate) LEFT JOIN a USING (appid, releasedate)
"""

GENRE_SEASONALITY_SQL = f"""
WITH {_APP_GROUPS},
{FACT_CTES},
m AS (SELECT appid, CAST(month(date) AS BIGINT) AS month, avg(Playercount) AS mm FROM facts GROUP BY 1, 2),
o AS (SELECT appid, avg(Playercount) AS am FROM facts GROUP BY appid),
i AS (SELECT appid, month, mm / am AS idx FROM m JOIN o USING (appid) WHERE am <> 0)
SELECT g.genre_group, i.month, count(*) AS apps, avg(i.idx) AS mean_index
FROM app_groups g JOIN i USING (appid) GROUP BY 1, 2
"""

WEEKLY_ENRICHED_DASHBOARD_SQL = f"""
WITH {ENRICHED_CTES}
SELECT appid, year, week, week_start_date, app_type, app_name, release_date, is_free_to_play,
       developer_firm, publisher, count_of_language_available,
       count(*) AS rows, avg(Playercount) AS mean_players, max(Playercount) AS max_players,
       count(discount_percentage) AS priced_rows, avg(discount_percentage) AS mean_discount
FROM enriched
GROUP BY appid, year, week, week_start_date, app_type, app_name, release_date, is_free_to_play,
         developer_firm, publisher, count_of_language_available
"""

# ---------------------------------------------------------------------------------------------
# Trends
# ---------------------------------------------------------------------------------------------
PLAYER_COUNT_ANOMALIES_SQL = f"""
WITH {FACT_CTES},
d AS (SELECT appid, date, avg(Playercount) AS players FROM facts GROUP BY appid, date),
m AS (SELECT *, median(players) OVER w AS usual_players, count(players) OVER w AS days_compared FROM d
      WINDOW w AS (PARTITION BY appid ORDER BY date
                   RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING))
SELECT appid, date, players, usual_players, days_compared FROM m
WHERE days_compared >= 14 AND (players > 2 * usual_players OR 2 * players < usual_players)
"""
