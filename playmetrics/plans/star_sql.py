"""Independent SQL statements (DuckDB dialect) stating what the star-schema jobs return.

Each constant is a standalone query over the raw tables registered as views under their own
names (app_info, catalog_lines, player_hourly, player_daily, price_history). The tests run
them in DuckDB and compare the results with the Spark jobs; they are a second, independent
statement of the cleaning rules, not part of the jobs.
"""

from __future__ import annotations

from playmetrics.schemas import GENRE_GROUPS, GENRE_INDICATORS, NULL_TOKENS

_NULL_WORDS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
_TOKENS = r"'(\\x[0-9a-fA-F]{2}|\\u[0-9a-fA-F]{4}|\\\\|\\|[^\\]+)'"


def decode_sql(x: str) -> str:
    """SQL expanding \\xNN, \\uNNNN and \\\\ escapes in text ``x``."""
    return (
        f"array_to_string(list_transform(regexp_extract_all({x}, {_TOKENS}, 1), lambda t: "
        r"CASE WHEN starts_with(t, '\x') AND length(t) = 4 THEN chr(('0x' || t[3:4])::INTEGER) "
        r"WHEN starts_with(t, '\u') AND length(t) = 6 THEN chr(('0x' || t[3:6])::INTEGER) "
        r"WHEN t = '\\' THEN '\' ELSE t END), '')"
    )


def clean_field_sql(f: str) -> str:
    """SQL turning a raw CSV field into its value: unquote, null words, escapes."""
    unq = (
        f"CASE WHEN length({f}) >= 2 AND starts_with({f}, '\"') AND ends_with({f}, '\"') "
        f"THEN replace({f}[2:length({f}) - 1], '\"\"', '\"') ELSE {f} END"
    )
    nulled = f"CASE WHEN ({unq}) IN ({_NULL_WORDS}) THEN NULL ELSE ({unq}) END"
    return decode_sql(f"({nulled})")


def split_sql(x: str) -> str:
    """SQL splitting CSV text ``x`` into raw fields (quotes kept), matched after a leading comma."""
    return f"""regexp_extract_all(',' || {x}, ',("(?:[^"]|"")*"|[^,]*)', 1)"""


_SPLIT = split_sql("line")

# CTEs: cat_lines (non-blank lines with raw fields), cat_widths, cat_parsed (kept lines with
# exactly width cleaned fields).
CATALOG_CTES = f"""
cat_lines AS (
  SELECT line_id, file, line, {_SPLIT} AS raw FROM catalog_lines WHERE line <> ''
),
cat_widths AS (
  SELECT file, CASE file WHEN 'developers' THEN 2 WHEN 'publishers' THEN 2 WHEN 'genres' THEN 4
               ELSE arg_min(len(raw), line_id) END AS width
  FROM cat_lines GROUP BY file
),
cat_parsed AS (
  SELECT l.line_id, l.file,
         list_transform(range(1, w.width + 1), lambda i: {clean_field_sql('l.raw[i]')}) AS fields
  FROM cat_lines l JOIN cat_widths w USING (file)
  WHERE len(l.raw) <= w.width
)"""

APP_CANDIDATES_CTES = """
app_typed AS (
  SELECT * FROM app_info WHERE type IS NOT NULL OR releasedate IS NOT NULL
),
app_first AS (
  SELECT * FROM app_typed
  WHERE line_no IN (SELECT min(line_no) FROM app_typed GROUP BY name)
),
app_cand AS (
  SELECT *, CAST(try_strptime(releasedate, '%d-%b-%y') AS DATE) AS parsed
  FROM app_first
  WHERE length(releasedate) - length(replace(releasedate, '-', '')) = 2
)"""

APP_DIMENSION_SQL = f"""
WITH {APP_CANDIDATES_CTES}
SELECT appid, type, name, parsed AS releasedate, CAST(trunc(freetoplay) AS BIGINT) AS freetoplay
FROM app_cand WHERE parsed IS NOT NULL AND freetoplay IS NOT NULL
"""

RELEASE_DATE_CHECK_SQL = f"""
WITH {APP_CANDIDATES_CTES}
SELECT line_no, appid, type, name, releasedate, freetoplay,
       CASE WHEN parsed IS NULL THEN 'bad_date' ELSE 'null_flag' END AS reason
FROM app_cand WHERE parsed IS NULL OR freetoplay IS NULL
"""

DEVELOPER_DIMENSION_SQL = f"""
WITH {CATALOG_CTES}
SELECT TRY_CAST(fields[1] AS BIGINT) AS appid, fields[2] AS developerfirm
FROM cat_parsed WHERE file = 'developers' AND fields[2] IS NOT NULL
"""

PUBLISHER_DIMENSION_SQL = f"""
WITH {CATALOG_CTES}
SELECT TRY_CAST(fields[1] AS BIGINT) AS appid, coalesce(fields[2], 'unknown') AS publisher
FROM cat_parsed WHERE file = 'publishers'
"""

GENRE_LONG_CTE = """
genre_long AS (
  SELECT appid, genre FROM (
    SELECT TRY_CAST(fields[1] AS BIGINT) AS appid, unnest([fields[2], fields[3], fields[4]]) AS genre
    FROM cat_parsed WHERE file = 'genres')
  WHERE appid IS NOT NULL AND genre IS NOT NULL AND genre <> '60'
)"""

GENRE_BRIDGE_CTE = f"""
{CATALOG_CTES},
{GENRE_LONG_CTE}"""

GENRE_BRIDGE_SQL = f"""
WITH {GENRE_BRIDGE_CTE}
SELECT appid, genre FROM genre_long
"""

_GROUP_CASE = "CASE " + " ".join(
    "WHEN genre IN (" + ", ".join("'" + lbl + "'" for lbl in labels) + f") THEN '{grp}'"
    for grp, labels in GENRE_GROUPS.items()
) + " ELSE genre END"

GENRE_ONEHOT_CTE = f"""
genre_pairs AS (SELECT DISTINCT appid, {_GROUP_CASE} AS grp FROM genre_long),
genre_onehot AS (
  SELECT appid, {", ".join(f"CAST(grp = '{g}' AS BIGINT) AS genre_{g}" for g in GENRE_INDICATORS)}
  FROM genre_pairs
)"""

GENRE_INDICATOR_CTE = f"""
{GENRE_BRIDGE_CTE},
{GENRE_ONEHOT_CTE}"""

GENRE_INDICATORS_SQL = f"""
WITH {GENRE_INDICATOR_CTE}
SELECT * FROM genre_onehot
"""

LANGUAGE_BRIDGE_CTE = f"""
{CATALOG_CTES},
lang_long AS (
  SELECT appid, regexp_replace(language, '^[\\s\\x{{a0}}\\x{{1680}}\\x{{2000}}-\\x{{200a}}\\x{{2028}}\\x{{2029}}\\x{{202f}}\\x{{205f}}\\x{{3000}}\\x{{85}}\\x{{0b}}\\x{{1c}}-\\x{{1f}}]+', '') AS language
  FROM (
    SELECT TRY_CAST(fields[1] AS BIGINT) AS appid, unnest(fields[2:17]) AS language
    FROM cat_parsed WHERE file = 'languages')
  WHERE appid IS NOT NULL AND language IS NOT NULL
),
lang_bridge AS (
  SELECT appid, language, count(*) OVER (PARTITION BY appid) AS language_count FROM lang_long
)"""

LANGUAGE_BRIDGE_SQL = f"""
WITH {LANGUAGE_BRIDGE_CTE}
SELECT appid, language, language_count FROM lang_bridge
"""

LANGUAGE_POPULARITY_SQL = f"""
WITH {LANGUAGE_BRIDGE_CTE}
SELECT language, count(*) AS lang_occurrence_count FROM lang_bridge GROUP BY language
"""

def fact_ctes(hourly: str = "player_hourly") -> str:
    """CTEs hourly_part, daily_part and facts, the hourly part read from table ``hourly``."""
    return f"""
hourly_part AS (
  SELECT app_id AS appid, CAST(TRY_CAST(Time AS TIMESTAMP) AS DATE) AS date,
         round_even(avg(Playercount), 0) AS Playercount
  FROM {hourly}
  WHERE app_id IS NOT NULL AND TRY_CAST(Time AS TIMESTAMP) IS NOT NULL
  GROUP BY 1, 2
  HAVING avg(Playercount) IS NOT NULL
),
daily_part AS (
  SELECT app_id AS appid, TRY_CAST(Time AS DATE) AS date, Playercount
  FROM player_daily
  WHERE app_id IS NOT NULL AND TRY_CAST(Time AS DATE) IS NOT NULL AND Playercount IS NOT NULL
),
facts AS (
  SELECT appid, date, CAST(Playercount AS DOUBLE) AS Playercount,
         CAST(isoyear(date) AS BIGINT) AS year, CAST(weekofyear(date) AS BIGINT) AS week,
         CAST(date_trunc('week', date) AS DATE) AS week_start_date
  FROM (SELECT * FROM hourly_part UNION ALL SELECT * FROM daily_part)
)"""


FACT_CTES = fact_ctes()

PLAYER_COUNT_FACT_SQL = f"""
WITH {FACT_CTES}
SELECT * FROM facts
"""

PRICE_FACT_CTE = """
prices AS (
  SELECT app_id AS appid, Initialprice, TRY_CAST(Date AS DATE) AS date, Discount FROM price_history
)"""

PRICE_FACT_SQL = f"""
WITH {PRICE_FACT_CTE}
SELECT * FROM prices
"""

def enriched_ctes(hourly: str = "player_hourly") -> str:
    """Every relation the enriched view needs: apps, lang_bridge, devs, pubs, facts, prices
    and enriched, the hourly facts read from table ``hourly``."""
    return f"""
{APP_CANDIDATES_CTES},
apps AS (
  SELECT appid, type, name, parsed AS releasedate, CAST(trunc(freetoplay) AS BIGINT) AS freetoplay
  FROM app_cand WHERE parsed IS NOT NULL AND freetoplay IS NOT NULL
),
{LANGUAGE_BRIDGE_CTE},
devs AS (
  SELECT TRY_CAST(fields[1] AS BIGINT) AS appid, fields[2] AS developerfirm
  FROM cat_parsed WHERE file = 'developers' AND fields[2] IS NOT NULL
),
pubs AS (
  SELECT TRY_CAST(fields[1] AS BIGINT) AS appid, coalesce(fields[2], 'unknown') AS publisher
  FROM cat_parsed WHERE file = 'publishers'
),
{fact_ctes(hourly)},
{PRICE_FACT_CTE},
enriched AS (
  SELECT f.appid, f.date, f.Playercount, f.year, f.week, f.week_start_date,
         a.type AS app_type, a.name AS app_name, a.releasedate AS release_date,
         a.freetoplay AS is_free_to_play, d.developerfirm AS developer_firm,
         l.language_count AS count_of_language_available, p.publisher,
         pr.Initialprice AS original_price, pr.Discount / 100.0 AS discount_percentage
  FROM facts f
  JOIN apps a ON f.appid = a.appid
  LEFT JOIN devs d ON f.appid = d.appid
  LEFT JOIN (SELECT DISTINCT appid, language_count FROM lang_bridge) l ON f.appid = l.appid
  LEFT JOIN pubs p ON f.appid = p.appid
  LEFT JOIN prices pr ON f.appid = pr.appid AND f.date = pr.date
)"""


ENRICHED_CTES = enriched_ctes()

PLAYER_COUNTS_ENRICHED_SQL = f"""
WITH {ENRICHED_CTES}
SELECT * FROM enriched
"""

ACTIVITY_BEFORE_RELEASE_SQL = f"""
WITH {ENRICHED_CTES}
SELECT * FROM enriched WHERE release_date > date
"""

CATALOG_CSV_PARSE_SQL = f"""
WITH {CATALOG_CTES}
SELECT line_id, file, fields FROM cat_parsed
"""

CATALOG_BAD_LINES_SQL = f"""
WITH {CATALOG_CTES}
SELECT l.line_id, l.file, l.line, CAST(len(l.raw) AS BIGINT) AS field_count,
       CAST(w.width AS BIGINT) AS width
FROM cat_lines l JOIN cat_widths w USING (file)
WHERE len(l.raw) > w.width
"""

DECODE_ESCAPES_SQL = f"""
SELECT line_id, file, line, {decode_sql('line')} AS decoded
FROM catalog_lines
WHERE regexp_matches(line, '\\\\(x[0-9a-fA-F]{{2}}|u[0-9a-fA-F]{{4}}|\\\\)')
"""

BUILD_STAR_SCHEMA_SQL = f"""
WITH {ENRICHED_CTES},
{GENRE_LONG_CTE},
{GENRE_ONEHOT_CTE}
SELECT 't_app_info' AS relation, count(*) AS row_count FROM apps
UNION ALL SELECT 't_dev_info', count(*) FROM devs
UNION ALL SELECT 't_genre_info_long_format_summary', count(*) FROM genre_long
UNION ALL SELECT 't_genre_info_onehot_enc', count(*) FROM genre_onehot
UNION ALL SELECT 't_publisher_info', count(*) FROM pubs
UNION ALL SELECT 't_app_languages_info', count(*) FROM lang_bridge
UNION ALL SELECT 't_lang_occurence_count', count(DISTINCT language) FROM lang_bridge
UNION ALL SELECT 't_player_counts', count(*) FROM facts
UNION ALL SELECT 't_price_info', count(*) FROM prices
UNION ALL SELECT 't_player_counts_enriched', count(*) FROM enriched
"""

UNIQUE_DAILY_PANEL_SQL = f"""
WITH {ENRICHED_CTES},
first_app AS (
  SELECT appid, arg_min({{'type': type, 'name': name, 'date': parsed, 'free': CAST(trunc(freetoplay) AS BIGINT)}}, line_no) AS x
  FROM app_cand WHERE parsed IS NOT NULL AND freetoplay IS NOT NULL AND appid IS NOT NULL GROUP BY appid
),
first_dev AS (
  SELECT TRY_CAST(fields[1] AS BIGINT) AS appid, arg_min(fields[2], line_id) AS developer_firm
  FROM cat_parsed WHERE file = 'developers' AND fields[2] IS NOT NULL GROUP BY 1
),
first_pub AS (
  SELECT TRY_CAST(fields[1] AS BIGINT) AS appid, arg_min(coalesce(fields[2], 'unknown'), line_id) AS publisher
  FROM cat_parsed WHERE file = 'publishers' GROUP BY 1
),
days AS (
  SELECT appid, date, avg(DISTINCT Playercount) AS players, count(DISTINCT Playercount) AS counts FROM facts GROUP BY appid, date
),
day_prices AS (
  SELECT appid, date, count(DISTINCT {{'i': Initialprice, 'd': Discount}}) AS versions, any_value({{'i': Initialprice, 'd': Discount}}) AS price
  FROM prices GROUP BY appid, date
)
SELECT f.appid, f.date, f.players, a.x.type AS app_type, a.x.name AS app_name, a.x.date AS release_date,
       a.x.free AS is_free_to_play, d.developer_firm, p.publisher, l.language_count,
       CASE WHEN q.versions = 1 THEN q.price.i END AS original_price,
       CASE WHEN q.versions = 1 THEN q.price.d / 100.0 END AS discount_percentage,
       f.counts > 1 OR coalesce(q.versions, 1) > 1 AS conflict
FROM days f
JOIN first_app a ON f.appid = a.appid
LEFT JOIN first_dev d ON f.appid = d.appid
LEFT JOIN first_pub p ON f.appid = p.appid
LEFT JOIN (SELECT DISTINCT appid, language_count FROM lang_bridge) l ON f.appid = l.appid
LEFT JOIN day_prices q ON f.appid = q.appid AND f.date = q.date
"""
