"""Edge cases of the star-schema jobs on a small made-up catalogue, feeds and prices."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from playmetrics import jobs
from playmetrics.plans.dimensions import app_dimension
from playmetrics.sources.catalog import parse_catalog
from tests.helpers import write_raw

D = dt.date

# All rows below are invented for the tests. App lines are listed in file order (line_no);
# appids deliberately run against that order.
APPS = [
    (1, 20, "game", "Alpha", "8-Nov-98", 0.0),
    (2, 10, "game", "Alpha", "8-Nov-98", 0.0),
    (3, 30, None, "Beta", "21-Aug-12", 1.0),
    (4, 40, None, "Gamma", None, None),
    (5, 41, "game", "Gamma", "28-Feb-19", 0.0),
    (6, 50, "game", "Delta", "9-Jul", 0.0),
    (7, 51, "game", "Delta", "9-Jul-13", 0.0),
    (8, 60, "game", None, "1-Jan-68", 0.0),
    (9, 61, "game", None, "1-Jan-15", 0.0),
    (10, 70, "game", "Eta", "1-Jan-69", 0.0),
]

LANG_17 = "20," + ",".join(f"L{i}" for i in range(1, 18))
CATALOG = [
    (1, "developers", '20,"Acme, Inc."'),
    (2, "developers", "30,"),
    (3, "developers", "41,One,Two"),
    (4, "developers", ""),
    (11, "publishers", '20,"Acme, Inc."'),
    (12, "publishers", "30,"),
    (13, "publishers", "41,One,Two"),
    (21, "genres", "20,Action,Violent,Indie"),
    (22, "genres", "30,60,Strategy"),
    (23, "genres", "41,Massively Multiplayer"),
    (24, "genres", "60,Action,RPG,Sports,Indie"),
    (25, "genres", "70"),
    (31, "languages", LANG_17),
    (32, "languages", "30,English, German,\tEnglish"),
    (33, "languages", "41,English , "),
    (34, "languages", "60"),
]


def _ts(day: str, hour: int) -> tuple[str, dt.datetime]:
    t = dt.datetime.fromisoformat(day) + dt.timedelta(hours=hour)
    return t.strftime("%Y-%m-%d %H:%M:%S"), (t + dt.timedelta(hours=1)).replace(tzinfo=dt.timezone.utc)


HOURLY = [
    (20, *_ts("2018-12-31", 1)[:1], 2.0, _ts("2018-12-31", 1)[1]),
    (20, _ts("2018-12-31", 2)[0].replace(" ", "T"), 3.0, _ts("2018-12-31", 2)[1]),
    (20, _ts("2019-01-06", 1)[0], 3.0, _ts("2019-01-06", 1)[1]),
    (20, _ts("2019-01-06", 2)[0], 4.0, _ts("2019-01-06", 2)[1]),
    (20, _ts("2019-01-06", 3)[0], None, _ts("2019-01-06", 3)[1]),
    (20, _ts("2019-01-07", 3)[0], None, _ts("2019-01-07", 3)[1]),
]
DAILY = [
    (20, "2019-01-06", 9.0),
    (30, "2021-01-03", 1.5),
    (41, "2019-01-01", 7.0),
    (41, "2019-01-02", None),
    (99, "2019-01-01", 5.0),
]
PRICES = [(20, "2018-12-31", 20.0, 5.0, 75)]


@pytest.fixture(scope="module")
def raw_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("raw"))
    return write_raw(spark, folder, {
        "app_info": APPS, "catalog_lines": CATALOG, "player_hourly": HOURLY,
        "player_daily": DAILY, "price_history": PRICES,
    })


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_reader_pads_short_lines_and_skips_long_ones(spark):
    # Lines made up for the test, read with a declared width of 3.
    lines = spark.createDataFrame(
        [(1, "x", "1,a,b"), (2, "x", "2,a"), (3, "x", "3,a,b,c"), (4, "x", "4,a,b,"), (5, "x", ""),
         (6, "x", '5,"x, ""y""",NA'), (7, "x", r"6,Café,Caf\xe9"), (8, "x", ",,z"), (9, "x", '7,"",""""')],
        "line_id long, file string, line string")
    widths = spark.createDataFrame([("x", 3)], "file string, width long")
    got = [tuple(r["fields"]) for r in parse_catalog(lines, widths).orderBy("line_id").collect()]
    assert got == [("1", "a", "b"), ("2", "a", None), ("5", 'x, "y"', None), ("6", "Café", "Café"),
                   (None, None, "z"), ("7", None, '"')]


def test_strict_reader_stops_on_a_long_line(spark):
    lines = spark.createDataFrame([(1, "x", "1,a,b,c")], "line_id long, file string, line string")
    widths = spark.createDataFrame([("x", 3)], "file string, width long")
    with pytest.raises(Exception, match="over-long"):
        parse_catalog(lines, widths, strict=True).collect()


def test_app_dimension_keeps_first_line_per_name(spark, raw_dir):
    assert _rows(jobs.app_dimension(spark, raw_dir)) == [
        (20, "game", "Alpha", D(1998, 11, 8), 0),
        (30, None, "Beta", D(2012, 8, 21), 1),
        (41, "game", "Gamma", D(2019, 2, 28), 0),
        (60, "game", None, D(2068, 1, 1), 0),
        (70, "game", "Eta", D(1969, 1, 1), 0),
    ]


@pytest.mark.parametrize("line, reason", [
    ((11, 80, "game", "Bad", "31-Feb-19", 0.0), "bad_date"),
    ((12, 81, "game", "NoFlag", "1-Jan-15", None), "null_flag"),
])
def test_rejected_lines_are_quarantined_or_stop_a_strict_build(spark, line, reason):
    df = spark.createDataFrame(APPS + [line], "line_no long, appid long, type string, name string, "
                                              "releasedate string, freetoplay double")
    from playmetrics.plans.dimensions import rejected_app_lines

    assert [(r["line_no"], r["reason"]) for r in rejected_app_lines(df).collect()] == [(line[0], reason)]
    assert line[1] not in [r["appid"] for r in app_dimension(df).collect()]
    with pytest.raises(Exception, match="rejected"):
        app_dimension(df, strict=True).collect()


def test_developers_and_publishers(spark, raw_dir):
    assert _rows(jobs.developer_dimension(spark, raw_dir)) == [(20, "Acme, Inc.")]
    assert _rows(jobs.publisher_dimension(spark, raw_dir)) == [(20, "Acme, Inc."), (30, "unknown")]


def test_genres(spark, raw_dir):
    assert _rows(jobs.genre_bridge(spark, raw_dir)) == [
        (20, "Action"), (20, "Indie"), (20, "Violent"), (30, "Strategy"), (41, "Massively Multiplayer")]
    onehot = jobs.genre_indicators(spark, raw_dir)
    hot = sorted((r["appid"], [c for c in onehot.columns if c != "appid" and r[c] == 1]) for r in onehot.collect())
    assert hot == [(20, ["genre_Action"]), (20, ["genre_Casual"]), (30, ["genre_Strategy"]),
                   (41, ["genre_Massively_Multiplayer"])]


def test_languages(spark, raw_dir):
    bridge = _rows(jobs.language_bridge(spark, raw_dir))
    assert [r for r in bridge if r[0] == 20] == sorted((20, f"L{i}", 16) for i in range(1, 17))
    assert [r for r in bridge if r[0] != 20] == [
        (30, "English", 3), (30, "English", 3), (30, "German", 3), (41, "", 2), (41, "English ", 2)]
    pop = dict(_rows(jobs.language_popularity(spark, raw_dir)))
    assert len(pop) == 20 and pop["English"] == 2 and all(v == 1 for k, v in pop.items() if k != "English")


def test_player_count_fact(spark, raw_dir):
    assert _rows(jobs.player_count_fact(spark, raw_dir)) == [
        (20, D(2018, 12, 31), 2.0, 2019, 1, D(2018, 12, 31)),
        (20, D(2019, 1, 6), 4.0, 2019, 1, D(2018, 12, 31)),
        (20, D(2019, 1, 6), 9.0, 2019, 1, D(2018, 12, 31)),
        (30, D(2021, 1, 3), 1.5, 2020, 53, D(2020, 12, 28)),
        (41, D(2019, 1, 1), 7.0, 2019, 1, D(2018, 12, 31)),
        (99, D(2019, 1, 1), 5.0, 2019, 1, D(2018, 12, 31)),
    ]
    assert jobs.duplicate_fact_row_count(spark, raw_dir).first()["duplicate_rows"] == 2
    assert jobs.duplicate_fact_rows(spark, raw_dir).count() == 2


def test_enriched_view_and_activity_before_release(spark, raw_dir):
    view = jobs.player_counts_enriched(spark, raw_dir)
    got = sorted(
        (r["appid"], r["date"], r["Playercount"], r["developer_firm"], r["count_of_language_available"],
         r["publisher"], r["original_price"], r["discount_percentage"])
        for r in view.collect())
    assert got == [
        (20, D(2018, 12, 31), 2.0, "Acme, Inc.", 16, "Acme, Inc.", 20.0, 0.75),
        (20, D(2019, 1, 6), 4.0, "Acme, Inc.", 16, "Acme, Inc.", None, None),
        (20, D(2019, 1, 6), 9.0, "Acme, Inc.", 16, "Acme, Inc.", None, None),
        (30, D(2021, 1, 3), 1.5, None, 3, "unknown", None, None),
        (41, D(2019, 1, 1), 7.0, None, 2, None, None, None),
    ]
    before = jobs.activity_before_release(spark, raw_dir)
    assert [(r["appid"], r["date"]) for r in before.collect()] == [(41, D(2019, 1, 1))]
    assert before.columns == view.columns and len(view.columns) == 15


def test_duplicate_names_sorted_with_nulls_last(spark, raw_dir):
    got = [(r["name"], r["line_no"]) for r in jobs.duplicate_names(spark, raw_dir).collect()]
    assert got[:2] == [("Alpha", 1), ("Alpha", 2)]
    assert [g[0] for g in got] == ["Alpha", "Alpha", "Delta", "Delta", "Gamma", "Gamma", None, None]


def test_parsing_one_file_equals_parsing_the_whole_catalogue(spark, sf001):
    from playmetrics.schemas import CATALOG_FILES
    from playmetrics.sources.catalog import catalog_widths, parse_file
    from playmetrics.sources.raw import load_raw

    lines = load_raw(spark, sf001).catalog_lines
    whole = parse_catalog(lines, catalog_widths(lines))
    for file in CATALOG_FILES:
        one = parse_file(lines, file)
        assert _rows(one) == _rows(whole.where(F.col("file") == file)), file


def test_star_jobs_match_their_declared_schemas(spark, sf0001):
    from playmetrics.schemas import STAR_TABLES, T_PLAYER_COUNTS_ENRICHED

    jobs_by_table = {
        "t_app_info": jobs.app_dimension, "t_dev_info": jobs.developer_dimension,
        "t_genre_info_long_format_summary": jobs.genre_bridge, "t_genre_info_onehot_enc": jobs.genre_indicators,
        "t_publisher_info": jobs.publisher_dimension, "t_app_languages_info": jobs.language_bridge,
        "t_lang_occurence_count": jobs.language_popularity, "t_player_counts": jobs.player_count_fact,
        "t_price_info": jobs.price_fact,
    }
    declared = {**STAR_TABLES, "t_player_counts_enriched": T_PLAYER_COUNTS_ENRICHED}
    jobs_by_table["t_player_counts_enriched"] = jobs.player_counts_enriched
    for table, job in jobs_by_table.items():
        got = [(f.name, f.dataType) for f in job(spark, sf0001).schema.fields]
        assert got == [(f.name, f.dataType) for f in declared[table].fields], table
