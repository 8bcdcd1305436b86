"""Properties checked on generated inputs; each example runs one Spark job over a batch of
generated cases."""

from __future__ import annotations

import csv
import datetime as dt
import io
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playmetrics.functions.dates import week_start
from playmetrics.functions.text import decode_escapes
from playmetrics.operators.cleaning import keep_first
from playmetrics.operators.reshape import one_hot
from playmetrics.schemas import NULL_TOKENS
from playmetrics.sources.catalog import clean_field, split_fields

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

_field_text = st.text(alphabet=st.sampled_from(list('ab ,"é\\x1') + ["剣", "\t"]), max_size=8)


@SETTINGS
@given(st.lists(st.lists(_field_text, min_size=1, max_size=5), min_size=1, max_size=40))
def test_splitter_inverts_the_csv_writer(spark, rows):
    lines = []
    for fields in rows:
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(fields)
        lines.append(buf.getvalue())
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i long, line string")
    got = df.select("i", F.transform(split_fields("line"), lambda f: clean_field(f, NULL_TOKENS)).alias("f")) \
        .orderBy("i").collect()

    def expected(v: str):
        return None if v in NULL_TOKENS else _decode(v)

    for fields, r in zip(rows, got):
        if fields == [""]:
            continue  # renders as an empty line, which readers skip
        assert r["f"] == [expected(v) for v in fields], (fields, r["f"])


_ESC = re.compile(r"(\\u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2})|\\x([0-9a-fA-F]{2})|\\u([0-9a-fA-F]{4})|\\\\")


def _decode(s: str) -> str:
    def one(m):
        if m.group(1):
            return (bytes.fromhex(m.group(1).replace("\\u", ""))).decode("utf-16-be")
        if m.group(2):
            return chr(int(m.group(2), 16))
        if m.group(3):
            half = 0xD800 <= int(m.group(3), 16) < 0xE000
            return m.group(0) if half else chr(int(m.group(3), 16))
        return "\\"
    return _ESC.sub(one, s)


@SETTINGS
@given(st.lists(st.text(alphabet=st.sampled_from(list("\\xuaF09 é")), max_size=12), min_size=1, max_size=60))
def test_escape_decoding_matches_python(spark, texts):
    texts = [*texts, r"\ud83d\ude00", r"a\ud83d b", r"\ude00\ud83d", r"\\ud83d\ude00"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, t string")
    got = [r["d"] for r in df.select("i", decode_escapes("t").alias("d")).orderBy("i").collect()]
    assert got == [_decode(t) for t in texts]


_keys = st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 3)), st.sampled_from(["a", "b", None])),
                 min_size=0, max_size=50)


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.sampled_from(["x", "y", "z"])), min_size=1, max_size=40))
def test_keep_first_keeps_the_first_line_per_name(spark, names):
    rows = [(i * 7 % 101, name) for i, name in enumerate(names)]  # line numbers out of list order
    df = spark.createDataFrame(rows, "line_no long, name string")
    first: dict = {}
    for line_no, name in sorted(rows):
        first.setdefault(name, line_no)
    got = sorted(r["line_no"] for r in keep_first(df, ["name"], "line_no").collect())
    assert got == sorted(first.values())


@SETTINGS
@given(st.lists(st.dates(dt.date(1970, 1, 1), dt.date(2100, 12, 31)), min_size=1, max_size=60))
def test_week_start_is_the_monday_on_or_before(spark, days):
    df = spark.createDataFrame([(d,) for d in days], "d date")
    for r in df.select("d", week_start("d").alias("w")).collect():
        assert r["w"].weekday() == 0 and 0 <= (r["d"] - r["w"]).days <= 6


@SETTINGS
@given(st.lists(st.sampled_from(["A", "B", "C", "other", None]), min_size=1, max_size=40))
def test_one_hot_rows_of_known_labels_sum_to_one(spark, labels):
    df = spark.createDataFrame(list(enumerate(labels)), "i long, g string")
    out = one_hot(df, "g", ["A", "B", "C"]).orderBy("i").collect()
    for label, r in zip(labels, out):
        total = r["g_A"] + r["g_B"] + r["g_C"]
        assert total == (1 if label in ("A", "B", "C") else 0)
