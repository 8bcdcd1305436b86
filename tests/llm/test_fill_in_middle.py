"""Fill-in-the-middle texts against plain Python slicing."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playmetrics.llm import fill_in_middle as fim

SCHEMA = "doc_id long, text string, output string, form string, `row` int"
TEXTS = ["", None, "one", "one\n", "\n\n\n", "a\nb\nc\nd", "é\n😀😀\nz\n" * 40, "has <S> inside\nit", "<P", "x" * 30_000 + "\n" + "y\n" * 5_000, "a\r\nb c\x00\n", "a\nb\nc\nd"]
UNITS = {"line": r"[^\n]*\n|[^\n]+", "character": r"(?s)."}


def plain_version(doc_id, text, unit, rate, suffix_first):
    text, digest = text or "", hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    units = re.findall(UNITS[unit], text)
    a, b = sorted(h % (len(units) + 1) for h in draws[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if not text or any(s in text for s in fim.SENTINELS) or draws[2] % 100 >= rate:
        return len(units), "plain", None, None, text
    if draws[3] % 100 < suffix_first:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize(("unit", "rate", "suffix_first"), [("line", 100, 50), ("character", 70, 20)])
def test_equals_slicing_and_can_be_undone(spark, unit, rate, suffix_first):
    given = [(i if i else None, t, "o", "f", 1) for i, t in enumerate(TEXTS * 4)]
    df = spark.createDataFrame([*given, given[5]], SCHEMA).repartition(3)
    made = fim.transform(df, unit=unit, rate=rate, suffix_first=suffix_first)
    rows = made.withColumn("again", fim.restored(F.col("form"), F.col("output"))).collect()
    assert len(rows) == len(given) + 1
    for r in rows:
        assert r["row"].asDict() == {"doc_id": r["row"].doc_id, "text": r["row"].text, "output": "o", "form": "f", "row": 1}
        assert (r.n_units, r.form, r.prefix_chars, r.middle_chars, r.output) == plain_version(r["row"].doc_id, r["row"].text, unit, rate, suffix_first)
        assert r.again == (r["row"].text or "")
    assert {r.form for r in rows} == {"plain", "psm", "spm"}


def test_an_empty_table_gives_no_rows(spark):
    assert fim.transform(spark.createDataFrame([], SCHEMA)).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.binary(max_size=70), st.data())
def test_marks_count_and_select(raw, data):
    words = np.frombuffer(raw + b"\0" * (16 - len(raw) % 8), np.uint64)
    marks, places = fim.Marks(fim.line_ends(words)), [i for i, b in enumerate(raw) if b == 10]
    at = data.draw(st.integers(0, len(raw)))
    assert marks.rank(np.array([at]))[0] == sum(p < at for p in places)
    assert marks.select(np.arange(len(places))).tolist() == places


def test_cuts_depend_on_the_seed_alone(spark):
    df = spark.createDataFrame([(i, "".join(random.Random(i).choices("ab\n", k=200)), "", "", 0) for i in range(20)], SCHEMA)
    outputs = [{r["row"].doc_id: r.output for r in fim.transform(d, seed=s).collect()} for d, s in ((df, 7), (df.repartition(5), 7), (df, 8))]
    assert outputs[0] == outputs[1] != outputs[2]
