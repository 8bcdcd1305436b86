"""Secrets against plain searches, and what a ledger saves. All credentials here are made up for the tests."""

from __future__ import annotations

import re
from dataclasses import replace

import pytest

from playmetrics.llm import secret_scan
from playmetrics.llm.secret_scan import BASE_RULES, RULES, Ledger, scan

SCHEMA = "doc_id long, text string, spans int, blob string, id int"
HEX = "0123456789abcdef" * 3
TEXTS = [
    "PassWord = 'hunter2hunter2' and token:short", "token=token: abcdefgh1", "api_key\"  :  \"AKIA" + "Q7" * 8 + '"', f"éé {HEX} {HEX[:31]} {HEX[:32]}g",
    "AKIAAKIA12345678 AKIA1234567 AKIA", "secret==a/b+c_d.e-f secret=\npassword=12345678", "toKen=abcdefghij paſſword=abcdefghij",
    "-----BEGIN RSA PRIVATE KEY-----\nMIIabc+/=\n-----END RSA PRIVATE KEY-----", "eyJhbGciOiJI.eyJzdWIiOiIx.c2lnbmF0dXJl", "ghp_" + "a1B2" * 9,
    "see xoxb-1234567890-abc at https://user:pass@host.example/", None, "", "no secrets", "x" * 50_000 + " apikey=zzzzzzzz",
]


def plain_base(text):
    """The base rules with every match made first and then judged by its length."""
    found = []
    for order, (kind, pattern, group, least) in enumerate([
        ("assign", r"""((?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy]))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16), ("hex", "[0-9a-f]+", 0, 32),
    ]):
        found += [(m.start(), order, kind, m.end()) for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
    return [(kind, a, b) for a, _, kind, b in sorted(found)]


@pytest.fixture()
def rows(spark):
    given = [(i if i % 5 else None, t, 1, "b", 2) for i, t in enumerate([*TEXTS, *TEXTS[:4]])]
    return spark.createDataFrame([*given, given[1]], SCHEMA).repartition(3)


def test_spans_equal_plain_searches(spark, rows, scratch_dir):
    found = scan(rows, Ledger(spark, f"{scratch_dir}/ledger")).collect()
    assert len(found) == len(TEXTS) + 5
    base = {r.kind for r in BASE_RULES}
    for r in found:
        assert [tuple(s) for s in r.spans if s.kind in base] == plain_base(r["row"].text)
        assert [s.start for s in r.spans] == sorted(s.start for s in r.spans)
    assert {s.kind for r in found for s in r.spans} == {r.kind for r in RULES}


def test_only_new_texts_and_new_versions_are_scanned(spark, scratch_dir):
    rows = spark.createDataFrame([(i, t, 1, "b", 2) for i, t in enumerate([*TEXTS, *TEXTS[:4]])], SCHEMA)
    ledger, texts = Ledger(spark, f"{scratch_dir}/ledger"), len(set(TEXTS) - {None})
    first = sorted(map(str, scan(rows, ledger).collect()))
    assert ledger.entries().count() == texts  # copies are scanned once
    assert sorted(map(str, scan(rows, ledger).collect())) == first
    assert ledger.entries().count() == texts

    more = rows.union(spark.createDataFrame([(99, "token = brand-new-text", 1, "b", 2)], SCHEMA))
    assert len(scan(more, ledger).collect()) == len(first) + 1
    assert ledger.entries().count() == texts + 1

    raised = [replace(r, version=2, pattern="AKIA[A-Z0-9]{4,}") if r.kind == "access" else r for r in RULES]
    again = scan(more, ledger, rules=raised).collect()
    added = ledger.entries().filter("array_contains(rules, 'access@2')")
    assert added.count() == texts + 1
    assert {tuple(r.rules) for r in added.collect()} == {("access@2",)}
    assert any(s.kind == "access" and s.end - s.start == 11 for r in again for s in r.spans)


def test_a_stopped_scan_leaves_no_findings(spark, rows, scratch_dir, monkeypatch):
    ledger = Ledger(spark, f"{scratch_dir}/ledger")
    spark.createDataFrame([(b"x", ["assign@1"], [])], f"blob binary, rules array<string>, spans {secret_scan.SPANS}").write.parquet(f"{scratch_dir}/ledger/entries/stopped")
    assert ledger.entries().count() == 0
    assert scan(rows, ledger).count() == len(TEXTS) + 5


def test_an_empty_table_gives_no_rows(spark, scratch_dir):
    assert scan(spark.createDataFrame([], SCHEMA), Ledger(spark, f"{scratch_dir}/ledger")).count() == 0
