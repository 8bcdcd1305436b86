"""Phrases against a count of every n-gram in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from playmetrics.llm import collocations

SCHEMA = "lang string, text string, words int, `group` string, f int"


def plain_version(rows, longest, least, share, top):
    counts, totals = defaultdict(Counter), Counter()
    for group, text in rows:
        group, text = group or "und", "".join(c.lower() if c.isascii() else c for c in text or "")
        for clause in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = tuple(re.findall(r"[^\x20\x09]+", clause))
            totals[group] += len(words)
            counts[group].update(words[i:i + n] for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    found = []
    for group, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        parts = {p[i:i + n] for p, a in phrases.items() for n in range(2, len(p)) for i in range(len(p) - n + 1) if 100 * a >= share * f[p[i:i + n]]}
        scored = []
        for p, a in phrases.items():
            if p not in parts:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(group, i, p.decode(), -a, l, r, totals[group], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


@pytest.mark.parametrize(("longest", "least", "share", "top"), [(4, 5, 80, 2_000), (3, 2, 60, 7), (4, 30, 80, 2_000)])
def test_equals_counts_of_all_ngrams(spark, longest, least, share, top):
    """Made-up clauses with set phrases, ties, overlaps ("da da da"), odd white space and no words at all."""
    rng, phrases = random.Random(1), ["New York", "new york city", "da da da da da", "in  spite\tof", "Één twee", "x\x00y z", "<s> </s>"]
    texts = ["".join(rng.choice([*phrases, "the", "of", "York", "city", "É", "una b"]) + rng.choice([" ", " ", " ", ", ", "\n", "\t", ".\r\n"]) for _ in range(60)) for _ in range(40)]
    rows = [(rng.choice(["en", "de", None, "und"]), t) for t in [*texts, texts[0], None, "", " \n. ", "word", "a" * 10_000]] + [("none", "")]
    df = spark.createDataFrame([(*r, 1, "g", 2) for r in rows], SCHEMA).repartition(4)
    got = collocations.collocations(df, longest=longest, least=least, share=share, top=top)
    assert got.columns == ["group", "rank", "phrase", "a", "l", "r", "n", "score"]
    want = plain_version(rows, longest, least, share, top)
    assert len(want) > 5
    assert sorted(map(tuple, got.collect())) == want


def test_full_cells_lose_no_phrase(spark, monkeypatch):
    """With so few cells that every one of them is frequent, only the work grows."""
    rows = [("en", "one two three four five " * 3)] * 4
    df = spark.createDataFrame(rows, "lang string, text string")
    want = sorted(map(tuple, collocations.collocations(df, least=6).collect()))
    monkeypatch.setattr(collocations, "frequent_cells", lambda *_: collocations.np.full(1 << collocations.CELL_BITS - 3, 255, collocations.np.uint8))
    assert sorted(map(tuple, collocations.collocations(df, least=6).collect())) == want == plain_version(rows, 4, 6, 80, 2_000)


def test_an_empty_table_has_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_rare_phrases_do_not_fill_the_table_of_frequent_ones(spark):
    texts = spark.range(400).selectExpr("'en' AS group", "concat('often seen. ', array_join(transform(sequence(1, 5000), i -> concat('w', id * 5000 + i)), ' ')) AS text")
    table = collocations.frequent_cells(texts, 4, 30)
    assert np.unpackbits(table).sum() == 3  # "often", "seen" and "often seen", among 8 million rare words and phrases
