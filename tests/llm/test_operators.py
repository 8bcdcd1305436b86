"""Corpus operators on small made-up texts, against plain Python versions of what they compute."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import corpus_pipeline
from playmetrics.llm import (bpe, decontamination, language_id, licence_scan, near_duplicates, pieces, quality_model,
                             quality_rules, repeated_passages, token_codes, toxicity)

# A column for each name that the operators use themselves.
SCHEMA = "doc_id long, text string, row int, score string, spans int, id int, `group` string"
WORDS = [a + b for a in ("ka", "mo", "ri", "tel", "sun", "dor", "vi", "pla") for b in ("ra", "ne", "lo", "tis", "gum", "wen")]


def prose(n: int, seed: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def odd_texts() -> list[str | None]:
    """Made-up texts with copies, near copies, shared passages, and no content at all."""
    base, passage = prose(300, 1), prose(90, 2)
    near = base.split()
    near[150] = "other"
    return [base, base, " ".join(near), passage, prose(60, 3) + " " + passage, passage + " " + prose(70, 4), None, None, "", " \n\t ", "one two",
            "One  TWO", "é" * 500, "é" * 500, "a" * 900, prose(20_000, 5), "😀 ok\x00 <|endoftext|> It's 12,5 %\r\n\x1c", base.upper()]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i if i % 7 else None, t, 1, "s", 2, 3, "g") for i, t in enumerate(odd_texts())]
    return spark.createDataFrame([*rows, rows[1]], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def vocabularies():
    return os.environ["TOKENIZER_DIR"]


@lru_cache
def tokenizer(path):
    from tokenizers import Tokenizer

    made = Tokenizer.from_file(path)
    made.no_truncation()
    made.no_padding()
    return made


def same(got, want) -> None:
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, want), key=str)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(alphabet=st.one_of(st.characters(codec="utf-8"), st.sampled_from(" \n\t'sSt<|>aé1.,")), max_size=60), max_size=4))
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_encode_like_whole_texts(vocabularies, name, texts):
    path = f"{vocabularies}/{name}"
    ids, offsets = pieces.piece_encoder(path).encode(pa.array(texts, pa.string()))
    whole = tokenizer(path).encode_batch(texts, add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [e.ids for e in whole]


def test_byte_bpe_round_trip(odd, vocabularies):
    path = f"{vocabularies}/byte_bpe_50k.json"
    whole = tokenizer(path)
    rows = bpe.decode(bpe.encode(odd, path), path).select("row.text", "token_ids", "decoded", "lossless").collect()
    assert len(rows) == odd.count()
    for text, ids, decoded, lossless in rows:
        assert lossless
        assert ids == whole.encode(text or "", add_special_tokens=False).ids
        assert decoded == whole.decode(ids, skip_special_tokens=False) == (text or "")


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2**31 - 1)), max_size=1500))
def test_codes_give_any_token(ids):
    codes = token_codes.Codes(token_codes.pack(np.array(ids, np.int64)))
    assert codes.all().tolist() == ids and len(codes) == len(ids)
    assert [codes[i] for i in range(0, len(ids), 7)] == ids[::7]
    with pytest.raises(IndexError):
        codes[len(ids)]


def test_token_files(spark, odd, vocabularies, scratch_dir):
    path, whole = f"{vocabularies}/word_bpe_49k.json", tokenizer(f"{vocabularies}/word_bpe_49k.json")
    token_codes.write_tokens(odd, f"{scratch_dir}/tokens", path, end_id=2)
    rows = token_codes.document_digests(spark, f"{scratch_dir}/tokens").orderBy("start").collect()
    ids = [r["doc_id"] for r in rows]
    assert ids == sorted(ids, key=lambda i: -1 if i is None else i)
    assert [r["start"] for r in rows] == np.cumsum([0, *(r["n_tokens"] for r in rows)])[:-1].tolist()
    want = []
    for r in odd.collect():
        tokens = whole.encode(r["text"] or "", add_special_tokens=False).ids + [2]
        want.append((r["doc_id"], len(tokens), zlib.crc32(np.array(tokens, "<u4").tobytes())))
    same([(r["doc_id"], r["n_tokens"], r["ids_crc32"]) for r in rows], want)
    last = rows[3]["start"] + rows[3]["n_tokens"] - 1
    assert token_codes.token_at(spark, f"{scratch_dir}/tokens", [last, 10**9]) == {last: 2}


def shingles(text: str | None) -> set:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").translate({i: " " for i in range(9, 14)}).split(" ")
    words = [w for w in words if w]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups_of_alike(sets: list[set]) -> list[int]:
    """The number of each set's group, from a comparison of all pairs."""
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    return group


def test_large_families_of_near_duplicates_against_all_pairs(spark, monkeypatch):
    """Blocks of a few texts. One family drifts from a text word by word, another comes apart into groups that
    share two thirds of their shingles, and a third is made of near copies alone."""
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 900)
    rng, texts = random.Random(8), []
    drift = prose(200, 11).split()
    for i in range(40):
        drift[rng.randrange(200)] = f"new{i}"
        texts.append(" ".join(drift))
    shared = prose(160, 12)
    texts += [f"{shared} {prose(45, 13 + i % 4)} {i}" for i in range(40)]
    copies = prose(200, 20)
    texts += [f"{copies} copy {i}" for i in range(40)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    group = groups_of_alike([shingles(t) for t in texts])
    assert 3 < len(set(group)) < 20
    want = [(i, group.index(g)) for i, g in enumerate(group)]
    same(near_duplicates.similar_groups(docs).select("id", "component_id").collect(), want)


def test_a_family_of_one_group_needs_no_pairs_of_blocks(spark):
    members = spark.createDataFrame([(i, 1 if i < 6 else 2, 10) for i in range(9)], "set_key long, family int, n_shingles long").withColumn("row", F.struct("set_key"))
    links = spark.createDataFrame([(i, i + 1) for i in range(5)] + [(6, 7)], "a long, b long")
    placed = {r["set_key"]: (r["part"], r["others"]) for r in near_duplicates.still_apart(members, links).collect()}
    assert placed == {6: (1, [0]), 7: (1, [0]), 8: (0, [0, 1])}


def test_near_duplicates_against_all_pairs(odd):
    rows = odd.collect()
    sets = [shingles(r["text"]) for r in rows]
    group = groups_of_alike(sets)
    want = []
    for i, r in enumerate(rows):
        ids = [x["doc_id"] for g, x in zip(group, rows) if g == group[i] and x["doc_id"] is not None]
        want.append((r["doc_id"], len(sets[i]), min(ids, default=None)))
    same(near_duplicates.similar_groups(odd).select("id", "n_shingles", "component_id").collect(), want)
    kept = near_duplicates.keep_one(odd)
    assert kept.columns == odd.columns
    wordless = sum(not s for s in sets)
    assert kept.count() == len({g for g, s in zip(group, sets) if s}) + wordless


def test_repeated_passages_against_all_strings(odd):
    rows = [(r["doc_id"], (r["text"] or "").encode()) for r in odd.collect()]
    seen = Counter(raw[i:i + 400] for _, raw in rows for i in range(len(raw) - 399))
    want = []
    for doc_id, raw in rows:
        gone = np.zeros(len(raw) + 1, bool)
        for i in range(len(raw) - 399):
            if seen[raw[i:i + 400]] > 1:
                gone[i:i + 400] = True
        left = bytes(b for b, g in zip(raw, gone) if not g)
        want.append((doc_id, len(raw), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), hashlib.sha256(left).hexdigest()))
    found = repeated_passages.find(odd)
    same(repeated_passages.digests(found).collect(), want)
    assert repeated_passages.remove(found).count() == len(rows)


def without_repeated_words(texts: list[str], length: int) -> list[list[str]]:
    """The words of each text outside all runs of ``length`` words that occur again."""
    split = [t.split() for t in texts]
    seen = Counter(tuple(w[i:i + length]) for w in split for i in range(len(w) - length + 1))
    gone = [{j for i in range(len(w) - length + 1) if seen[tuple(w[i:i + length])] > 1 for j in range(i, i + length)} for w in split]
    return [[x for j, x in enumerate(w) if j not in g] for w, g in zip(split, gone)]


def test_repeated_words_against_all_runs(spark):
    """Made-up texts share passages of 50, 51 and 70 short words, all under 400 bytes."""
    short = [" ".join(random.Random(n).choices(["a", "to", "sun", "mora", "vi"], k=n)) for n in (50, 51, 70)]
    texts = [f"{prose(40, 10 * i + k)} {p} \n{prose(30, 10 * i + k + 5)}" for i, p in enumerate(short) for k in range(2)]
    texts += [short[2].replace(" ", " \t"), "", " \n", prose(50, 99), prose(50, 99), prose(400, 98), prose(400, 98)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").repartition(3)
    left = corpus_pipeline.remove_repeated_passages(spark, docs, "")
    want = without_repeated_words(texts, 51)
    assert [len(w) for w in want[:6]] == [120, 120, 70, 70, 70, 70]
    assert [r["text"].split() for r in left.orderBy("doc_id").collect()] == want


def test_notice_in_many_texts_does_not_fill_one_task(spark, monkeypatch):
    """Made-up texts end in one notice of 390 bytes; some also share what stands before it. The pieces
    that are searched together stay few, and all that repeats is found."""
    notice = prose(200, 1)[:390]
    texts = [f"{prose(60, 100 + i // 2 if i < 6 else 100 + i)} {notice} {prose(60, 500 + i)}" for i in range(60)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").repartition(3)
    monkeypatch.setattr(repeated_passages, "CROWD", 8)
    met, search = spark.sparkContext.accumulator(0), repeated_passages.search

    def counted(batches, **options):
        def seen():
            for batch in batches:
                most = Counter(batch["anchor"].to_pylist()).most_common(1)
                met.add(sum(n > 8 for _, n in most))
                yield batch
        return search(seen(), **options)

    monkeypatch.setattr(repeated_passages, "search", counted)
    rows = {r["doc_id"]: r["n_removed"] for r in repeated_passages.digests(repeated_passages.find(docs)).collect()}
    seen = Counter(t[i:i + 400] for t in texts for i in range(len(t) - 399))
    want = {k: len({j for i in range(len(t) - 399) if seen[t[i:i + 400]] > 1 for j in range(i, i + 400)}) for k, t in enumerate(texts)}
    assert rows == want and sum(n > 0 for n in want.values()) >= 6
    assert met.value == 0


def test_words_without_spaces():
    texts = pa.array(["one two", "三四 x五y", None, "é\n"])
    data, ends = repeated_passages.utf8_bytes(texts)
    found = [data[a:b].tobytes().decode() for a, b in zip(*repeated_passages.word_bounds(data, ends))]
    assert found == ["one", "two", "三", "四", "x", "五", "y", "é"]


def test_benchmark_passages_against_all_windows(spark, odd):
    words = prose(300, 1).split()
    items = [("a", " ".join(words[20:45])), ("b", "ONE, two!"), ("c", None), ("d", "?"), ("a", prose(12, 9)), (None, " ".join(words[40:52]))]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    windows: dict[tuple, set] = {}
    for name, text in items:
        found = decontamination.words_of(text)
        for i in range(len(found) - min(10, len(found)) + 1 if found else 0):
            windows.setdefault(tuple(found[i:i + 10]), set()).add(name or "")
    want = []
    for r in odd.collect():
        found, hit, names = decontamination.words_of(r["text"]), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(found) - size + 1):
                if tuple(found[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    names |= windows[tuple(found[i:i + size])]
        want.append((r["doc_id"], len(found), len(hit), sorted(names)))
    for block_words in (150_000, 60):  # one pass, and several
        found = decontamination.find(odd, benchmark, block_words=block_words)
        same(found.select("row.doc_id", "n_words", decontamination.hit_words(), "items").collect(), want)
    left = {r["doc_id"]: r["text"] for r in decontamination.remove(found).select("row.doc_id", "text").collect()}
    assert 10 not in left and left[8] == ""  # "one two" is an item as a whole
    assert left[1].split() == words[:20] + words[52:]


def test_toxicity_learns_pairs_of_terms(spark):
    """Made-up rows: only an insult beside a group's name is toxic."""
    def text(i):
        return " ".join([prose(30, i), "zorgon" if i % 2 else "", "blegs" if i // 2 % 2 else ""])

    docs = spark.createDataFrame([(i, text(i)) for i in range(800)] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 3)) for i in range(500)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    machine = toxicity.learn(docs, labels)
    scores = {r[0]: r[1] for r in toxicity.score(docs, machine).select("row.doc_id", "score").collect()}
    held = [i for i in range(500, 800)]
    assert np.mean([(scores[i] >= 0.7) == (i % 4 == 3) for i in held]) > 0.95
    assert scores[900] == scores[901] < 0.7


def test_languages_of_held_out_texts(spark):
    letters = {"xa": "aeioukst", "yo": "bdgmnoru", "zu": "äößüpqwz"}

    def text(lang, i):
        rng = random.Random(i)
        return " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(30))

    rows = [(i, text(lang, i), lang) for i, lang in enumerate(list(letters) * 40)] + [(500, None, "xa"), (501, "12 ?", "xa"), (502, text("xa", 502), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r[0]: (r[1], r[2]) for r in language_id.predict(docs, language_id.learn(docs.filter("doc_id % 4 > 0"))).select("row.doc_id", "lang_pred", "score").collect()}
    assert all(found[i][0] == lang for i, _, lang in rows[:120])
    assert found[500] == found[501] == ("und", 0.0) and found[502][0] == "xa"


def test_licence_families(spark):
    rows = [(1, "Intro\nReleased under the MIT License.\nThe End"), (2, "She lost her driving license last week."), (3, None), (4, ""),
            (5, "This work is licensed under the GNU General Public License, version 3"), (6, "no notice")]
    found = licence_scan.scan(spark.createDataFrame(rows, "doc_id long, text string")).select("row.doc_id", "paragraph", "family").collect()
    same(found, [(1, 0, "MIT"), (2, 0, "unknown"), (5, 0, "GPL")])


def test_standard_notices(spark):
    notices = [("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
               ("GPL", "GNU GPL v3"), ("CC BY-SA", "CC BY-SA 4.0"), ("CC BY", "CC BY 4.0"), ("CC BY-NC", "CC BY-NC 4.0"), ("Apache", "Apache 2.0"), ("public domain", "CC0 1.0"),
               ("Apache", 'Licensed under the Apache License, Version 2.0 (the "License");'), ("BSD", "BSD 3-Clause"),
               ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
                       "the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
               ("unknown", "An Apache helicopter landed at noon."), ("unknown", "MIT students lost the license."), ("CC BY-ND", "licensed under CC BY-ND 4.0"),
               ("CC BY-NC-SA", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"), ("MIT", "SPDX-License-Identifier: MIT"),
               ("LGPL", "This library is free software under the GNU Lesser General Public License, version 3"), ("AGPL", "Released under AGPLv3"),
               ("GPL", "GPL-3.0-or-later"), ("MPL", "Mozilla Public License 2.0"), ("ISC", "Released under the ISC License"),
               ("unknown", "This project is not licensed under the MIT License"), ("unknown", "Licensed under the Acme Studio License")]
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(notices)], "doc_id long, text string")
    found = licence_scan.scan(docs).select("row.doc_id", "family").collect()
    same(found, [(i, family) for i, (family, _) in enumerate(notices)])


def test_licence_cues_and_held_out_notices(spark):
    """Every notice to learn from has a cue, and sentences that were not learned from are told apart."""
    for text, family in licence_scan.notices():
        assert family == "unknown" or re.search(licence_scan.CUE, text) or text.startswith(("You may obtain", "you may not use")), text
    frames = ["The files in this folder may be shared under the {} from today.", "Copyright 2021 Example Authors, {}", "This is made available by the team under {}"]
    rows = [(family, f.format(n)) for family, names in licence_scan.NAMES.items() for n in names for f in frames]
    docs = spark.createDataFrame([(family, "Some prose before it.\n" + t + "\nAnd prose after it.") for family, t in rows], "family string, text string")
    found = licence_scan.scan(docs).filter("paragraph = 0 AND notice NOT LIKE 'Some%'").select("row.family", F.col("family").alias("got")).collect()
    assert np.mean([r.family == r.got for r in found if r.got != "unknown"]) > 0.98
    assert np.mean([r.family == r.got for r in found]) > 0.9


def test_german_prose_mentions_no_licence(spark):
    text = "Er kam mit dem Auto. MIT DER FRAU GING ER HEIM.\nDie Stadt liegt mit dem Fluss im Tal."
    assert licence_scan.scan(spark.createDataFrame([(1, text)], "doc_id long, text string")).count() == 0


def test_a_notice_far_into_a_long_line_is_found(spark):
    text = prose(30_000, 8) + ". Released under the MIT License. " + prose(30_000, 9)
    rows = licence_scan.scan(spark.createDataFrame([(1, text)], "doc_id long, text string")).select("family", "notice").collect()
    same(rows, [("MIT", "Released under the MIT License.")])


def test_wrapped_notices(spark):
    texts = ["# Use of this source\n# code is governed by a BSD-style\n# license that can be found in the LICENSE file.",
             "The tool is small. This work is\nlicensed under a Creative\nCommons Attribution 4.0\nInternational License.",
             " * Permission is hereby granted, free\n * of charge, to any person\n * obtaining a copy of this software\n",
             "Intro\nReleased under the MIT License.\nThe End", "She asked for\npermission to leave.", "This work is in the\n\npublic\n\ndomain"]
    found = licence_scan.scan(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"))
    named = found.filter("confirmed").select("row.doc_id", "family").collect()
    same(named, [(0, "BSD"), (1, "CC BY"), (2, "MIT"), (3, "MIT")])


def test_quality_verdicts(spark, odd):
    """Made-up junk is told from prose by both models."""
    rng = random.Random(3)
    junk = ["".join(rng.choices("#$%&|<>*!xX", k=600)) + " " + " ".join("#$% !!XX"[rng.randrange(4):] for _ in range(80)) for _ in range(30)]
    docs = spark.createDataFrame([(i, t, i % 2 == 0) for i, t in enumerate([prose(200, i) for i in range(100)])]
                                 + [(200 + i, t, False) for i, t in enumerate(junk)], "doc_id long, text string, trusted boolean")
    ruled = {r[0]: r[1] for r in quality_rules.judge(docs, quality_rules.learn_ratios(docs)).select("row.doc_id", "kept").collect()}
    scored = {r[0]: r[1] for r in quality_model.score(docs, quality_model.learn(docs)).select("row.doc_id", "kept").collect()}
    for kept in (ruled, scored):
        assert np.mean([kept[i] == (i < 200) for i in kept]) > 0.95
    assert quality_rules.judge(odd, np.zeros(quality_rules.grams.BUCKETS)).filter("row.text IS NULL").select("base_failed").distinct().first()[0]


def test_quality_model_without_labels(spark):
    """Made-up prose and made-up junk: the scorer must tell them apart, whatever its sample."""
    prose = [f"The ferry number {i} left the harbour at dawn, and its crew of {i % 7} waved to the people on the quay." for i in range(40)]
    junk = [f"BUY NOW!!! $$$ ### BUY NOW!!! $$$ ### {i} %%% &&& |||" for i in range(40)]
    rows = [*enumerate(prose + junk), (None, prose[0]), (3, prose[3]), (90, None), (91, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    for sample in (30, 1_000):
        scored = quality_model.score(df, quality_model.learn(df, sample=sample)).select("row.*", "score").collect()
        assert len(scored) == len(rows)
        assert min(r.score for r in scored if r.text in prose) > max(r.score for r in scored if r.text in junk)
        assert all(0 <= r.score <= 1 for r in scored)


def test_empty_tables(spark, vocabularies):
    docs = spark.createDataFrame([], SCHEMA)
    benchmark = spark.createDataFrame([], "item_id string, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for df in (near_duplicates.similar_groups(docs), near_duplicates.keep_one(docs), repeated_passages.digests(repeated_passages.find(docs)),
               decontamination.find(docs, benchmark), toxicity.score(docs, toxicity.learn(docs, labels)), licence_scan.scan(docs),
               quality_model.score(docs, quality_model.learn(docs)), bpe.encode(docs, f"{vocabularies}/byte_bpe_50k.json")):
        assert df.count() == 0


def test_toxicity_learns_what_makes_an_insult_harmless(spark):
    """Made-up texts: one word is toxic unless a second one, neutral by itself, stands beside it."""
    rng = random.Random(1)
    rows = [(i, " ".join(rng.sample([*rng.choices(WORDS, k=30), *[["slurword"], ["slurword", "friendly"], ["friendly"], []][i % 4]], 30)), int(i % 4 == 0)) for i in range(1_600)]
    rows = [(i, t, int("slurword" in t and "friendly" not in t)) for i, t, _ in rows]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    machine = toxicity.learn(docs.select("doc_id", "text"), docs.filter("doc_id < 1200").select("doc_id", "toxic"))
    held = toxicity.score(docs.filter("doc_id >= 1200"), machine).select("row.toxic", "score").collect()
    assert np.mean([(r.score >= 0.7) == (r.toxic == 1) for r in held]) > 0.97
