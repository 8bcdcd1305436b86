"""The corpus jobs over a folder of small made-up tables, against plain Python versions of their results."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import pytest

from playmetrics.llm import jobs

LABELS, ITEMS = "doc_id long, quality int, toxic int", "item_id string, text string"
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, score double"
VOCABULARY = ["ka", "mora", "rilo", "tel", "sun", "dorne", "vis", "plat", "gum", "wen", "Ost", "été", "x1"]


def prose(n: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(VOCABULARY) + rng.choice(VOCABULARY) + rng.choice(["", "", ",", ".", "\n"]) for _ in range(n))


def made_up_texts() -> list[str | None]:
    """With copies, near copies, shared passages and benchmark items, and with texts that hold nothing."""
    base, passage, item = prose(300, 1), prose(80, 2), prose(14, 3)
    words = base.split(" ")
    near = " ".join([*words[:150], "other", *words[151:]])
    texts = [base, base, near, passage, prose(60, 4) + " " + passage, passage + "\n" + prose(70, 5), None, None, "", " \n\t ", "one two", "One  TWO",
             "a" * 950, "é" * 450, prose(5_000, 6), prose(30, 7) + " " + item.upper() + " " + prose(30, 8), "😀 <|endoftext|> It's 12,5 %\r\n\x1c", "line one here\nline one here\nline one here"]
    return texts + [prose(40 + i, 100 + i) for i in range(30)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    texts = made_up_texts()
    rows = [(i, t, None if i % 9 == 0 else "aa" if i % 2 else "bb", "s", len(t or ""), 0.5) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, DOCUMENTS).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, i % 2, int(i % 5 == 0)) for i in range(18, len(texts))] + [(999, None, None)], LABELS).write.parquet(f"{path}/labels.parquet")
    items = [("b", prose(14, 3)), ("a", "one two"), ("c", None), ("d", ""), ("e", prose(14, 3))]
    spark.createDataFrame(items, ITEMS).write.parquet(f"{path}/benchmark.parquet")
    return str(path)


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    for name, schema in (("documents", DOCUMENTS), ("labels", LABELS), ("benchmark", ITEMS)):
        spark.createDataFrame([], schema).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def results(job, spark, folder) -> dict[int, tuple]:
    rows = job(spark, folder).collect()
    found = {r.doc_id: tuple(r)[1:] for r in rows}
    assert len(found) == len(rows) == len(made_up_texts())
    return found


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def encoder(name: str):
    from tokenizers import Tokenizer

    made = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    made.no_truncation()
    made.no_padding()
    return made


def test_token_files(spark, folder):
    got, made, start = results(jobs.token_files, spark, folder), encoder("word_bpe_49k.json"), 0
    for i, text in enumerate(made_up_texts()):
        ids = [*made.encode(text or "", add_special_tokens=False).ids, 2]
        assert got[i][:3] == (start, len(ids), zlib.crc32(b"".join(x.to_bytes(4, "little") for x in ids)))
        start += len(ids)


def test_byte_bpe_round_trip(spark, folder):
    got, made = results(jobs.byte_bpe_round_trip, spark, folder), encoder("byte_bpe_50k.json")
    for i, text in enumerate(made_up_texts()):
        ids = made.encode(text or "", add_special_tokens=False).ids
        assert got[i][:3] == (len(ids), sha(",".join(map(str, ids))), sha(made.decode(ids, skip_special_tokens=False)))


def test_repeated_passages(spark, folder):
    """Planted passages go from every text that holds them, the first one too; other texts keep all."""
    got, raws = results(jobs.repeated_passages, spark, folder), [(t or "").encode() for t in made_up_texts()]
    seen = Counter(r[i:i + 400] for r in raws for i in range(len(r) - 399))
    for i, raw in enumerate(raws):
        gone = bytearray(len(raw))
        for a in range(len(raw) - 399):
            if seen[raw[a:a + 400]] > 1:
                gone[a:a + 400] = b"\1" * 400
        spans = len(re.findall(b"\1+", bytes(gone)))
        assert got[i][:4] == (len(raw), sum(gone), spans, sha(bytes(b for b, g in zip(raw, gone) if not g)))
    assert [got[i][1] > 0 for i in (0, 1, 2, 3, 4, 5, 12, 14)] == [True] * 7 + [False]


def test_near_duplicates(spark, folder):
    got, sets = results(jobs.near_duplicates, spark, folder), []
    for text in made_up_texts():
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    component = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
        if component == [component[c] for c in component]:
            break
    assert {i: r[:3] for i, r in got.items()} == {i: (len(s), component[i], component[i] == i) for i, s in enumerate(sets)}


def test_benchmark_hits(spark, folder):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))

    got, windows = results(jobs.benchmark_hits, spark, folder), {}
    for item, text in (("b", prose(14, 3)), ("a", "one two"), ("e", prose(14, 3))):
        own = words(text)
        for i in range(max(1, len(own) - 9)):
            windows.setdefault(tuple(own[i:i + 10]), set()).add(item)
    for i, text in enumerate(made_up_texts()):
        own, hit, items = words(text), set(), set()
        for window, names in windows.items():
            for a in range(len(own) - len(window) + 1):
                if tuple(own[a:a + len(window)]) == window:
                    hit.update(range(a, a + len(window)))
                    items |= names
        assert got[i][:5] == (len(own), len(hit), len(items), sha(",".join(sorted(items))), bool(hit))
    assert got[15][2] == 2


def test_quality_verdicts(spark, folder):
    found = jobs.quality_verdicts(spark, folder)
    assert found.columns[:8] == ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    got = results(jobs.quality_verdicts, spark, folder)
    for i, text in enumerate(made_up_texts()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        triples = Counter(zip(words, words[1:], words[2:]))
        repeated = {a + k for a in range(len(words) - 2) if triples[tuple(words[a:a + 3])] > 1 for k in range(3)}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed)
        assert got[i][:6] == want
        assert not (failed and got[i][6])


@pytest.mark.parametrize(("job", "remainder", "parts"), [(jobs.toxicity_scores, 1, 3), (jobs.document_languages, 2, 4)])
def test_folds_follow_the_id(spark, folder, job, remainder, parts):
    got = results(job, spark, folder)
    assert {i: r[0] for i, r in got.items()} == {i: zlib.crc32(str(i).encode()) % parts == remainder for i in got}


@pytest.mark.parametrize("job", [jobs.token_files, jobs.byte_bpe_round_trip, jobs.document_languages, jobs.quality_scores, jobs.toxicity_scores, jobs.benchmark_hits,
                                 jobs.licence_sentences, jobs.quality_verdicts, jobs.near_duplicates, jobs.repeated_passages, jobs.fill_in_middle_texts, jobs.phrases, jobs.secrets])
def test_empty_tables_give_no_rows(spark, empty_folder, job):
    assert job(spark, empty_folder).count() == 0
