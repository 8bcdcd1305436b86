"""Keep texts that pass counting rules and read more like trusted texts than like the corpus.

Two multinomials over hashed runs of four bytes are counted: one over trusted texts, one over
all. A text's score is the mean log-likelihood ratio of its runs, so long texts are not
favoured, and every text is judged by the same threshold, without drawing lots.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from playmetrics.llm import grams
from playmetrics.llm.batches import blocks, map_texts, utf8_bytes

SPACE = " \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
THRESHOLD = -0.25


def text_counts(text: str) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, lines equal to an earlier line, and words that lie
    in a run of three words found more than once."""
    raw = text.encode()
    words = raw.split()  # bytes split at ASCII white space alone
    lines = [line for line in text.split("\n") if line.strip(SPACE)]
    runs = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(runs)) < len(runs):
        times, covered = Counter(runs), -1
        for i, run in enumerate(runs):
            if times[run] > 1:
                repeated += i + 2 - max(covered, i - 1)
                covered = i + 2
    return (len(words), len(text) - sum(map(text.count, SPACE)), len(raw) - len(raw.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated)


def learn_ratios(df: DataFrame, trusted_col: str = "trusted", text_col: str = "text") -> np.ndarray:
    """The log-likelihood ratio of each bucket, from the counts of every row of ``df``."""
    rows = df.select(F.coalesce(df[trusted_col], F.lit(False)).alias("trusted"), df[text_col].cast("string").alias("text"))

    def run(batches):
        counts = np.zeros((2, grams.BUCKETS), np.int64)
        for block in blocks(batches):
            data, ends = utf8_bytes(block["text"])
            found, trusted = grams.buckets(data), block["trusted"].to_numpy(zero_copy_only=False)
            change = np.zeros((2, len(found) + 1), np.int32)
            begin, stop = (x.clip(0, len(found)) for x in grams.spans(ends))
            for row, chosen in enumerate((trusted, np.ones(len(trusted), bool))):
                np.add.at(change[row], begin[chosen], 1)
                np.add.at(change[row], stop[chosen], -1)
                counts[row] += np.bincount(found[np.cumsum(change[row])[:-1] > 0], minlength=grams.BUCKETS)
        used = np.flatnonzero(counts[1])
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, counts[:, used])], names=["bucket", "trusted", "every"])

    found = rows.mapInArrow(run, "bucket long, trusted long, every long").groupBy("bucket").agg(F.sum("trusted"), F.sum("every"))
    counts = np.ones((2, grams.BUCKETS))  # one more in each bucket, so that none is impossible
    for bucket, trusted, every in found.collect():  # a row a bucket
        counts[:, bucket] += trusted, every
    return np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())


def judge(df: DataFrame, ratios: np.ndarray, text_col: str = "text", keep: list[str] | None = None,
          threshold: float = THRESHOLD) -> DataFrame:
    """``row`` (a struct of the input's columns), the five counts, ``base_failed``, ``score``
    and ``kept``. A null text counts as one without words, which fails."""
    fields = StructType([StructField(n, LongType()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
                        + [StructField("base_failed", BooleanType()), StructField("score", DoubleType()), StructField("kept", BooleanType())])

    def judged(texts):
        counts = np.array([text_counts(t or "") for t in texts.to_pylist()], np.int64).reshape(-1, 5)
        data, ends = utf8_bytes(texts)
        score = grams.means(ratios[grams.buckets(data)], ends)
        failed = (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > MAX_REPEAT_PERCENT * counts[:, 0])
        return [*map(pa.array, counts.T), pa.array(failed), pa.array(score), pa.array(~failed & (score >= threshold))]

    return map_texts(df, lambda: judged, fields, text_col, keep)
