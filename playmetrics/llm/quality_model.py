"""Score texts for quality without hand-made labels.

Simple heuristics each vote good, bad or nothing. Expectation-maximisation over the counts of
all vote patterns estimates how often each heuristic is right, and with that the probability
that a text is good given its votes. These probabilities are the labels of a linear scorer over
hashed runs of four bytes and binned shape measures, which also judges where heuristics are silent.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, IntegerType, StructField, StructType

from playmetrics.llm import grams
from playmetrics.llm.batches import map_texts, utf8_bytes

BINS = 11
#: For each measure a text votes good up to the first bound and bad from the second.
VOTES = {"repeated words": (0.5, 0.7), "stutter": (0.05, 0.15), "symbols": (0.02, 0.05),
         "capitals": (0.15, 0.3), "repeated lines": (0.2, 0.5), "exclamations": (0.02, 0.2), "odd endings": (0.05, 0.2)}
SHAPES = len(VOTES)
ENDINGS = frozenset(".,;:!?)]}'\"»”’…%")
CAPITALS = {i: None for i in range(0x250) if chr(i).isupper()}


def shapes(text: str) -> list[float]:
    """Shares from 0 to 1 in the order of ``VOTES``: words met before in the same hundred, words
    equal to the one before (but for two), symbols, capitals, repeated lines, exclamation marks, and words
    that end in neither a letter, a digit nor common punctuation."""
    words, lines = text.split(), text.split("\n")
    n, n_words = max(len(text), 1), max(len(words), 1)
    distinct = sum(len(set(words[i:i + 100])) for i in range(0, len(words), 100))
    return [1 - distinct / n_words if words else 0.0, max(0, sum(map(str.__eq__, words, words[1:])) - 2) / n_words,
            sum(map(text.count, "#*$%&|<>")) / n, 1 - len(text.translate(CAPITALS)) / n,
            1 - len(set(lines)) / len(lines), min(1.0, text.count("!") / n_words),
            sum(not w[-1].isalnum() and w[-1] not in ENDINGS for w in words) / n_words]


def vote(measures: np.ndarray) -> np.ndarray:
    """1 for good, -1 for bad and 0 for no vote, a column for each heuristic."""
    good, bad = np.array(list(VOTES.values())).T
    return (measures <= good).astype(np.int8) - (measures >= bad)


def posteriors(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The probability that texts of each vote pattern are good.

    Votes are taken as independent given the quality. The first guess is that a text is bad if
    any heuristic says so, which settles which of the two classes is called good.
    """
    cast = np.stack([patterns == v for v in (-1, 0, 1)], 2).astype(float)
    good = np.where((patterns == -1).any(1), 0.1, 0.9)
    for _ in range(rounds):
        logs = []
        for weight in (good * counts, (1 - good) * counts):
            rates = np.einsum("p,phv->hv", weight, cast) + 0.1
            logs.append(np.log(weight.sum() + 0.1) + np.einsum("phv,hv->p", cast, np.log(rates / rates.sum(1, keepdims=True))))
        good = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -50, 50)))
    return good


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shape measures of each text, the buckets of all its runs and the texts' offsets."""
    measures = np.array([shapes(t or "") for t in texts.to_pylist()]).reshape(-1, SHAPES)
    data, ends = utf8_bytes(texts)
    return measures, grams.buckets(data), ends


def binned(measures: np.ndarray) -> np.ndarray:
    return np.arange(SHAPES) * BINS + (measures * (BINS - 1)).round().astype(int)


def fit(runs: list[np.ndarray], bins: np.ndarray, labels: np.ndarray, steps: int = 60, rate: float = 0.3) -> np.ndarray:
    """Weights of the buckets, the bins and a constant, by Adam on the log loss of soft labels."""
    width = grams.BUCKETS + SHAPES * BINS + 1
    distinct = [np.unique(r, return_counts=True) for r in runs]
    ids = np.concatenate([*(d for d, _ in distinct), np.zeros(0, np.int64)]).astype(np.int64)
    owner = np.repeat(np.arange(len(runs)), [len(d) for d, _ in distinct])
    share = np.concatenate([*(n / max(n.sum(), 1) for _, n in distinct), np.zeros(0)])
    weights, mean, square = np.zeros(width), np.zeros(width), np.zeros(width)
    for step in range(1, steps + 1 if len(runs) else 1):
        logits = np.bincount(owner, weights[ids] * share, len(runs)) + weights[grams.BUCKETS + bins].sum(1) + weights[-1]
        error = (1 / (1 + np.exp(-logits.clip(-30, 30))) - labels) / len(runs)
        slope = np.bincount(ids, error[owner] * share, width) + 1e-5 * weights
        slope += np.bincount((grams.BUCKETS + bins).ravel(), np.repeat(error, SHAPES), width)
        slope[-1] += error.sum()
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        weights -= rate * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
    return weights


def learn(df: DataFrame, text_col: str = "text", order_col: str = "doc_id", sample: int = 3_000) -> np.ndarray:
    """Estimate the heuristics over all rows and fit the scorer on at most ``sample`` of them,
    chosen by a hash of ``order_col``."""
    fields = StructType([StructField("votes", ArrayType(IntegerType())), StructField("bins", ArrayType(IntegerType()))])

    def measured(texts):
        measures = np.array([shapes(t or "") for t in texts.to_pylist()]).reshape(-1, SHAPES)
        return [pa.array(list(x.astype(np.int32)), pa.list_(pa.int32())) for x in (vote(measures), binned(measures))]

    counted = map_texts(df, lambda: measured, fields, text_col, keep=[]).groupBy("votes").count().collect()
    patterns = np.array([r["votes"] for r in counted], np.int8).reshape(-1, SHAPES)  # 3 ** SHAPES at most
    good = posteriors(patterns, np.array([r["count"] for r in counted], float))
    by_votes = {tuple(p): g for p, g in zip(patterns.tolist(), good)}

    order = F.xxhash64(df[order_col])
    last = df.select(order.alias("order")).orderBy("order").limit(sample).agg(F.max("order")).first()[0]
    texts = df.filter(order <= F.lit(last)).select(order.alias("order"), df[text_col].alias("text"))  # few texts move
    chosen = texts.orderBy("order").limit(sample)
    runs, bins, labels = [], [], []
    for batch in chosen.toArrow().to_batches():
        measures, found, ends = features(batch["text"].cast(pa.string()))
        runs += [found[a:max(a, b)] for a, b in zip(*grams.spans(ends))]
        bins.append(binned(measures))
        labels += [by_votes.get(tuple(v), 0.5) for v in vote(measures).tolist()]
    return fit(runs, np.concatenate([*bins, np.zeros((0, SHAPES), int)]), np.array(labels))


def score(df: DataFrame, weights: np.ndarray, text_col: str = "text", keep: list[str] | None = None,
          threshold: float = 0.5) -> DataFrame:
    """``row`` (a struct of the input's columns), ``score`` from 0 to 1 and ``kept``. A null or
    empty text is scored by its shape alone."""
    fields = StructType([StructField("score", DoubleType()), StructField("kept", BooleanType())])

    def scored(texts):
        measures, found, ends = features(texts)
        logits = grams.means(weights[found], ends) + weights[grams.BUCKETS + binned(measures)].sum(1) + weights[-1]
        values = 1 / (1 + np.exp(-logits.clip(-30, 30)))
        return [pa.array(values), pa.array(values >= threshold)]

    return map_texts(df, lambda: scored, fields, text_col, keep)
