"""Score texts for toxicity with a factorization machine over hashed terms.

The terms of a text are its distinct words and the first four and five letters of each, so that
endings of a word share what was learned of its stem. Besides a weight, each term has a short
vector; the product of two terms' vectors is the weight of meeting both in one text, such as
an insult beside the mention of a group.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from playmetrics.llm.batches import map_texts

BUCKETS = 1 << 18
FACTORS = 4
WORDS = re.compile(r"[^\W_]+")


@lru_cache(maxsize=50_000)
def word_terms(word: str) -> tuple[int, ...]:
    return tuple(crc32(t.encode()) % BUCKETS for t in (word, word[:4] + "+", word[:5] + "+"))


def terms(text: str | None) -> np.ndarray:
    """The distinct hashed terms of a text, ascending."""
    found: set[int] = set()
    for word in set(WORDS.findall((text or "").lower())):
        found.update(word_terms(word))
    return np.array(sorted(found), np.int32)


@dataclass(frozen=True)
class Machine:
    """A fitted factorization machine."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def logit(self, ids: np.ndarray) -> float:
        v = self.factors[ids]
        return float(self.bias + self.weights[ids].sum() + ((v.sum(0) ** 2).sum() - (v * v).sum()) / 2)


def excess(examples: list[np.ndarray], labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each bucket, in how many texts and in how many toxic ones its terms stand, and by how many
    standard deviations the latter are more than chance."""
    ids = np.concatenate(examples) if len(examples) else np.zeros(0, np.int32)
    toxic = np.repeat(labels, [len(x) for x in examples]).astype(np.float64)
    seen, hits = np.bincount(ids, minlength=BUCKETS), np.bincount(ids, toxic, BUCKETS)
    share = labels.mean() if len(labels) else 0.0
    return seen, hits, (hits - seen * share) / np.sqrt(seen * share * (1 - share)).clip(1e-9)


def telling(examples: list[np.ndarray], labels: np.ndarray, least: float = 3.0, least_context: float = 5.0) -> np.ndarray:
    """For each bucket, whether its terms tell toxic texts from others: alone, or beside a term that does.

    The first stand in toxic texts more often than chance allows, by ``least`` standard deviations. The
    second may be neutral in all texts, but among those that hold one of the first they go with one
    label, such as a word that makes an insult harmless. The rest would only add noise to long texts.
    """
    _, hits, more = excess(examples, labels)
    alone = (hits >= 2) & (more > least)
    beside = np.array([alone[x].any() for x in examples], bool)
    seen, hits, more = excess([x for x, b in zip(examples, beside) if b], labels[beside])
    return alone | (seen >= 10) & (np.abs(more) > least_context)


def fit(examples: list[np.ndarray], labels: np.ndarray, steps: int = 1_500, batch: int = 64,
        rate: float = 0.05, decay: float = 1e-4) -> Machine:
    """Fit by logistic loss with AdaGrad steps over small batches in a fixed random order.

    Positive examples weigh as much as negative ones in total, up to four times each. Without
    both labels the machine scores every text by their share alone.
    """
    rng = np.random.default_rng(11)
    labels = np.asarray(labels, np.float64)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    chosen = telling(examples, labels)
    examples = [x[chosen[x]] for x in examples]
    table = np.zeros((BUCKETS, FACTORS + 1))
    table[chosen, 1:] = rng.normal(0, 0.01, (chosen.sum(), FACTORS))
    bias, squares, bias_squares = float(np.log(share / (1 - share))), np.full(table.shape, 1e-2), 1e-2
    if 0 < labels.sum() < len(labels):
        heavier = min(4.0, (1 - share) / share)
        for _ in range(-(-steps * batch // len(examples))):
            order = rng.permutation(len(examples))
            for low in range(0, len(order), batch):
                rows = order[low:low + batch]
                ids = np.concatenate([examples[r] for r in rows])
                owner = np.repeat(np.arange(len(rows)), [len(examples[r]) for r in rows])
                own = table[ids]
                sums = np.stack([np.bincount(owner, c, len(rows)) for c in own.T], 1)
                norms = np.bincount(owner, (own[:, 1:] ** 2).sum(1), len(rows))
                logits = bias + sums[:, 0] + ((sums[:, 1:] ** 2).sum(1) - norms) / 2
                error = (1 / (1 + np.exp(-logits.clip(-30, 30))) - labels[rows]) * np.where(labels[rows] > 0, heavier, 1)
                slope = np.column_stack([error[owner], error[owner, None] * (sums[owner, 1:] - own[:, 1:])])
                used, at = np.unique(ids, return_inverse=True)
                step = np.stack([np.bincount(at, c, len(used)) for c in slope.T], 1) / len(rows) + decay * table[used]
                squares[used] += step ** 2
                table[used] -= rate * step / np.sqrt(squares[used])
                bias_squares += error.mean() ** 2
                bias -= rate * error.mean() / bias_squares ** 0.5
    return Machine(bias, table[:, 0].astype(np.float32), table[:, 1:].astype(np.float32))


def learn(df: DataFrame, labels: DataFrame, label_col: str = "toxic", id_col: str = "doc_id",
          text_col: str = "text", sample: int = 20_000) -> Machine:
    """Fit on the texts of at most ``sample`` labelled ids, chosen by a hash of the id. Rows of
    ``labels`` without an id or a label are left out."""
    chosen = (labels.select(id_col, labels[label_col].cast("int").alias("label")).dropna()
              .orderBy(F.xxhash64(id_col), id_col, "label").limit(sample))
    rows = df.select(id_col, text_col).join(F.broadcast(chosen), id_col)  # at most ``sample`` rows
    fields = StructType([StructField("terms", ArrayType(IntegerType()))])
    found = map_texts(rows, lambda: lambda texts: [pa.array([terms(t) for t in texts.to_pylist()], pa.list_(pa.int32()))],
                      fields, text_col, keep=[id_col, "label"])
    got = found.select(f"row.{id_col}", "row.label", "terms").toArrow().sort_by([(id_col, "ascending"), ("label", "ascending")])
    return fit([x.values.to_numpy() for x in got["terms"]], got["label"].to_numpy())


def score(df: DataFrame, machine: Machine, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``row`` (a struct of the input's columns) and ``score``, the probability of a toxic text.
    A null or empty text gets the score of a text without terms."""
    shared = df.sparkSession.sparkContext.broadcast(machine)  # BUCKETS rows of FACTORS + 1 numbers

    def make():
        own = shared.value
        return lambda texts: [pa.array([1 / (1 + np.exp(-np.clip(own.logit(terms(t)), -30, 30))) for t in texts.to_pylist()], pa.float64())]

    return map_texts(df, make, StructType([StructField("score", DoubleType())]), text_col, keep)
