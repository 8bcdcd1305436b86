"""Find passwords, keys and tokens in texts, and scan each distinct text once for each rule.

A ledger holds what was found in every text by its content address, the SHA-256 of its bytes, and
by rule and version. A corpus that comes again, with new documents, with old texts under new names or
with every earlier version of a file, is only scanned where the ledger lacks a text or a rule; the
findings are then joined back to all rows with that text. A rule whose version is raised is applied
again to everything, the other rules are not.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmetrics.llm.batches import blocks, limit_rows
from playmetrics.settings import new_run_id
from playmetrics.sinks.tables import parquet_exists


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` are secrets if their group ``group`` has at least ``least`` characters.
    A text without any of ``hints`` (in lower case if ``fold``) has no match."""

    kind: str
    pattern: str
    hints: tuple[str, ...] = ()
    fold: bool = False
    group: int = 0
    least: int = 0
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"

    def finder(self) -> Callable[[str, str], list[tuple[int, int]]]:
        """A function from a text, and the same in lower case, to the spans found."""
        compiled = re.compile(self.pattern, re.ASCII | re.IGNORECASE if self.fold else re.ASCII)

        def find(text: str, lower: str) -> list[tuple[int, int]]:
            if self.hints and not any(h in (lower if self.fold else text) for h in self.hints):
                return []
            return [m.span() for m in compiled.finditer(text) if m.end(self.group) - m.start(self.group) >= self.least]

        return find


#: Assignments to names of secrets, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         ("passw", "secret", "token", "api"), fold=True, group=2, least=8),
    Rule("access", r"AKIA[A-Z0-9]{12,}", ("AKIA",)),
    Rule("hex", r"[0-9a-f]{32,}"),
)
#: Formats that name themselves: PEM keys, signed web tokens, tokens of code hosts and chat services, and
#: passwords in addresses.
FORMAT_RULES = (
    Rule("pem", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]*PRIVATE KEY-----)?", ("PRIVATE KEY-----",)),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", ("eyJ",)),
    Rule("host_token", r"(?:gh[pousr]_|github_pat_|glpat-)[A-Za-z0-9_-]{20,}", ("gh", "glpat-")),
    Rule("chat_token", r"xox[abeprs]-[A-Za-z0-9-]{10,}", ("xox",)),
    Rule("address", r"[a-z][a-z0-9+.-]{1,20}://[^\s:/@]{1,200}:[^\s:/@]{1,200}@", ("://",)),
)
RULES = BASE_RULES + FORMAT_RULES
SPANS = "array<struct<rule: string, start: long, end: long>>"


def text_address(text: Column) -> Column:
    """The content address of a text; a null one has that of the empty text."""
    return F.unhex(F.sha2(F.coalesce(text.cast("string"), F.lit("")), 256))


class Ledger:
    """What was found under ``root``: rows of ``blob`` (the content address), ``rules`` (the names of the
    rules applied) and ``spans``. Each scan adds a folder of its own, which counts once its marker is
    written, so that a stopped scan leaves nothing behind but files nobody reads."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def entries(self) -> DataFrame:
        """All rows of finished scans. A text has several if rules were added since."""
        kind = f"blob binary, rules array<string>, spans {SPANS}"
        if not parquet_exists(self.spark, f"{self.root}/scans"):
            return self.spark.createDataFrame([], kind)
        folders = [r["folder"] for r in self.spark.read.schema("folder string").parquet(f"{self.root}/scans").distinct().collect()]  # one for each scan
        return self.spark.read.schema(kind).parquet(*[f"{self.root}/{f}" for f in folders])

    def add(self, found: DataFrame) -> None:
        """Write the rows of one scan."""
        folder = f"entries/{new_run_id()}"
        found.write.parquet(f"{self.root}/{folder}")
        self.spark.createDataFrame([(folder,)], "folder string").coalesce(1).write.mode("append").parquet(f"{self.root}/scans")

    def missing(self, blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
        """``blobs`` with ``todo``, the names of the rules never applied to them; without those that lack none."""
        done = self.entries().groupBy(F.col("blob").alias("known")).agg(F.flatten(F.collect_set("rules")).alias("done"))
        every = F.array(*[F.lit(r.name) for r in rules])
        todo = F.when(F.col("done").isNull(), every).otherwise(F.array_except(every, "done"))
        return blobs.join(done, F.col("blob") == F.col("known"), "left").withColumn("todo", todo).drop("known", "done").filter(F.size("todo") > 0)


def found_spans(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Apply the rules named in ``todo`` to ``text``: ``blob``, ``rules`` and ``spans``."""
    def run(batches):
        finders = [(r.name, r.finder()) for r in rules]
        for block in blocks(batches):
            spans = []
            for text, todo in zip(block["text"].to_pylist(), block["todo"].to_pylist()):
                lower, todo = text.lower(), set(todo)
                spans.append([{"rule": name, "start": a, "end": b} for name, find in finders if name in todo for a, b in find(text, lower)])
            kind = pa.list_(pa.struct([("rule", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([block["blob"], block["todo"], pa.array(spans, kind)], names=["blob", "rules", "spans"])

    return limit_rows(rows).select("blob", "text", "todo").mapInArrow(run, f"blob binary, rules array<string>, spans {SPANS}")


def scan(df: DataFrame, ledger: Ledger, id_col: str = "doc_id", text_col: str = "text", keep: list[str] | None = None,
         rules: Sequence[Rule] = RULES) -> DataFrame:
    """Every row with the secrets in its text: ``row`` (a struct of the input's columns, or of those in
    ``keep``), ``blob`` and ``spans`` (``kind``, ``start``, ``end`` in characters, the end excluded, ordered by
    start, then as ``rules``).

    Only texts that ``ledger`` does not know are scanned, each from the row with the least id. Rows that repeat
    an id are scanned again only if they differ in text. Null texts are empty; a null id counts as any other.
    """
    address = text_address(df[text_col])
    # Texts go to the workers by id: a text that a third of all rows hold is then one row of many.
    first = df.select(address.alias("blob"), df[id_col].alias("id")).groupBy("blob").agg(F.min("id").alias("id"))
    wanted = ledger.missing(first, rules).select("blob", "todo", F.col("id").alias("wanted_id")).hint("shuffle_hash")
    texts = df.select(df[id_col].alias("id"), F.coalesce(df[text_col].cast("string"), F.lit("")).alias("text"), address.alias("own"))
    texts = texts.join(wanted, F.col("id").eqNullSafe(F.col("wanted_id")) & (F.col("own") == F.col("blob")))
    ledger.add(found_spans(texts, rules))

    order = F.create_map(*[x for i, r in enumerate(rules) for x in (F.lit(r.name), F.lit(i))])
    current = ledger.entries().select("blob", F.inline("spans")).filter(F.col("rule").isin([r.name for r in rules]))
    found = current.distinct().groupBy(F.col("blob").alias("found_in")).agg(F.sort_array(F.collect_list(F.struct("start", order[F.col("rule")].alias("order"), "end"))).alias("found"))
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    spans = F.transform("found", lambda s: F.struct(F.element_at(kinds, s["order"] + 1).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    rows = df.select(F.struct(*[df[c] for c in (df.columns if keep is None else keep)]).alias("row"), address.alias("blob"))
    joined = rows.join(found, F.col("blob") == F.col("found_in"), "left")
    return joined.select("row", "blob", F.coalesce(spans, F.array().cast("array<struct<kind: string, start: long, end: long>>")).alias("spans"))


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
