"""Group texts whose sets of five-word shingles are alike, directly or through others.

Each distinct set gets a MinHash signature: two sets agree in a coordinate about as often as
their similarity. A set is posted under the value of each of its coordinates. Values that no
other set has are skipped, and so is a set that shares fewer coordinates than a match needs: a
passage that many texts have in common brings no candidates unless it makes up much of them.

Two sets that agree in ``MATCHES`` coordinates also meet in the list of one of their rarest
values, so only those lists are merged. Sets that meet, directly or through others, form a
family. Within a family the collisions of each pair are counted, and pairs above the threshold
are confirmed on the full sets. Tasks return no more links than hold their sets together.

A family that is too large for one task is cut into blocks, twice and each time differently, and every
block is compared within itself. That mostly joins the family into one group, and no more is needed. Sets that are
not in its largest group yet are then compared with all others, two blocks at a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmetrics.llm.batches import blocks, limit_rows
from playmetrics.llm.components import connected_components, saved
from playmetrics.llm.shingles import shingle_sets

COORDINATES = 64
#: Coordinates in which a pair must agree to be a candidate. At a similarity of 0.75, 48 agree on
#: average, and fewer than 32 in one pair of 100,000.
MATCHES = 32
PERCENT = 75
WORD = r"[^\x20\x09-\x0D]"
BLOCK_SHINGLES = 1_500_000
FACTORS = np.random.default_rng(3).integers(1, 1 << 63, (COORDINATES, 1), np.uint64) * np.uint64(2) + np.uint64(1)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The least value of each coordinate's reordering of the hashes."""
    least = np.full(COORDINATES, np.iinfo(np.uint64).max)
    for low in range(0, len(hashes), 4096):
        part = hashes[None, low:low + 4096] * FACTORS
        least = np.minimum(least, (part ^ part >> np.uint64(29)).min(1))
    return (least * FACTORS[:, 0]).view(np.int64)


def set_key(hashes: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(hashes.tobytes()) - (1 << 63)


def describe(rows: DataFrame) -> DataFrame:
    """For each row of (id, text_key, text): the first two, ``n_shingles``, ``set_key`` and
    ``signature``; the last two are null without words."""
    def run(batches):
        for block in blocks(batches):
            sets = shingle_sets(block["text"])
            yield pa.RecordBatch.from_arrays([
                block["id"], block["text_key"], pa.array(map(len, sets), pa.int64()),
                pa.array([set_key(s) if len(s) else None for s in sets], pa.int64()),
                pa.array([signature(s) if len(s) else None for s in sets], pa.list_(pa.int64()))],
                names=["id", "text_key", "n_shingles", "set_key", "signature"])

    return rows.mapInArrow(run, "id long, text_key long, n_shingles long, set_key long, signature array<long>")


def families(sets: DataFrame) -> DataFrame:
    """``set_key`` and ``family`` of each set that may be like another one."""
    posts = sets.select("set_key", F.explode("signature").alias("value"))
    lists = posts.groupBy("value").agg(F.count("*").alias("length"), F.min("set_key").alias("first")).filter("length > 1")
    shared = posts.join(lists, "value").groupBy("set_key").agg(F.sort_array(F.collect_list(F.struct("length", "value", "first"))).alias("lists"))
    rarest = F.expr(f"slice(lists, 1, size(lists) - {MATCHES - 1})")
    met = shared.filter(F.size("lists") >= MATCHES).select("set_key", F.explode(F.array_distinct(F.transform(rarest, lambda x: x["first"]))).alias("first"))
    met = saved(met)
    found = connected_components(met.select(F.col("set_key").alias("a"), F.col("first").alias("b")))
    return met.select("set_key").distinct().join(found, F.col("set_key") == F.col("node")).select("set_key", F.col("component").alias("family"))


def links_within(table: pa.Table) -> pa.Table:
    """Links between the sets of one block, or of two blocks with each other, as many as are
    needed to hold together what is linked."""
    table = table.sort_by("set_key").combine_chunks()
    sets, keys, parts = [], [], []
    for batch in blocks(table.to_batches()):
        for key, part, found in zip(batch["set_key"].to_pylist(), batch["part"].to_pylist(), shingle_sets(batch["text"])):
            if key == set_key(found) and key not in keys[-1:]:  # else another row with the same id
                sets.append(found)
                keys.append(key)
                parts.append(part)
    links = []
    if len(sets) > 1:
        order = np.argsort(parts, kind="stable")
        sets, keys, parts = [sets[i] for i in order], np.array(keys)[order], np.array(parts)[order]
        sizes = np.array([len(s) for s in sets])
        ends = np.append(0, np.cumsum(sizes))
        values, ids = np.unique(np.concatenate(sets), return_inverse=True)
        signatures, mine, group = np.stack([signature(s) for s in sets]), np.zeros(len(values), bool), np.arange(len(sets))
        across = parts[0] != parts[-1]
        for i in range(len(sets) - 1):
            start = max(i + 1, int(np.searchsorted(parts, parts[-1]))) if across else i + 1
            if i >= start or across and parts[i] == parts[-1]:
                break
            others = start + np.flatnonzero(group[start:] != group[i])
            others = others[(signatures[others] == signatures[i]).sum(1) >= MATCHES]
            if len(others):
                mine[ids[ends[i]:ends[i + 1]]] = True
                for j in others:
                    if group[j] != group[i]:
                        both = int(np.count_nonzero(mine[ids[ends[j]:ends[j + 1]]]))
                        if 100 * both >= PERCENT * (sizes[i] + sizes[j] - both):
                            links.append((keys[i], keys[j]))
                            group[group == group[j]] = group[i]
                mine[ids[ends[i]:ends[i + 1]]] = False
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def compare(rows: DataFrame, placed: DataFrame) -> DataFrame:
    """The links between sets of a family whose blocks meet. ``placed`` has each set's ``set_key``, ``row``, ``family``
    and block (``part``), and the blocks that it is compared with (``others``)."""
    texts = rows.join(placed, (F.coalesce(rows["id"], F.lit(0)) == F.col("row.id")) & (rows["text_key"] == F.col("row.text_key")))
    paired = texts.select("family", "part", "set_key", "text", F.explode("others").alias("other"))
    tasks = paired.select("family", F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two"), "part", "set_key", "text")
    return saved(tasks.groupBy("family", "one", "two").applyInArrow(links_within, "a long, b long"))


def still_apart(members: DataFrame, links: DataFrame) -> DataFrame:
    """The families that ``links`` do not join into one group, placed so that all sets outside a family's largest
    group meet each other and those in it."""
    grouped = members.join(connected_components(links), F.col("set_key") == F.col("node"), "left").withColumn("group", F.coalesce("component", "set_key"))
    sizes = grouped.groupBy("family", "group").agg(F.sum("n_shingles").alias("size"))
    largest = sizes.groupBy("family").agg(F.max(F.struct("size", "group")).alias("main"), F.sum("size").alias("size")).filter("size > main.size")
    blocks_of = lambda size: F.ceil(size / BLOCK_SHINGLES).cast("int")
    placed = grouped.join(largest.select("family", F.col("main.group").alias("main"), blocks_of(F.col("size") - F.col("main.size")).alias("n_rest"),
                                         blocks_of(F.col("main.size")).alias("n_main")), "family")
    rest = F.col("group") != F.col("main")
    part = F.when(rest, F.pmod("set_key", "n_rest")).otherwise(F.col("n_rest") + F.pmod("set_key", "n_main")).cast("int")
    others = F.sequence(F.lit(0), F.col("n_rest") - 1 + F.when(rest, F.col("n_main")).otherwise(0))
    return placed.select("set_key", "row", "family", part.alias("part"), others.alias("others"))


def similar_groups(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each row: ``id``, ``text_key`` (xxhash64 of its text), ``n_shingles``, ``group`` and
    ``component_id``, the smallest id in the group.

    Rows with the same set share a group. A text without words has no group, and its own id as
    component. Null ids are grouped like others, but never name a group.
    """
    rows = limit_rows(df).select(df[id_col].cast("long").alias("id"), F.coalesce(df[text_col].cast("string"), F.lit("")).alias("text"))
    rows = rows.select("id", F.xxhash64("text").alias("text_key"), "text")
    described = saved(describe(rows))
    sets = saved(described.filter("set_key IS NOT NULL").groupBy("set_key").agg(
        F.min("id").alias("least"), F.min(F.struct(F.coalesce("id", F.lit(0)).alias("id"), "text_key")).alias("row"), F.first("n_shingles").alias("n_shingles"), F.max("signature").alias("signature")))

    members = families(sets).join(sets.select("set_key", "row", "n_shingles"), "set_key")
    totals = members.groupBy("family").agg(F.sum("n_shingles").alias("shingles"), F.count("*").alias("n")).filter("n > 1")
    members = saved(members.join(totals, "family").withColumn("n_parts", F.ceil(F.col("shingles") / BLOCK_SHINGLES).cast("int")))
    dealt = [members.withColumn("part", F.pmod(key, "n_parts").cast("int")).withColumn("others", F.array("part")) for key in ("set_key", F.xxhash64("set_key"))]
    links = compare(rows, dealt[0])
    large = members.filter("n_parts > 1")
    if not large.isEmpty():
        links = links.union(compare(rows, dealt[1].filter("n_parts > 1")))
        links = links.union(compare(rows, still_apart(large, links)))

    found = connected_components(links)
    grouped = sets.select("set_key", "least").join(found, F.col("set_key") == F.col("node"), "left").select(
        "set_key", "least", F.coalesce("component", "set_key").alias("group"))
    smallest = grouped.groupBy("group").agg(F.min("least").alias("component_id"))
    grouped = grouped.select("set_key", "group").join(smallest, "group")
    return described.select("id", "text_key", "n_shingles", "set_key").join(grouped, "set_key", "left").select(
        "id", "text_key", "n_shingles", "group", F.when(F.col("set_key").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"))


def keep_one(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input without all but one row of each group: that with the smallest id, null ids last.
    Texts without words are all kept."""
    found = similar_groups(df, id_col, text_col)
    order = F.struct(F.col("id").isNull(), "id", "text_key")
    first = found.filter("`group` IS NOT NULL").groupBy("group").agg(F.min(order).alias("row")).select(
        F.col("row.id").alias("first_id"), F.col("row.text_key").alias("first_key"))
    rows = df.select(F.struct(*[df[c] for c in df.columns]).alias("row"), df[id_col].cast("long").alias("id"),
                     F.coalesce(df[text_col].cast("string"), F.lit("")).alias("text"))
    rows = rows.select("row", "id", F.xxhash64("text").alias("text_key"), (~F.col("text").rlike(WORD)).alias("wordless"))
    chosen = rows.filter("NOT wordless").join(first, (F.col("text_key") == F.col("first_key")) & F.col("id").eqNullSafe(F.col("first_id")))
    alike = Window.partitionBy("id", "text_key").orderBy("wordless")  # the same row given twice
    chosen = chosen.withColumn("copy", F.row_number().over(alike)).filter("copy = 1")
    return chosen.select("row.*").union(rows.filter("wordless").select("row.*"))
