"""Apps that resemble each other by their tags, and names that are one typing error apart."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmetrics.plans.reports.checks import normalise_name
from playmetrics.settings import saved


#: So many sets are compared with as many others in one task, by so many tags at a time.
BLOCK_SETS, TAG_COLUMNS = 8_192, 1_024


def _best(rows: DataFrame, key: str, order: list[Column], top: int) -> DataFrame:
    """The first ``top`` rows of each key, with their ``rank``. Spark drops the others in each task before
    it brings a key's rows together."""
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy(key).orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= top)


def _tag_matrix(owner: np.ndarray, tag: np.ndarray, rows: int, first: int) -> np.ndarray:
    """For each set whether it has each of ``TAG_COLUMNS`` tags, from the tag numbered ``first`` on."""
    inside = (tag >= first) & (tag < first + TAG_COLUMNS)
    matrix = np.zeros((rows, min(TAG_COLUMNS, int(tag.max(initial=0)) + 1 - first)), np.float32)
    matrix[owner[inside], tag[inside] - first] = 1
    return matrix


def _nearest(table: pa.Table, top: int) -> pa.Table:
    """For each set of one block the ``top`` sets of another with the largest share of common tags."""
    table = table.combine_chunks()
    ids, query = table["set_id"].combine_chunks(), table["query"].to_numpy()
    lists = table["tags"].combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    owner, tag = np.repeat(np.arange(len(ids)), sizes), lists.flatten().dictionary_encode().indices.to_numpy()
    asking, others = np.flatnonzero(query), np.flatnonzero(~query)
    number = ids.dictionary_encode().indices.to_numpy()
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for start in range(0, len(asking) if len(others) else 0, 512):
        part = asking[start:start + 512]
        common = np.zeros((len(part), len(others)), np.float32)
        for first in range(0, int(tag.max(initial=0)) + 1, TAG_COLUMNS):
            matrix = _tag_matrix(owner, tag, len(ids), first)
            common += matrix[part] @ matrix[others].T
        share = common.astype(np.float64) / (sizes[part][:, None] + sizes[others] - common)
        share[number[part][:, None] == number[others]] = 0  # the set itself
        best = np.argpartition(-share, min(top, len(others)) - 1, axis=1)[:, :top]
        rows, places = np.repeat(np.arange(len(part)), best.shape[1]), best.ravel()
        kept = share[rows, places] > 0
        found.append((part[rows[kept]], others[places[kept]], share[rows[kept], places[kept]]))
    asked, other, share = (np.concatenate(x) for x in zip(*found))
    return pa.table({"set_id": ids.take(pa.array(asked)), "other": ids.take(pa.array(other)), "similarity": share})


def similar_sets(sets: DataFrame, top: int) -> DataFrame:
    """For each row of ``set_id, tags, searched`` with ``searched``, the ``top`` other sets with the largest share
    of common tags: ``set_id, other, similarity``. Exact. ``tags`` are distinct.

    Few tags are rare, so most sets share one with most others. Sets are therefore compared block by block, and
    only the best of each block are kept: no pair of sets is ever stored.
    """
    n = -(-sets.count() // BLOCK_SETS) or 1
    block, every = F.pmod(F.xxhash64("set_id"), F.lit(n)), F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>"))
    asking = sets.where("searched").select("set_id", "tags", F.lit(True).alias("query"), block.alias("block"), every.alias("with"))
    others = sets.select("set_id", "tags", F.lit(False).alias("query"), every.alias("block"), block.alias("with"))
    met = asking.unionByName(others).groupBy("block", "with").applyInArrow(
        lambda table: _nearest(table, top), "set_id string, other string, similarity double")
    return _best(met, "set_id", [F.desc("similarity"), F.col("other")], top).drop("rank")


def similar_apps(tags: DataFrame, top: int = 10) -> DataFrame:
    """For every app with tags up to ``top`` others with the largest share of common tags, above 0:
    ``appid, rank, similar_appid, similarity``. Which of equally similar apps is listed is left open.
    ``tags`` has distinct ``appid, tag`` rows.

    Apps with the same tags are one set. Of each set only the first apps can be listed, and sets with
    more than ``top`` apps need no other sets.
    """
    counts = tags.groupBy("tag").agg(F.count(F.lit(1)).alias("_apps"))
    own = tags.join(counts, "tag").groupBy("appid").agg(F.array_sort(F.collect_list(F.struct("_apps", "tag")))["tag"].alias("tags"))
    apps = saved(own.withColumn("set_id", F.sha2(F.to_json("tags"), 256)))
    listed = _best(apps.select("appid", "set_id"), "set_id", [F.col("appid")], top + 1)
    sets = apps.groupBy("set_id").agg(F.first("tags").alias("tags"), (F.count(F.lit(1)) <= top).alias("searched"))
    others = similar_sets(saved(sets), top).unionByName(
        sets.select("set_id", F.col("set_id").alias("other"), F.lit(1.0).alias("similarity")))
    # The candidates of a set are the same for all its apps: few, and found once.
    candidates = others.join(listed.select(F.col("set_id").alias("other"), F.col("appid").alias("similar_appid")), "other")
    candidates = _best(candidates, "set_id", [F.desc("similarity"), F.col("similar_appid")], top + 1).drop("rank", "other")
    pairs = apps.select("appid", "set_id").join(candidates, "set_id").where("appid != similar_appid")
    return _best(pairs, "appid", [F.desc("similarity"), F.col("similar_appid")], top).select("appid", "rank", "similar_appid", "similarity")


def _one_swap(a: str, b: str) -> Column:
    """Whether two neighbouring characters of ``a`` exchanged give ``b``, of equal length."""
    return F.exists(F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1))), lambda i: F.concat(
        F.substring(a, 1, i - 1), F.substring(a, i + 1, 1), F.substring(a, i, 1), F.substring(a, i + 2, F.length(a))) == F.col(b))


def names_one_edit_apart(names: DataFrame) -> DataFrame:
    """Pairs of different names of one kind that a single inserted, removed, replaced or swapped character
    turns into each other: ``kind, name_a, name_b``. ``names`` has distinct ``kind, name`` rows.

    Two such names become equal when one character is taken out of either or both. Each name is therefore
    listed under the hashes of itself and of all it becomes without one character, and only names that meet
    there are compared.
    """
    shorter = F.transform(F.sequence(F.lit(1), F.length("name")), lambda i: F.xxhash64(
        F.concat(F.substring("name", F.lit(1), i - 1), F.substring("name", i + 1, F.length("name")))))
    listed = names.select("kind", "name", F.explode(F.array_distinct(F.concat(F.array(F.xxhash64("name")), shorter))).alias("_key"))
    pairs = listed.withColumnRenamed("name", "name_a").join(listed.withColumnRenamed("name", "name_b"), ["kind", "_key"]).where("name_a < name_b")
    apart = F.levenshtein("name_a", "name_b", 2)  # -1 beyond 2
    swapped = (apart == 2) & (F.length("name_a") == F.length("name_b")) & _one_swap("name_a", "name_b")
    return pairs.select("kind", "name_a", "name_b").distinct().where((apart == 1) | swapped)


def similar_names(app_info: DataFrame, developers: DataFrame, publishers: DataFrame) -> DataFrame:
    """Names of apps, developers and publishers that are one typing error apart once case, white space and
    Unicode forms are normalised: ``kind, name_a, name_b, apps_a, apps_b``, with the apps listed under each."""
    named = (app_info.select(F.lit("app").alias("kind"), "appid", "name")
             .unionByName(developers.select(F.lit("developer").alias("kind"), "appid", F.col("developerfirm").alias("name")))
             .unionByName(publishers.select(F.lit("publisher").alias("kind"), "appid", F.col("publisher").alias("name"))))
    spelled = named.select("name").dropna().distinct().withColumn("_norm", normalise_name("name"))
    counts = saved(named.join(spelled, "name").where("_norm != ''").groupBy("kind", F.col("_norm").alias("name")).agg(F.count_distinct("appid").alias("apps")))
    pairs = names_one_edit_apart(counts.select("kind", "name"))
    for side in ("a", "b"):
        pairs = pairs.join(counts.withColumnsRenamed({"name": f"name_{side}", "apps": f"apps_{side}"}), ["kind", f"name_{side}"])
    return pairs.select("kind", "name_a", "name_b", "apps_a", "apps_b")
