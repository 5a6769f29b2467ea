"""Model predictions for missing targets: requests, replies, cascade merge and cache upkeep.

Requests are built from the unseen keys with bounded window partitions (keys
are hashed into groups of a few dozen per target first), replies are parsed with
``from_json`` on the executors, and predictor tiers are merged with one
aggregation. The cache is only ever appended to or rewritten into a new place.
"""

from __future__ import annotations

import math
import sys
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.operators.imputation import FALLBACKS, cache_lookup_table, key_for_target, usable_value
from pricelens.session import written
from pricelens.sources.lasting import LastingTable

REQUEST_SIZE = 50
GROUPED_REQUESTS = 200

# Wrapped in brackets, text with anything after its value doesn't parse.
STRICT = {"allowSingleQuotes": "false"}

ITEM_SCHEMA = T.StructType([T.StructField("input_key", T.StringType()),
                            T.StructField("predicted_value", T.StringType())])


def reply_items(replies: DataFrame) -> DataFrame:
    """Key and value pairs of raw predictor replies.

    Surrounding white space and backticks, then a leading ``json`` tag, are
    stripped. A JSON array gives its elements; an object gives the array held
    by its first member. Replies that do not parse give no rows, nor do
    elements that are not objects or lack a key.
    """
    text = F.regexp_replace(F.col("response"), r"^[\s`]+|[\s`]+$", "")
    text = F.regexp_replace(F.regexp_replace(text, r"^json", ""), r"^\s+", "")
    df = replies.filter(F.col("response").isNotNull()).withColumn("_text", text)
    whole = F.concat(F.lit("["), F.col("_text"), F.lit("]"))
    as_object = F.get(F.from_json(whole, "array<map<string,string>>", STRICT), 0)
    holds_array = F.col("_text").rlike(r'^\{\s*"([^"\\]|\\.)*"\s*:\s*\[')
    as_array = F.get(F.from_json(whole, "array<array<string>>", STRICT), 0)
    inner = F.from_json(F.when(holds_array, F.get(F.map_values(as_object), 0)), "array<string>", STRICT)
    elements = F.when(F.col("_text").startswith("["), as_array).otherwise(inner)
    df = df.withColumn("_elements", elements)
    items = df.select("request_id", "target", "tier", "requested_at",
                      F.posexplode("_elements").alias("item_index", "_element"))
    items = items.filter(F.ltrim(F.col("_element")).startswith("{")).withColumn(
        "_item", F.from_json(F.col("_element"), ITEM_SCHEMA))
    return items.filter(F.col("_item.input_key").isNotNull()).select(
        "request_id", F.col("item_index").cast("int"), "target", F.col("tier").cast("int"),
        "requested_at", F.col("_item.input_key").alias("input_key"),
        F.col("_item.predicted_value").alias("predicted_value"))


def cascade_merge(items: DataFrame) -> DataFrame:
    """Per target and key, the first non-blank answer by tier, reply time, request and item."""
    answered = items.withColumn("_v", usable_value(F.col("predicted_value"))).filter(
        F.col("_v").isNotNull())
    best = (answered.groupBy("target", "input_key")
            .agg(F.min(F.struct("tier", "requested_at", "request_id", "item_index", "_v")).alias("_w")))
    return best.select("target", "input_key", F.col("_w._v").alias("predicted_value"),
                       F.col("_w.tier").cast("int").alias("tier"))


def new_cache_rows(merged: DataFrame, lookup: DataFrame) -> DataFrame:
    """Merged answers whose normalised key the cache cannot answer yet."""
    keyed = merged.withColumn("cache_key", key_for_target(F.col("target"), F.col("input_key")))
    return (keyed.filter(F.col("cache_key") != "")
            .join(lookup.select("target", "cache_key"), ["target", "cache_key"], "left_anti")
            .select("target", "input_key", "predicted_value"))


def append_to_cache(rows: DataFrame, cache_path: str) -> None:
    """Appends prediction rows to the cache dataset, split by target; never NULL values."""
    (rows.filter(usable_value(F.col("predicted_value")).isNotNull())
     .select("input_key", "predicted_value", "target")
     .write.mode("append").partitionBy("target").parquet(cache_path))


def compact_cache(cache: DataFrame, target_path: str, rows_per_file: int = 100_000) -> str:
    """Rewrites the cache with one row per target and exact key into a new location.

    Unusable rows (blank keys, NULL or blank values) are dropped and each key
    keeps its smallest stored value. Output files hold about ``rows_per_file``
    rows: the data is range-partitioned on (target, key) into that many slices.
    """
    usable = cache.filter((F.trim(F.col("input_key")) != "")
                          & usable_value(F.col("predicted_value")).isNotNull())
    compacted = usable.groupBy("target", "input_key").agg(
        F.min("predicted_value").alias("predicted_value"))
    n = compacted.count()
    slices = max(1, math.ceil(n / rows_per_file))
    (compacted.repartitionByRange(slices, "target", "input_key")
     .write.mode("errorifexists").option("maxRecordsPerFile", rows_per_file)
     .partitionBy("target").parquet(target_path))
    return target_path


def batch_requests(unseen: DataFrame, by: list[str], size: int = REQUEST_SIZE) -> DataFrame:
    """Adds ``request_id``: requests of at most ``size`` keys sharing the ``by`` columns.

    The keys of each ``by`` value are hashed into groups of about
    ``GROUPED_REQUESTS`` requests, so no window partition grows with the data
    and only the last request of a group is not full.
    """
    groups = unseen.groupBy(*by).agg(F.ceil(F.count("*") / (size * GROUPED_REQUESTS)).alias("_groups"))
    same = F.lit(True)
    for c in by:
        same = same & F.col(f"u.{c}").eqNullSafe(F.col(f"g.{c}"))
    df = (unseen.alias("u").join(groups.alias("g"), same).select("u.*", "_groups")
          .withColumn("_group", F.pmod(F.xxhash64("cache_key"), F.col("_groups"))).drop("_groups"))
    w = Window.partitionBy(*by, "_group").orderBy("cache_key")
    df = df.withColumn("_chunk", F.floor((F.row_number().over(w) - 1) / size))
    return df.withColumn(
        "request_id",
        F.xxhash64(*[F.col(c) for c in by], F.col("_group"), F.col("_chunk"))).drop("_group", "_chunk")


Predictor = Callable[[str, str, list[tuple[str, str]]], dict[str, str]]

ANSWER_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("target", T.StringType()),
    T.StructField("cache_key", T.StringType()), T.StructField("predicted_value", T.StringType()),
])


def ask_predictor(requests: DataFrame, predictor: Predictor) -> DataFrame:
    """Sends each request once to ``predictor`` on the executors, via Arrow batches.

    ``requests`` has ``request_id``, ``feed``, ``target``, ``cache_key`` and
    ``title``. A request that raises is skipped, so its keys fall back.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for rid, req in pdf.groupby("request_id", sort=False):
                feed, target = req["feed"].iloc[0], req["target"].iloc[0]
                items = list(zip(req["cache_key"], req["title"]))
                try:
                    answers = predictor(feed, target, items) or {}
                except Exception:
                    continue
                for key, _ in items:
                    value = answers.get(key)
                    if value is not None and str(value).strip():
                        out.append((rid, target, key, str(value)))
            yield pd.DataFrame(out, columns=["request_id", "target", "cache_key", "predicted_value"])

    _ship_by_value(predictor)
    grouped = requests.repartition("request_id").sortWithinPartitions("request_id")
    return grouped.mapInPandas(run, ANSWER_SCHEMA)


def _ship_by_value(predictor: Predictor) -> None:
    """Serialises this library's predictor code with the task, so that Python
    workers need not have the library installed; predictors from other
    packages are shipped as usual, by reference."""
    module = sys.modules.get(getattr(predictor, "__module__", "") or "")
    if module is not None and module.__name__.split(".")[0] == __name__.split(".")[0]:
        cloudpickle.register_pickle_by_value(module)


def first_word_brand(feed: str, target: str, items: list[tuple[str, str]]) -> dict[str, str]:
    """A deterministic stand-in predictor: a brand is the first alphabetic word of the key.

    It answers only brand requests, and only when the key starts with a word
    of three or more ASCII letters; everything else stays unanswered.
    """
    if target != "product_brand":
        return {}
    out = {}
    for key, _ in items:
        word = (key or "").split(" ", 1)[0]
        if len(word) >= 3 and word.isascii() and word.isalpha():
            out[key] = word
    return out


CACHE_SCHEMA = "input_key string, predicted_value string, target string"


def ask_in_turn(unseen: DataFrame, predictors: list[Predictor], answers: LastingTable, run: str) -> DataFrame:
    """Asks each predictor for the keys that those before it left unanswered.

    Every predictor's answers are stored once in ``answers`` before the next is
    asked; repeating a run under the same name takes them from there. Returns
    ``target, cache_key, predicted_value``.
    """
    found = None
    for place, predictor in enumerate(predictors):
        replies = ask_predictor(batch_requests(unseen, ["feed", "target"]), predictor)
        usable = (replies.withColumn("predicted_value", usable_value(F.col("predicted_value")))
                  .filter(F.col("predicted_value").isNotNull())
                  .groupBy("cache_key", "target").agg(F.min("predicted_value").alias("predicted_value")))
        stored = answers.store(usable.select(F.col("cache_key").alias("input_key"), "predicted_value", "target"), key=f"{run} {place}", by=("target",))
        stored = stored.select("target", F.col("input_key").alias("cache_key"), "predicted_value")
        found = stored if found is None else found.unionByName(stored)
        unseen = unseen.join(stored, ["target", "cache_key"], "left_anti")
    return found


def run_imputation(needed: DataFrame, cache: DataFrame, predictors: list[Predictor], answers: LastingTable,
                   run: str | None = None, fallbacks: dict[str, str] | None = None) -> DataFrame:
    """Resolves every missing (target, key): from the cache, a predictor, else a fallback.

    ``needed`` has ``target``, ``cache_key``, ``title`` and ``feed`` per listing
    need. Keys that neither ``cache`` nor the stored ``answers`` of earlier runs
    know go to the predictors in turn, once each, in requests of at most 50
    keys of one feed and target. New answers join ``answers``, so that a later
    run asks for none of them. Returns ``target, input_key, predicted_value,
    source``, where source tells who gave the value: cache, predictor (in this
    run or an earlier one) or fallback.
    """
    by_key = ["target", "cache_key"]
    keys = written(needed.groupBy(*by_key).agg(F.min("title").alias("title"), F.min("feed").alias("feed")), "needed-keys")
    lookup, earlier = cache_lookup_table(cache), cache_lookup_table(answers.read(CACHE_SCHEMA))
    unknown = keys.join(lookup, by_key, "left_anti")
    predicted = unknown.select(*by_key).join(earlier, by_key)
    unseen = written(unknown.join(earlier, by_key, "left_anti"), "unseen-keys")
    if predictors:
        predicted = predicted.unionByName(ask_in_turn(unseen, predictors, answers, run or uuid.uuid4().hex))
    fallback_map = F.create_map(*[F.lit(x) for kv in (fallbacks or FALLBACKS).items() for x in kv])
    rest = unseen.join(predicted, by_key, "left_anti").withColumn("predicted_value", F.try_element_at(fallback_map, F.col("target")))
    sources = {"cache": keys.select(*by_key).join(lookup, by_key), "predictor": predicted, "fallback": rest}
    parts = [rows.select("target", F.col("cache_key").alias("input_key"), "predicted_value", F.lit(source).alias("source"))
             for source, rows in sources.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def weekly_runs(needs: DataFrame, cache: DataFrame, merged: DataFrame) -> DataFrame:
    """What each weekly imputation run asks when the answers of earlier runs are kept.

    ``needs`` has ``load_id, target, cache_key`` (maybe empty) and ``rows``;
    ``merged`` the predictors' answers. All runs are worked out together: an
    answered key is asked in the first load that needs it and cached in all
    later ones, an unanswered key is asked in every load that needs it.
    """
    by_key = ["target", "cache_key"]
    per_load = needs.groupBy("load_id", *by_key).agg(F.sum("rows").alias("rows"))
    known = cache_lookup_table(cache).select(*by_key, F.lit(True).alias("in_cache"))
    answered = cache_lookup_table(merged).select(*by_key, F.lit(True).alias("has_answer"))
    first = F.min("load_id").over(Window.partitionBy(*by_key))
    state = (per_load.join(known, by_key, "left").join(answered, by_key, "left")
             .withColumn("keyed", F.col("cache_key") != "")
             .withColumn("has_answer", F.col("has_answer").isNotNull())
             .withColumn("cached", F.col("in_cache").isNotNull() | (F.col("has_answer") & (F.col("load_id") > first)))
             .withColumn("asked", F.col("keyed") & ~F.col("cached")))
    return (state.groupBy("load_id", "target").agg(
        F.count_if("keyed").alias("needed_keys"), F.count_if("cached").alias("cached_keys"), F.count_if("asked").alias("asked_keys"),
        F.count_if(F.col("asked") & F.col("has_answer")).alias("answered_keys"),
        F.coalesce(F.sum(F.when(~F.col("cached") & ~F.col("has_answer"), F.col("rows"))), F.lit(0)).cast("long").alias("fallback_rows"))
        .where("needed_keys > 0"))
