"""Near-duplicate documents: an exact Jaccard join of word shingles by grouped prefixes.

Two documents link when their sets of ``width``-word shingles have a Jaccard similarity of at
least ``percent`` / 100. The steps:

1. *Exact copies* share a fingerprint of their set and count as one set from here on.
2. *First filter.* In any order of shingles, two linked sets share several of their first ones.
   In hash order, a set survives only if enough of its first shingles also lead another set. On
   ordinary text this leaves a small part of the corpus. Of these, only sets stay that share enough of
   all their shingles with any others.
3. *Prefix groups.* The survivors' shingles are ordered by rarity. Sets of the same size and with
   the same prefix form a group. Groups that share a prefix shingle form a pair, if their sizes and
   their numbers of shared shingles allow the similarity.
4. *Verification.* Pairs of groups are expanded to pairs of sets and their overlap is counted.

A template that fills a third of the corpus would give a quadratic number of pairs. So frequent
shingles first link each set to one hub only. Afterwards only pairs from different components are
left to compare; and as such a pair shares no rare shingle, its overlap is at most the number of
frequent shingles in either set, which rules out nearly all. No link between components is lost.

NULL texts and texts without words have no shingles and link with nothing. A NULL id takes part,
but names a component only if all its members' ids are NULL.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.components import connected_components
from parcelflow.llm.stored import stored
from parcelflow.llm.textarrays import chunks, mixed, shingle_sets

WIDTH = 5
PERCENT = 80
#: Bits of the table of shingles that lead several sets. It has this size however large the corpus
#: is. A fuller table lets more sets through the first filter, but never loses one.
FILTER_BITS = 1 << 26
#: Rounds in which sets without enough shingles in common with any others are removed.
PRUNINGS = 2
#: Sets that all others with the same frequent shingle are compared with first.
HUBS = 16
#: Shingles held by more sets count as frequent.
FREQUENT = 50


def _needed(n: Column | np.ndarray | int, percent: int) -> Column | np.ndarray | int:
    """The smallest overlap of a set of ``n`` with any set similar to it."""
    return F.ceil(n * percent / 100).cast("int") if isinstance(n, Column) else -(-n * percent // 100)


def _fingerprint(shingles: np.ndarray) -> int:
    return int(mixed(np.array([mixed(shingles).sum() + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def _leading(shingles: np.ndarray, percent: int) -> np.ndarray:
    """So many first shingles that similar sets of n have at least n // 10 of them in common."""
    n = len(shingles)
    return shingles[: n - _needed(n, percent) + max(1, n // 10)]


def _lead_rows(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in chunks(batch.column(0)):
                sets = [s for s in shingle_sets(texts, width) if len(s)]
                if sets:
                    lead = [_leading(s, percent) for s in sets]
                    owners = np.repeat(np.array([_fingerprint(s) for s in sets], np.int64), [len(x) for x in lead])
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(lead).view(np.int64)), pa.array(owners)], ["shingle", "fp"])

    return run


def _set_rows(width: int, percent: int, table: Broadcast, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(table.value, np.uint8)
        given: set[int] = set()
        for batch in batches:
            for texts in chunks(batch.column(1)):
                sizes, fps, kept = [], [], []
                for s in shingle_sets(texts, width):
                    fp = _fingerprint(s) if len(s) else None
                    sizes.append(len(s))
                    fps.append(fp)
                    shared = np.count_nonzero(_in_table(bits, _leading(s, percent)))
                    # A similar set may be smaller, and then fewer shared shingles are certain.
                    survives = len(s) and fp not in given and shared >= max(1, _needed(len(s), percent) // 10)
                    kept.append(s.view(np.int64) if survives else None)
                    if survives:
                        given.add(fp)  # a copy in the same task need not bring its set again
                        if len(given) > 100_000:
                            given.clear()
                ids = batch.column(0).slice(texts.first, len(sizes))
                yield pa.RecordBatch.from_arrays([ids, pa.array(sizes, pa.int64()), pa.array(fps, pa.int64()), pa.array(kept, pa.list_(pa.int64()))], schema=schema)

    return run


def _repeated(rows: DataFrame) -> bytes:
    """A bit table of the shingles that stand in ``rows`` (shingle, fp) with at least two sets."""
    repeated = rows.groupBy("shingle").agg(F.min("fp").alias("low"), F.max("fp").alias("high")).where("low <> high")
    place = F.pmod("shingle", F.lit(FILTER_BITS)) + 1
    found = (
        repeated.select(F.bitmap_bucket_number(place).alias("bucket"), F.bitmap_bit_position(place).alias("position"))
        .groupBy("bucket").agg(F.bitmap_construct_agg("position").alias("bits"))
    )
    table = np.zeros(FILTER_BITS // 8, np.uint8)
    for bucket, bits in found.toLocalIterator():
        table[(bucket - 1) * len(bits) : bucket * len(bits)] = np.frombuffer(bytes(bits), np.uint8)
    return table.tobytes()


def _in_table(table: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    at = shingles & np.uint64(FILTER_BITS - 1)
    return (table[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def shingle_table(docs: DataFrame, key: str, text: str, width: int, percent: int) -> DataFrame:
    """Per document ``key``, ``n`` shingles and ``fp``, and for sets that may have a near
    duplicate their ``shingles`` at least once."""
    leads = docs.select(text).mapInArrow(_lead_rows(width, percent), "shingle bigint, fp bigint")
    table = docs.sparkSession.sparkContext.broadcast(_repeated(leads))
    ids = docs.select(F.col(key).cast("long").alias("key"), text)
    schema = pa.schema([("key", pa.int64()), ("n", pa.int64()), ("fp", pa.int64()), ("shingles", pa.list_(pa.int64()))])
    return stored(ids.mapInArrow(_set_rows(width, percent, table, schema), "key bigint, n bigint, fp bigint, shingles array<bigint>"), "shingles")


def _pruned(sets: DataFrame, percent: int) -> DataFrame:
    """Those ``sets`` (fp, n, shingles) of which enough shingles occur in other sets too, with these
    shingles only; ``n`` stays the size of the whole set."""
    table = sets.sparkSession.sparkContext.broadcast(_repeated(sets.select(F.explode("shingles").alias("shingle"), "fp")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(table.value, np.uint8)
        for batch in batches:
            lists = batch.column(2)
            flat = np.asarray(lists.flatten()).view(np.uint64)
            held = _in_table(bits, flat)
            before = np.concatenate([[0], np.cumsum(held)])[np.concatenate([[0], np.cumsum(np.asarray(lists.value_lengths()))])]
            kept = pa.ListArray.from_arrays(before.astype(np.int32), flat[held].view(np.int64))
            enough = np.diff(before) >= _needed(np.asarray(batch.column(1)), percent)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), kept], batch.schema.names).filter(pa.array(enough))

    return stored(sets.mapInArrow(run, sets.schema), "pruned-shingles")


def _ordered_sets(table: DataFrame, percent: int) -> DataFrame:
    """Per surviving set its ``size``, the ``tokens`` that other sets hold too, rarest first, its
    number of ``frequent`` ones, and the ``prefix_group`` it belongs to."""
    sets = table.where("shingles IS NOT NULL").select("fp", "n", "shingles")
    # What the first round removes may have been all that others had in common with anything.
    for _ in range(PRUNINGS):
        sets = _pruned(sets, percent)
    sets = sets.dropDuplicates(["fp"])
    tokens = sets.select("fp", "n", F.explode("shingles").alias("token"))
    held = tokens.groupBy("token").agg(F.count("*").alias("df")).where("df > 1")
    ordered = (
        tokens.join(held, "token")
        .groupBy("fp", F.col("n").cast("int").alias("size"))
        .agg(F.sort_array(F.collect_list(F.struct("df", "token"))).alias("tokens"))
        .where(F.size("tokens") >= _needed(F.col("size"), percent))
    )
    prefix = F.slice("tokens", 1, F.size("tokens") - _needed(F.col("size"), percent) + 1)
    return stored(
        ordered.select(
            "fp", "size", F.transform("tokens", lambda t: t["token"]).alias("tokens"), prefix.alias("prefix"),
            F.size(F.filter("tokens", lambda t: t["df"] > FREQUENT)).alias("frequent"),
            F.xxhash64("size", F.transform(prefix, lambda t: t["token"])).alias("prefix_group"),
        ),
        "ordered-shingles",
    )


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those ``pairs`` (a, b) of sets that are similar."""
    one = sets.select(F.col("fp").alias("a"), F.col("size").alias("size_a"), F.col("tokens").alias("tokens_a"))
    two = sets.select(F.col("fp").alias("b"), F.col("size").alias("size_b"), F.col("tokens").alias("tokens_b"))
    shared = F.size(F.array_intersect("tokens_a", "tokens_b"))
    enough = shared * (100 + percent) >= (F.col("size_a") + F.col("size_b")) * percent
    return pairs.distinct().join(one, "a").join(two, "b").where(enough).select("a", "b")


def _similar_sets(sets: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``component`` of all sets that are similar to another one."""
    groups = sets.groupBy("prefix_group").agg(
        F.min("fp").alias("first"), F.first("size").alias("size"), F.first("prefix").alias("prefix"),
        F.max(F.size("tokens")).alias("shared"), F.max("frequent").alias("frequent"),
    )
    entries = stored(groups.select("prefix_group", "first", "size", "shared", "frequent", F.inline("prefix")), "prefixes")

    def possible(bound: str) -> Column:
        sizes = F.col("x.size") + F.col("y.size")
        alike = F.least("x.size", "y.size") * 100 >= F.greatest("x.size", "y.size") * percent
        return alike & (F.least(f"x.{bound}", f"y.{bound}") * (100 + percent) >= sizes * percent)

    same = F.col("x.token") == F.col("y.token")
    rare, frequent = entries.where(f"df <= {FREQUENT}"), entries.where(f"df > {FREQUENT}")
    rare_pairs = rare.alias("x").join(rare.alias("y"), same & F.expr("x.prefix_group < y.prefix_group") & possible("shared"))
    rare_pairs = stored(rare_pairs.select(F.col("x.prefix_group").alias("ga"), F.col("y.prefix_group").alias("gb"), F.col("x.first").alias("a"), F.col("y.first").alias("b")).distinct(), "prefix-pairs")
    # The hubs of a frequent shingle are the groups with the fewest shingles of their own, one from
    # each of HUBS parts: a set that isn't similar to one of them may be to another.
    hubs = (
        frequent.groupBy("token", F.pmod(F.xxhash64("first"), F.lit(HUBS)).alias("part"))
        .agg(F.max(F.struct(F.expr("frequent / size"), "first")).alias("hub"))
        .select("token", "part", F.col("hub.first").alias("hub"))
    )
    # Every member of a group meets one member of each group beside it, so this stays linear.
    beside = (
        frequent.join(hubs, "token").select("prefix_group", F.col("hub").alias("b"))
        .union(rare_pairs.select("ga", "b"))
        .union(rare_pairs.select("gb", "a"))
        .union(groups.select("prefix_group", "first"))
        .distinct()
    )
    first_pairs = sets.select("prefix_group", F.col("fp").alias("a")).join(beside, "prefix_group").select("a", "b").where("a <> b")
    near = connected_components(_linked(first_pairs, sets, percent))

    # What is left: pairs of sets from different components.
    members = stored(
        sets.select("fp", "prefix_group").join(near.withColumnRenamed("node", "fp"), "fp", "left")
        .select("fp", "prefix_group", F.coalesce("component", "fp").alias("component")),
        "members",
    )
    spread = members.groupBy("prefix_group").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    main = hubs.groupBy("token").agg(F.min_by("hub", "part").alias("hub"))
    hub_part = main.join(members.select(F.col("fp").alias("hub"), F.col("component").alias("hub_component")), "hub").drop("hub")
    placed = frequent.join(spread, "prefix_group").join(hub_part, "token")
    apart = placed.where("low <> hub_component OR high <> hub_component")
    frequent_pairs = apart.alias("x").join(placed.alias("y"), same & possible("frequent") & F.expr("x.prefix_group <> y.prefix_group AND (x.low <> y.low OR x.high <> y.high OR x.low <> x.high)"))
    group_pairs = (
        rare_pairs.select("ga", "gb")
        .union(frequent_pairs.select(F.least("x.prefix_group", "y.prefix_group"), F.greatest("x.prefix_group", "y.prefix_group")))
        .union(spread.where("low <> high").select("prefix_group", "prefix_group"))
        .distinct()
    )
    one = members.select(F.col("prefix_group").alias("ga"), F.col("fp").alias("a"), F.col("component").alias("ca"))
    two = members.select(F.col("prefix_group").alias("gb"), F.col("fp").alias("b"), F.col("component").alias("cb"))
    expanded = group_pairs.join(one, "ga").join(two, "gb").where("ca <> cb")
    late = _linked(expanded.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")), sets, percent)
    component = members.select("fp", "component")
    bridges = late.join(component.toDF("a", "ca"), "a").join(component.toDF("b", "cb"), "b").select(F.col("ca").alias("a"), F.col("cb").alias("b"))
    joined = connected_components(bridges).toDF("component", "last")
    return component.join(joined, "component", "left").select(F.col("fp").alias("node"), F.coalesce("last", "component").alias("component"))


def _labels(table: DataFrame, percent: int) -> DataFrame:
    """Per ``fp`` the smallest key of its component."""
    classes = table.where("n > 0").groupBy("fp").agg(F.min("key").alias("first"))
    parts = _similar_sets(_ordered_sets(table, percent), percent).withColumnRenamed("node", "fp")
    placed = stored(classes.join(parts, "fp", "left").select("fp", "first", F.coalesce("component", "fp").alias("component")), "components")
    names = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    return placed.join(names, "component").select("fp", "component_id")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """Per document ``key``, ``n_shingles`` and ``component_id``: the smallest key that links lead
    to, itself included. Keys are whole numbers."""
    table = shingle_table(docs, key, text, width, percent)
    with_words = table.where("n > 0").join(_labels(table, percent), "fp").select("key", "n", "component_id")
    alone = table.where("n = 0").select("key", "n", F.col("key").alias("component_id"))
    return with_words.union(alone).toDF(key, "n_shingles", "component_id")


def without_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """One document of each component, that with the smallest key, and all documents without words.

    Documents keep all their columns. If several rows share that key, each of their different texts
    stays once.
    """
    found = near_duplicates(docs, key, text, width, percent)
    # Whether a key is repeated is known from the small table; only its rows need comparing.
    keys = found.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"), F.max(F.col(key).eqNullSafe(F.col("component_id")) | (F.col("n_shingles") == 0)).alias("_stays"))
    mark = keys.select(F.col(key).alias("_named"), "_rows", "_stays")
    # A row is kept in one column, so that its own columns may have any names.
    packed = docs.select(F.struct("*").alias("_row"), F.col(key).alias("_key"), F.col(text).alias("_text"))
    marked = packed.join(mark, F.col("_key").eqNullSafe(F.col("_named"))).where("_stays")
    kept = marked.where("_rows = 1").select("_row.*")
    return kept.union(marked.where("_rows > 1").dropDuplicates(["_key", "_text"]).select("_row.*"))
