"""Mix sources to target weights by pivotal dependent rounding.

Each source gets a target number of words, so each of its documents a fractional number of
copies.  Rounding each on its own would miss the target by chance; here documents are rounded
in pairs.  A pair moves words of expected copies from one document to the other, in a random
direction that keeps both expectations, until one of the two is wholly in or out.  The other
goes on to the next pair.  Pairs meet in small groups of documents of similar length; what is
left of each group goes up a reduction tree, until one document per length class remains.
Those few are rounded from the longest to the shortest, each passing its error on.

Chance is a hash of the ids, so reruns agree.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedweave.llm.storage import stored

#: Words as the mix counts them.
WORD = r"[^\x20\x09-\x0D]+"
#: Documents that meet in one group of the tree, about.
FAN_IN = 64


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Words to take from each source: ``sizes`` has one row per source with its ``source_size``.

    Sources in order of name, null last, weigh ``weights`` in turn.  They split ``share``
    times all words by weight; a source stops at ``most`` times its size and the others take
    up the excess.  Sorted by the level at which they would stop, the sources that do are the
    first ones, which settles all of them in one pass.
    """
    whole = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_level = Window.orderBy("stop", F.col("source").asc_nulls_last())
    earlier = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_level.rowsBetween(0, Window.unboundedFollowing)
    limit = F.col("source_size") * F.lit(most)
    return (
        sizes.withColumn("weight", F.get(F.lit(list(weights)), (F.row_number().over(by_name) - 1) % len(weights)))
        .withColumn("stop", limit / F.col("weight"))
        .withColumn(
            "level",
            (F.sum("source_size").over(whole) * share - F.coalesce(F.sum(limit).over(earlier), F.lit(0.0)))
            / F.sum("weight").over(onwards),
        )
        .withColumn("open_level", F.max(F.when(F.col("stop") > F.col("level"), F.col("level"))).over(whole))
        .select(
            "source",
            "source_size",
            F.when(F.col("stop") <= F.col("level"), limit)
            .otherwise(F.col("open_level") * F.col("weight"))
            .alias("target"),
        )
    )


def _chance(*keys: Column | str) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(1 << 52)) / float(1 << 52)


def _pair(state: Column, other: Column) -> Column:
    """Move words between the open document and ``other`` until one of them is settled."""
    one = state["open"]
    up = F.least(one["size"] - one["mass"], other["mass"])
    down = F.least(one["mass"], other["size"] - other["mass"])
    chance = _chance(F.lit("pair"), one["chance"], other["chance"])
    moved = F.when(chance * (up + down) < down, up).otherwise(-down)
    first = one.withField("mass", one["mass"] + moved)
    second = other.withField("mass", other["mass"] - moved)

    def settle(pair: Column) -> Column:
        a, b = pair["first"], pair["second"]
        settled = (a["mass"] < 1e-6) | (a["mass"] > a["size"] - 1e-6)
        return F.struct(
            F.when(settled, b).otherwise(a).alias("open"),
            F.concat(state["done"], F.array(F.when(settled, a).otherwise(b))).alias("done"),
        )

    pairs = F.array(F.struct(first.alias("first"), second.alias("second")))
    return F.get(F.transform(pairs, settle), F.lit(0))


def _round_groups(open_docs: DataFrame, purpose: str) -> DataFrame:
    """Round the documents of each group in pairs; one per group stays ``open``."""
    items = F.array_sort(F.collect_list(F.struct("chance", "size", "mass", "doc")))
    grouped = open_docs.groupBy("source", "length_class", "group").agg(items.alias("items"))
    first = F.get("items", F.lit(0))
    start = F.struct(first.alias("open"), F.slice("items", 1, 0).alias("done"))
    folded = grouped.select(
        "source",
        "length_class",
        "group",
        F.aggregate(F.slice("items", F.lit(2), F.size("items")), start, _pair).alias("r"),
    )
    rows = F.concat(
        F.transform("r.done", lambda d: F.struct(d.alias("d"), F.lit(False).alias("open"))),
        F.array(F.struct(F.col("r.open").alias("d"), F.lit(True).alias("open"))),
    )
    return stored(
        folded.select("source", "length_class", "group", F.inline(rows)).select(
            "source", "length_class", "group", "open", "d.*"
        ),
        purpose,
    )


def _round_last(open_docs: DataFrame) -> DataFrame:
    """Round the last open documents of each source, the longest first, passing errors on."""
    items = F.reverse(F.array_sort(F.collect_list(F.struct("size", "chance", "mass", "doc"))))

    def step(state: Column, d: Column) -> Column:
        wanted = d["mass"] + state["error"]
        taken = F.when(wanted > (0.25 + d["chance"] / 2) * d["size"], d["size"]).otherwise(0.0)
        return F.struct(
            (wanted - taken).alias("error"), F.concat(state["done"], F.array(d.withField("mass", taken))).alias("done")
        )

    start = F.struct(F.lit(0.0).alias("error"), F.slice("items", 1, 0).alias("done"))
    return (
        open_docs.groupBy("source")
        .agg(items.alias("items"))
        .select(F.explode(F.aggregate("items", start, step)["done"]).alias("d"))
        .select("d.*")
    )


def mix(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How many ``copies`` of each document the mix takes, with its ``size`` and its source's ``target``.

    One row per row of ``docs``: doc_id, source, size, source_size, target, copies.  No document
    is taken more than ``most`` times, rounded up.  Repeated rows (same id, source and size) are
    rounded each on its own.  Texts that are null or have no words count 0 words; they are drawn one by one.
    """
    sized = stored(
        docs.select("doc_id", "source", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size"))
        .groupBy("doc_id", "source", "size")
        .agg(F.count("*").alias("rows"))
        .select("doc_id", "source", "size", F.explode(F.sequence(F.lit(1), "rows")).alias("row")),
        "mix-sizes",
    )
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, most)
    classed = sized.withColumn("length_class", F.floor(F.log2(F.greatest("size", F.lit(1)))).cast("int"))
    counts = classed.groupBy("source", "length_class").agg(F.count("*").alias("n"))
    counts = counts.join(targets, counts["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    levels = 1 + max(0, math.ceil(math.log((counts.agg(F.max("n")).first()[0] or 1) / FAN_IN, FAN_IN)))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    expected = (
        classed.join(
            counts,
            classed["source"].eqNullSafe(counts["source"]) & (classed["length_class"] == counts["length_class"]),
        )
        .select(
            classed["*"], "source_size", "target", ratio.alias("ratio"), _chance(F.lit("mix"), "doc_id", "size", "row").alias("chance"),
            F.greatest(F.lit(1), F.ceil(F.col("n") / FAN_IN)).alias("groups"),
        )
        .withColumn("whole", F.floor("ratio"))
        .withColumn("part", F.col("ratio") - F.col("whole"))
    )
    doc = F.struct("doc_id", "source", "size", "row", "source_size", "target", "whole").alias("doc")
    wordless = expected.where("size = 0").select(
        doc, F.when(F.col("chance") < F.col("part"), 1).otherwise(0).alias("extra")
    )
    words = F.col("size").cast("double")
    group = F.pmod(F.xxhash64(F.lit("group"), "doc_id", "row"), F.col("groups"))
    current = expected.where("size > 0").select(
        "source", "length_class", group.alias("group"), "chance", words.alias("size"), (words * F.col("part")).alias("mass"), doc
    )
    settled = []
    for level in range(levels):
        rounded = _round_groups(current, f"mix-level-{level}")
        settled.append(rounded.where("not open").select("doc", "size", "mass"))
        current = rounded.where("open").withColumn("group", F.floor(F.col("group") / FAN_IN))
    current = _round_groups(current.withColumn("group", F.lit(0).cast("bigint")), "mix-top")
    settled += [current.where("not open").select("doc", "size", "mass"), _round_last(current.where("open")).select("doc", "size", "mass")]
    taken = wordless
    for part in settled:
        taken = taken.unionByName(part.select("doc", F.when(F.col("mass") * 2 > F.col("size"), 1).otherwise(0).alias("extra")))
    return taken.select(
        "doc.doc_id", "doc.source", "doc.size", "doc.source_size", "doc.target",
        (F.col("doc.whole") + F.col("extra")).alias("copies"),
    )


def words_taken(docs: DataFrame) -> DataFrame:
    """Per document: its size, its source's size and target, and the words that the mix takes."""
    return mix(docs).select(
        "doc_id", "size", "source_size", F.col("target").cast("double").alias("target"),
        (F.col("copies") * F.col("size")).alias("taken"),
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them.

    Of rows with the same id, source and size, as many are taken once more as the mix says.
    """
    key = F.xxhash64("doc_id", "source", "size").alias("key")
    least = F.min("copies")
    copies = mix(docs).groupBy(key).agg(least.alias("least"), (F.sum("copies") - F.count("*") * least).alias("more"))
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "source", size.alias("size")).select("row", key)
    number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return (
        rows.join(copies.where("least + more > 0"), "key")
        .withColumn("copies", F.col("least") + F.when(number <= F.col("more"), 1).otherwise(0))
        .where("copies > 0")
        .select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"))
        .select("row.*")
    )
