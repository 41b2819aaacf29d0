"""Exact similarity join of texts by the Jaccard distance of their word shingles.

Jaccard distance is a metric, so a document's distance to a pivot bounds its distance to every
other document.  The join works in regions around pivots:

1.  Documents with equal sets are one point.  Points that share too few shingles with others to
    have any partner are set aside (the distance to everything else is too large).
2.  Points that may be partners share one of their rarest shingles; what hangs together this way
    is a region, and regions lie further apart than the join distance.
3.  A region too large for one task is split among pivots: each point goes to its nearest pivot,
    and also to every pivot that is at most twice the join distance further away, so partners
    always meet.  Regions that pivots cannot split are joined block by block.
4.  Within a region, a pivot's distances settle every point near it that no unlinked point can
    reach; the next pivot is taken from the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedweave.llm.components import connected_components
from feedweave.llm.id_lists import with_ids, without_ids
from feedweave.llm.storage import stored, tasks
from feedweave.llm.words import by_slices, mix, shingles, slices, text_words

#: Shingles of a region that one task joins, about 8 bytes each.
REGION_SHINGLES = 4_000_000
#: Pivots that split a larger region.
PIVOTS = 8
#: Sets that a task remembers in order not to repeat their members.
REMEMBERED_SETS = 1 << 16


def _sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    sets = []
    for _, some in slices(texts):
        values, offsets = shingles(*text_words(some), size)
        sets += [np.unique(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
    return sets


def _summary(text: Column, size: int) -> Column:
    """Size of a text's shingle set, 128 bits that identify the set, and how many shingles are in its quarter.

    The quarter is the same part of all possible shingles for every text.  ``some`` has 40 bits of
    each member in it, or is null where the task has just given them for an equal set.
    """
    told: set[int] = set()

    @by_slices("struct<n: long, set_a: long, set_b: long, n_some: long, some: array<long>>")
    def summary(texts: pa.Array) -> pa.Array:
        sets = _sets(texts, size)
        set_a = np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
        n_some = [int(np.searchsorted(s, np.uint64(1 << 62))) for s in sets]
        some = []
        for name, s, n in zip(set_a.tolist(), sets, n_some):
            some.append(None if name in told else (s[:n] >> np.uint64(22)).view(np.int64))
            if len(told) >= REMEMBERED_SETS:
                told.clear()
            told.add(name)
        return pa.StructArray.from_arrays(
            [
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array(set_a),
                pa.array(np.array([mix(~s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                pa.array(n_some, pa.int64()),
                pa.array(some, pa.list_(pa.int64())),
            ],
            ["n", "set_a", "set_b", "n_some", "some"],
        )

    return summary(text)


def _members(text: Column, size: int) -> Column:
    @by_slices("array<long>")
    def members(texts: pa.Array) -> pa.Array:
        sets = _sets(texts, size)
        offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
        values = np.concatenate(sets).view(np.int64) if sets else np.empty(0, np.int64)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))

    return members(text)


def link_region(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set of its component, linking those at least ``percent`` alike."""
    n = len(sets)
    group, reach = np.arange(n), 1 - percent / 100
    sizes = np.array([len(s) for s in sets])
    flat, owner = np.concatenate(sets), np.repeat(np.arange(n), sizes)
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], owner[order]
    names, starts, uses = np.unique(flat, return_index=True, return_counts=True)
    known = [np.searchsorted(names, s) for s in sets]
    central = np.array([uses[k].mean() for k in known])
    settled = np.zeros(n, bool)
    for pivot in np.argsort(-central, kind="stable"):
        if settled[pivot]:
            continue
        k = known[pivot]
        places = np.repeat(starts[k] - (np.cumsum(uses[k]) - uses[k]), uses[k]) + np.arange(uses[k].sum())
        common = np.bincount(owner[places], minlength=n)
        union = sizes + sizes[pivot] - common
        linked = 100 * common >= percent * union
        group[np.isin(group, group[linked])] = group[linked].min()
        distance = 1 - common / union
        beyond = distance[group != group[pivot]]
        nearest = beyond.min() if len(beyond) else np.inf
        settled |= linked & (distance + reach < nearest - 1e-9)
        settled[pivot] = True
    return group


def _join_regions(points: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` from each point to the first of its component, region by region."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        region, ids, sets = None, [], []

        def links():
            first = link_region(sets, percent) if len(sets) > 1 else np.zeros(len(sets), int)
            points = np.array(ids, np.int64)
            return pa.RecordBatch.from_pydict({"a": points, "b": points[first]})

        for batch in batches:
            for key, point, members in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                if key != region:
                    if len(ids) > 1:
                        yield links()
                    region, ids, sets = key, [], []
                ids.append(point)
                sets.append(members.values.to_numpy().view(np.uint64))
        if len(ids) > 1:
            yield links()

    return (
        points.select("region", "point", "members")
        .repartition(tasks(points), "region")
        .sortWithinPartitions("region", "point")
        .mapInArrow(join, "a long, b long")
    )


def _split(points: DataFrame, reach: float) -> DataFrame:
    """Deal each region's points to its pivots; a point near the border goes to several."""
    drawn = Window.partitionBy("region").orderBy(F.xxhash64("region", "point"), "point")
    pivots = points.withColumn("rank", F.row_number().over(drawn)).where(F.col("rank") <= PIVOTS)
    common = (
        points.select("region", "point", F.explode("members").alias("member"))
        .join(pivots.select("region", "rank", F.explode("members").alias("member")), ["region", "member"])
        .groupBy("region", "point", "rank")
        .agg(F.count("*").alias("common"))
    )
    distance = 1 - F.col("common") / (F.size("members") + F.col("pivot_size") - F.col("common"))
    near = (
        points.join(pivots.select("region", "rank", F.size("members").alias("pivot_size")), "region")
        .join(common, ["region", "point", "rank"], "left")
        .fillna(0, ["common"])
        .select("region", "point", "members", "rank", distance.alias("distance"))
    )
    home = F.min("distance").over(Window.partitionBy("region", "point"))
    return (
        near.withColumn("home", home)
        .where(F.col("distance") <= F.col("home") + 2 * reach + 1e-9)
        .select(F.xxhash64("region", "rank").alias("region"), "point", "members", F.size("members").alias("n"))
    )


def _blocks(points: DataFrame) -> DataFrame:
    """Deal each region's points to blocks, and every two blocks to a region of their own."""
    size = F.sum(F.size("members").cast("long")).over(Window.partitionBy("region"))
    blocks = F.ceil(size * 2 / REGION_SHINGLES)
    block = F.pmod(F.xxhash64("point"), F.col("blocks"))
    pair = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    return (
        points.withColumn("blocks", blocks)
        .withColumn("block", block)
        .withColumn("other", pair)
        .select(
            F.xxhash64("region", F.least("block", "other"), F.greatest("block", "other")).alias("region"),
            "point",
            "members",
        )
    )


def _large(points: DataFrame) -> DataFrame:
    sizes = points.groupBy("region").agg(F.sum(F.col("n").cast("long")).alias("total"))
    return sizes.where(F.col("total") > REGION_SHINGLES)


def _links(placed: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """All components' links; each region that is too large is split until it fits one task.

    ``placed`` has the region of each point and its number ``n`` of ``members``.
    """
    points = placed.join(members, "point")
    large = _large(placed).select("region", "total").persist()
    total = large.agg(F.sum("total")).first()[0]
    if not total:
        return _join_regions(points, percent)
    links = _join_regions(points.join(large, "region", "left_anti"), percent)
    rest = points.join(large, "region", "left_semi")
    while total:
        split = stored(_split(rest, 1 - percent / 100), "regions")
        left = _large(split)
        links = links.unionByName(_join_regions(split.join(left, "region", "left_anti"), percent))
        rest, before = split.join(left, "region", "left_semi"), total
        total = left.agg(F.sum("total")).first()[0]
        if total and total > before / 2:
            links = links.unionByName(_join_regions(_blocks(rest), percent))
            break
    return links


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Every document's ``n_shingles`` and ``component_id``, the smallest id that links lead to.

    Two documents link when the sets of their ``size``-word shingles are at least ``percent``
    alike.  A text of fewer words is one shingle.  Null texts and those without words link with
    nothing.  Rows without an id are left out; repeated rows are in the same component.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    described = stored(docs.select("doc_id", _summary(F.col("text"), size).alias("s")).select("doc_id", "s.*"), "sets")
    point = F.shiftrightunsigned("set_a", 16)
    points = stored(
        described.where("n > 0")
        .groupBy("set_a", "set_b")
        .agg(
            F.min("doc_id").alias("first"),
            F.count("*").alias("uses"),
            F.min("n").alias("n"),
            F.min("n_some").alias("n_some"),
            F.count("some").alias("told"),
        ),
        "distinct-sets",
    )
    spare = F.floor(F.col("n") * (100 - percent) / 100)
    # Copies stay in this list: taking them out first would move every set once more.
    of_member = Window.partitionBy("member")
    shared = (
        described.where("n > 0")
        .select(point.alias("set"), F.explode("some").alias("member"))
        .select("set", (F.min("set").over(of_member) < F.max("set").over(of_member)).alias("is_shared"))
        .where("is_shared")
        .groupBy("set")
        .agg(F.count("*").alias("shared"))
    )
    possible = stored(
        points.withColumn("set", point)
        .join(shared, "set", "left")
        .where(F.col("n_some") - F.coalesce("shared", F.lit(0)) / F.greatest("told", F.lit(1)) <= spare)
        .select(F.col("first").alias("doc_id"))
        .distinct(),
        "possible-partners",
    )
    candidates = stored(
        with_ids(docs, possible)
        .select(F.col("doc_id").alias("point"), _members(F.col("text"), size).alias("members")),
        "candidates",
    )
    of_point = Window.partitionBy("point")
    # Members that no other point has are the rarest; they only move the others' ranks.
    rank = F.col("n") - F.count("*").over(of_point) + F.row_number().over(of_point.orderBy("uses", "member"))
    keys = (
        candidates.select("point", F.size("members").alias("n"), F.explode("members").alias("member"))
        .withColumn("uses", F.count("*").over(Window.partitionBy("member")))
        .where("uses > 1")
        .withColumn("rank", rank)
        .where(F.col("rank") <= spare + 1)
        .select("point", "member")
    )
    hub = F.min("point").over(Window.partitionBy("member"))
    regions = connected_components(keys.select(F.col("point").alias("a"), hub.alias("b")))
    placed = stored(
        candidates.select("point", F.size("members").alias("n")).join(
            regions.select(F.col("node").alias("point"), F.col("component").alias("region")), "point"
        ),
        "regions",
    )
    groups = connected_components(_links(placed, candidates, percent))
    classes = (
        points.join(groups.select(F.col("node").alias("first"), "component"), "first", "left")
        .where("uses > 1 or component is not null")
        .select("set_a", "set_b", F.coalesce("component", "first").alias("component"))
    )
    return described.join(classes, ["set_a", "set_b"], "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.coalesce("component", "doc_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def one_per_group(docs: DataFrame) -> DataFrame:
    """``docs`` with the smallest id of each group of near duplicates; the group's others go.

    Rows without an id, and documents without words, stay.  Of rows that share an id one stays.
    """
    marks = (
        similar_groups(docs)
        .groupBy("doc_id")
        .agg(F.max(F.col("doc_id") != F.col("component_id")).alias("_other"), F.count("*").alias("_rows"))
        .where("_other or _rows > 1")
    )
    marks = stored(marks.select("doc_id", "_other"), "repeated")
    single = without_ids(docs, marks)
    repeated = with_ids(docs, marks.where("not _other"))
    return single.unionByName(repeated.dropDuplicates(["doc_id"]))
