"""Find benchmark items in documents by greedy string tiling.

An item counts as leaked when tiles cover enough of its words.  A tile is a run of words that
stands in both texts; the longest goes first, and no word is covered twice.  Tiles may lie in
any order, so a passage whose sentences were moved around is found too.

Documents and items first meet on shared seeds, hashes of ``TILE_WORDS`` words in a row.  Items
publish only their rarest seeds: so many of an item's seeds must be shared for it to be covered
that a leaked one always shares one of these.  A bitmap of fixed size, set where published seeds
fall, tells most other documents apart while they are read, so neither their seeds nor their
texts are shuffled.

An item of fewer words is one seed, and documents are searched for seeds of its length too.  It
is found wherever its words stand in a row, a single word in every document that uses it.
"""

from __future__ import annotations

from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedweave.llm.storage import stored
from feedweave.llm.words import shingles, slices, text_words

#: Words in the shortest tile.
TILE_WORDS = 5
#: Share of an item's words that tiles must cover.
LEAST_COVERAGE = 0.8
#: The bitmap of published seeds has two to this power bits, whatever the benchmark's size.
BITMAP_BITS = 26


@F.arrow_udf(T.ArrayType(T.LongType()))
def seeds(texts: pa.Array) -> pa.Array:
    """Hashes of every ``TILE_WORDS`` words in a row; shorter texts are one seed of their length."""
    words, at = text_words(texts)
    values, offsets = shingles(words, at, TILE_WORDS)
    counts = np.diff(at)
    for i in np.flatnonzero((counts > 0) & (counts < TILE_WORDS)):
        values[offsets[i]] = shingles(words[at[i] : at[i + 1]], np.array([0, counts[i]]), int(counts[i]))[0][0]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values.view(np.int64)))


@F.arrow_udf(T.LongType())
def _seed_words(texts: pa.Array) -> pa.Array:
    """Words in each seed of a text."""
    return pa.array(np.minimum(np.diff(text_words(texts)[1]), TILE_WORDS))


def seed_bitmap(published: DataFrame) -> np.ndarray:
    """Bytes of a bitmap in which both places of every ``seed`` are set."""
    places = F.array(*[_place(F.col("seed"), k) + 1 for k in range(2)])
    parts = (
        published.select(F.explode(places).alias("place"))
        .groupBy(F.bitmap_bucket_number("place").alias("part"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
        .collect()
    )
    bitmap = np.zeros(1 << (BITMAP_BITS - 3), np.uint8)
    for r in parts:
        start = (r["part"] - 1) * len(r["bits"])
        bitmap[start : start + len(r["bits"])] = np.frombuffer(r["bits"], np.uint8)
    return bitmap


def _place(seed: Column, k: int) -> Column:
    return F.shiftrightunsigned(seed, k * BITMAP_BITS).bitwiseAND((1 << BITMAP_BITS) - 1)


def _published_seeds(text: Column, bitmap: np.ndarray, sizes: list[int]) -> Column:
    """A text's different seeds of ``sizes`` words for which both places in the bitmap are set."""

    @F.arrow_udf(T.ArrayType(T.LongType()))
    def found(texts: pa.Array) -> pa.Array:
        kept, counts = [np.empty(0, np.uint64)], []
        for _, some in slices(texts):
            words, starts = text_words(some)
            hits = []
            for size in sizes:
                values, offsets = shingles(words, starts, size)
                hit = np.ones(len(values), bool)
                for k in range(2):
                    place = (values >> np.uint64(k * BITMAP_BITS)) & np.uint64((1 << BITMAP_BITS) - 1)
                    hit &= (bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
                at = np.flatnonzero(hit)
                hits.append((values[at], np.searchsorted(at, offsets)))
            for i in range(len(some)):
                kept.append(np.unique(np.concatenate([v[edges[i] : edges[i + 1]] for v, edges in hits])))
                counts.append(len(kept[-1]))
        offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
        return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(kept).view(np.int64)))

    return found(text)


def covered_words(document: np.ndarray, item: np.ndarray, shortest: int = TILE_WORDS) -> int:
    """Words of ``item`` that tiles of at least ``shortest`` words cover; both are word hashes.

    Running Karp-Rabin hashes of ``shortest`` words give the places where tiles can start; runs
    of such places are the longest matches.  The longest is marked first; what overlaps it is
    cut back and waits its turn.
    """
    shortest = min(shortest, len(item))
    if not shortest or len(document) < shortest:
        return 0
    ours = shingles(document, np.array([0, len(document)]), shortest)[0]
    theirs = shingles(item, np.array([0, len(item)]), shortest)[0]
    places = np.flatnonzero(np.isin(ours, theirs))
    order = np.argsort(theirs, kind="stable")
    low = np.searchsorted(theirs[order], ours[places], "left")
    count = np.searchsorted(theirs[order], ours[places], "right") - low
    d = np.repeat(places, count)
    i = order[np.repeat(low - (np.cumsum(count) - count), count) + np.arange(count.sum())]
    by_diagonal = np.lexsort((i, d - i))
    d, i = d[by_diagonal], i[by_diagonal]
    new_run = np.ones(len(d), bool)
    new_run[1:] = (np.diff(d) != 1) | (np.diff(i) != 1)
    starts = np.flatnonzero(new_run)
    lengths = np.diff(np.append(starts, len(d))) + shortest - 1
    matches = [(-n, a, b) for n, a, b in zip(lengths.tolist(), d[starts].tolist(), i[starts].tolist())]
    heapify(matches)
    free_d, free_i = np.ones(len(document), bool), np.ones(len(item), bool)
    while matches:
        n, a, b = heappop(matches)
        free = free_d[a : a - n] & free_i[b : b - n]
        if free.all():
            free_d[a : a - n] = free_i[b : b - n] = False
            continue
        edges = np.flatnonzero(np.diff(np.concatenate([[False], free, [False]]).astype(np.int8)))
        for start, stop in edges.reshape(-1, 2).tolist():
            if stop - start >= shortest:
                heappush(matches, (start - stop, a + start, b + start))
    return int((~free_i).sum())


def _coverage(document: Column, item: Column) -> Column:
    @F.arrow_udf("double")
    def cover(documents: pa.Array, items: pa.Array) -> pa.Array:
        out = []
        for k in range(len(documents)):
            words = text_words(items.slice(k, 1))[0]
            out.append(covered_words(text_words(documents.slice(k, 1))[0], words) / max(len(words), 1))
        return pa.array(out, pa.float64())

    return cover(document, item)


def _rarest_seeds(items: DataFrame, least: float) -> DataFrame:
    """Each item's seeds but for the most common ones that a leak could do without.

    To cover ``least`` of an item's ``n`` words, tiles must hold at least ``least * n / TILE_WORDS``
    seeds, each at its own place in the item, so one less than that many places may be left out.
    """
    placed = items.select("item_id", F.posexplode(seeds("text")).alias("place", "seed"))
    common = placed.groupBy("seed").agg(F.count("*").alias("uses"))
    places = Window.partitionBy("item_id")
    words = F.count("*").over(places) + TILE_WORDS - 1
    spare = F.greatest(F.ceil(words * F.lit(least) / TILE_WORDS) - 1, F.lit(0))
    return (
        placed.join(common, "seed")
        .withColumn("rank", F.row_number().over(places.orderBy(F.desc("uses"), "seed", "place")))
        .withColumn("spare", F.when(F.count("*").over(places) > 1, spare).otherwise(0))
        .where(F.col("rank") > F.col("spare"))
        .select("item_id", "seed")
        .distinct()
    )


def leaked_items(docs: DataFrame, benchmark: DataFrame, least: float = LEAST_COVERAGE) -> DataFrame:
    """Pairs of ``doc_id`` and ``item_id`` with the ``coverage`` of the item, where at least ``least``.

    Items without words, and null texts or ids, match nothing.
    """
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    texts = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    published = stored(_rarest_seeds(items, least), "benchmark-seeds")
    sizes = [r.n for r in items.select(_seed_words("text").alias("n")).where("n > 0").distinct().collect()]
    possible = stored(
        texts.withColumn("seeds", _published_seeds(F.col("text"), seed_bitmap(published), sizes or [TILE_WORDS])).where(F.size("seeds") > 0),
        "possible-leaks",
    )
    pairs = (
        possible.select("doc_id", F.explode("seeds").alias("seed"))
        .join(published, "seed")
        .select("doc_id", "item_id")
        .distinct()
    )
    return (
        possible.select("doc_id", "text")
        .join(pairs, "doc_id")
        .join(items.withColumnRenamed("text", "item_text"), "item_id")
        .select("doc_id", "item_id", _coverage(F.col("text"), F.col("item_text")).alias("coverage"))
        .where(F.col("coverage") >= least)
        .groupBy("doc_id", "item_id")
        .agg(F.max("coverage").alias("coverage"))
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item is found.

    Rows without an id are searched too, each known by its text.  Rows that share an id go together.
    """
    key = F.coalesce(F.col("doc_id").cast("string"), F.concat(F.lit("text "), F.sha2("text", 256)))
    leaked = leaked_items(docs.select(key.alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias("leaked")).distinct()
    return docs.join(leaked, key == leaked["leaked"], "left_anti")
