"""Remove passages that stand anywhere else in a corpus, by a distributed difference-cover sort.

Every byte of every text starts a suffix.  Sorting all of them by their first ``length`` bytes
puts repeated passages next to each other, but moves many times the corpus.  A difference cover
needs to sort only a few first:

1.  ``COVER`` holds 14 of the 183 remainders of a position modulo ``PERIOD``, such that any two
    positions reach sampled ones by going the same distance ahead.  So if two places repeat each
    other over ``length`` bytes, two sampled suffixes within them share what is left of it.
2.  Strings get names from triples: three names of shorter strings, one after the other, make the
    name of a string three times as long, and so on recursively.  Equal strings have equal names
    wherever they stand.  Names are 64-bit hashes in place of ranks, since only equality counts.
3.  The sampled suffixes' names are sorted.  Suffixes that no repeated one follows within a period
    repeat nothing, and stay out of everything that follows.
4.  The remaining suffixes are merged in one order by the name of their first ``length`` bytes,
    and neighbours with equal prefixes are the repeated ones.

Texts are packed into blocks once, in files on shared storage, and each step reads them there, so no
shuffle moves them.  Names travel as packed arrays: one row for all names that a block has in one
range of names.  What comes back is a bit per name.  A block sends each name once, so a passage that
many texts share never gathers in one task.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedweave.llm.storage import create, open_file, stored, tasks
from feedweave.llm.words import mix
from feedweave.session import new_work_dir

#: A perfect difference set: every remainder but 0 is the difference of exactly one pair.
PERIOD = 183
COVER = (0, 1, 3, 16, 23, 28, 42, 76, 82, 86, 119, 137, 154, 175)
#: Bytes of text in a block, unless one text alone is longer.
BLOCK_BYTES = 1 << 22
#: Positions named at once; bounds the temporary arrays, not the texts.
_SLICE = 1 << 20
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)

_BLOCK = "block long, rows array<struct<id: long, bytes: long>>, path string, at long, packed long, size long"
_NAMES = "block long, part int, names binary"


def names(data: np.ndarray, width: int, places: np.ndarray | None = None) -> np.ndarray:
    """The name of the ``width`` bytes from each position of ``data`` that has as many, or only from ``places``."""
    out, reach = data.astype(np.uint64) + np.uint64(1), 1
    while reach < width:
        last = min(3 * reach, width) - reach
        middle, n = last // 2 if last < 2 * reach else reach, len(out) - last
        if n <= 0:
            return np.empty(0, np.uint64)
        if places is not None and reach + last == width:
            first, second, third = out[places], out[places + middle], out[places + last]
        else:
            first, second, third = out[:n], out[middle : middle + n], out[last : last + n]
        out = first * _FACTORS[0]
        out += second
        out *= _FACTORS[1]
        out += third
        out ^= out >> np.uint64(29)
        reach += last
    return mix(out)


def _slices(size: int, width: int) -> Iterator[tuple[int, int]]:
    """Ranges of bytes whose full-width positions follow each other without gap or overlap."""
    for start in range(0, size - width + 1, _SLICE):
        yield start, min(start + _SLICE + width - 1, size)


def sampled(size: int, width: int) -> np.ndarray:
    """Positions of a text's sampled suffixes that have ``width`` bytes."""
    n = max(size - width + 1, 0)
    places = (np.arange(-(-n // PERIOD))[:, None] * PERIOD + np.array(COVER)).ravel()
    return places[places < n]


def _pack(values: np.ndarray) -> bytes:
    """Sorted values as differences, most significant bytes first, which compress well."""
    return np.diff(values, prepend=np.uint64(0)).astype(">u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(">u8").ravel().astype(np.uint64), dtype=np.uint64)


def _texts(rows: list[dict], data: bytes) -> Iterator[tuple[int | None, np.ndarray]]:
    flat, start = np.frombuffer(data, np.uint8), 0
    for row in rows:
        yield row["id"], flat[start : start + row["bytes"]]
        start += row["bytes"]


def _blocks(docs: DataFrame) -> DataFrame:
    """Where the texts of ``docs`` lie, written once as blocks of neighbouring texts."""
    folder = new_work_dir(docs.sparkSession, "texts")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out, at = f"{folder}/{uuid.uuid4().hex}.blocks", None, 0
        rows, parts, size = [], [], 0
        number = TaskContext.get().partitionId() << 32

        def block():
            nonlocal out, at
            out = out or create(path)
            packed = pa.compress(b"".join(parts), "zstd", asbytes=True)
            out.write(packed)
            row = {"block": number, "rows": rows, "path": path, "at": at, "packed": len(packed), "size": size}
            at += len(packed)
            return pa.RecordBatch.from_pylist([row], schema=_BLOCK_ROW)

        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1)):
                data = b"" if not text.is_valid else text.as_buffer().to_pybytes()
                if rows and size + len(data) > BLOCK_BYTES:
                    yield block()
                    rows, parts, size, number = [], [], 0, number + 1
                rows.append({"id": doc.as_py(), "bytes": len(data)})
                parts.append(data)
                size += len(data)
        if rows:
            last = block()
            out.close()
            yield last

    return stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, _BLOCK), "text-blocks")


def _data(row: dict) -> bytes:
    """The texts of a block, one after the other."""
    with open_file(row["path"]) as file:
        return pa.decompress(file.read_at(row["packed"], row["at"]), row["size"], "zstd", asbytes=True)


def _repeated(blocks: DataFrame, block_names: Callable[[dict], np.ndarray], purpose: str) -> DataFrame:
    """For each block, a bit per distinct name that ``block_names`` finds in it: whether it stands elsewhere too.

    ``answers`` has the bits range by range, in order of the names.
    """
    ranges = tasks(blocks)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                values = np.unique(block_names(row))
                part = ((values >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
                ends = np.searchsorted(part, np.arange(ranges + 1))
                used = np.flatnonzero(np.diff(ends))
                yield pa.RecordBatch.from_pydict(
                    {
                        "block": pa.array([row["block"]] * len(used), pa.int64()),
                        "part": pa.array(used, pa.int32()),
                        "names": pa.array([_pack(values[ends[k] : ends[k + 1]]) for k in used], pa.binary()),
                    }
                )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, lists = [], []
        for batch in batches:
            keys += zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
            lists += [_unpack(packed.as_py()) for packed in batch.column(2)]
        if not lists:
            return
        merged = np.sort(np.concatenate(lists))
        again = np.unique(merged[1:][merged[1:] == merged[:-1]])
        for (block, part), values in zip(keys, lists):
            at = np.searchsorted(again, values)
            bits = np.zeros(len(values), bool)
            bits[at < len(again)] = again[at[at < len(again)]] == values[at < len(again)]
            yield pa.RecordBatch.from_pydict(
                {
                    "block": pa.array([block], pa.int64()),
                    "part": pa.array([part], pa.int32()),
                    "size": pa.array([len(values)], pa.int64()),
                    "bits": pa.array([np.packbits(bits).tobytes()], pa.binary()),
                }
            )

    answers = (
        blocks.repartition(ranges)
        .mapInArrow(send, _NAMES)
        .repartitionById(ranges, F.col("part"))
        .mapInArrow(compare, "block long, part int, size long, bits binary")
        .groupBy("block")
        .agg(F.array_sort(F.collect_list(F.struct("part", "size", "bits"))).alias("answers"))
    )
    return stored(answers, purpose)


def _marks(values: np.ndarray, answers: list[dict] | None) -> np.ndarray:
    """Which of a block's names repeat: in other blocks, as answered, or within the block."""
    distinct, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    bits = [np.unpackbits(np.frombuffer(a["bits"], np.uint8), count=a["size"]) for a in answers or []]
    elsewhere = np.concatenate(bits).astype(bool) if bits else np.zeros(len(distinct), bool)
    return (elsewhere | (counts > 1))[inverse]


def _sampled_names(rows: list[dict], data: bytes, width: int) -> np.ndarray:
    found = [np.empty(0, np.uint64)]
    for _, text in _texts(rows, data):
        places = sampled(len(text), width)
        for start, stop in _slices(len(text), width):
            some = places[np.searchsorted(places, start) : np.searchsorted(places, stop - width + 1)]
            found.append(names(text[start:stop], width, some - start))
    return np.concatenate(found)


def _remaining(rows: list[dict], data: bytes, answers: list[dict] | None, length: int) -> list[list[tuple[int, int]]]:
    """Per text, ranges of positions that a repeated sampled suffix follows within a period."""
    width = length - PERIOD + 1
    repeated, at, out = _marks(_sampled_names(rows, data, width), answers), 0, []
    for _, text in _texts(rows, data):
        places = sampled(len(text), width)
        places, at = places[repeated[at : at + len(places)]], at + len(places)
        last = len(text) - length
        starts = np.maximum(places - PERIOD + 1, 0)
        new = np.ones(len(places), bool)
        new[1:] = starts[1:] > places[:-1] + 1
        stops = places[np.flatnonzero(np.append(new, True)[1:])] if len(places) else places
        out.append([(a, min(b, last) + 1) for a, b in zip(starts[new].tolist(), stops.tolist()) if a <= last])
    return out


def _remaining_names(rows: list[dict], data: bytes, remaining: list[list[tuple[int, int]]], length: int) -> np.ndarray:
    found = [np.empty(0, np.uint64)]
    for (_, text), ranges in zip(_texts(rows, data), remaining):
        for first, stop in ranges:
            found += [names(text[first + a : first + b], length) for a, b in _slices(stop - first + length - 1, length)]
    return np.concatenate(found)


def _spans(ranges: list[tuple[int, int]], repeated: np.ndarray, length: int) -> np.ndarray:
    """Maximal runs of bytes, as rows of start and stop, that repeated positions in ``ranges`` cover."""
    places = np.concatenate([np.arange(a, b) for a, b in ranges] or [np.empty(0, np.int64)])[repeated]
    new = np.ones(len(places), bool)
    new[1:] = places[1:] > places[:-1] + length
    last = np.flatnonzero(np.append(new, True)[1:]) if len(places) else places
    return np.stack([places[new], places[last] + length], axis=1)


def without_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Every text without the bytes that a ``length``-byte string covers which also starts elsewhere.

    One row per row of ``docs``: ``doc_id``, ``n_bytes``, the removed ``spans`` (start and stop in
    UTF-8 bytes) and the ``kept`` bytes, which may begin or end inside a character.  Strings are
    judged on the input: all places of a repeated passage go, the first one too, and overlapping
    repeats within one text count.  Matches never cross texts.  Null texts are empty; texts under
    ``length`` bytes stay as they are; repeated rows lose everything if they are long enough.
    Rows without an id are treated like all others.  ``length`` must exceed ``PERIOD``.
    """
    if length <= PERIOD:
        raise ValueError(f"length must exceed {PERIOD}")
    blocks = _blocks(docs)
    width = length - PERIOD + 1

    def first_names(row):
        return _sampled_names(row["rows"], _data(row), width)

    def later_names(row):
        data = _data(row)
        return _remaining_names(row["rows"], data, _remaining(row["rows"], data, row["answers"], length), length)

    answered = blocks.join(_repeated(blocks, first_names, "sampled-suffixes"), "block", "left")
    second = _repeated(answered, later_names, "remaining-suffixes")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                data = _data(row)
                ranges = _remaining(row["rows"], data, row["answers"], length)
                repeated = _marks(_remaining_names(row["rows"], data, ranges, length), row["later"])
                at = 0
                out = {"doc_id": [], "n_bytes": [], "spans": [], "kept": []}
                for (doc, text), some in zip(_texts(row["rows"], data), ranges):
                    n = sum(b - a for a, b in some)
                    spans = _spans(some, repeated[at : at + n], length)
                    keep = np.ones(len(text), bool)
                    for a, b in spans:
                        keep[a:b] = False
                    out["doc_id"].append(doc)
                    out["n_bytes"].append(len(text))
                    out["spans"].append([{"start": int(a), "stop": int(b)} for a, b in spans])
                    out["kept"].append(text[keep].tobytes())
                    at += n
                yield pa.RecordBatch.from_pydict(out, schema=_RESULT)

    both = answered.join(second.withColumnRenamed("answers", "later"), "block", "left")
    both = both.repartition(tasks(both))
    return both.mapInArrow(cut, "doc_id long, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary")


_BLOCK_ROW = pa.schema(
    [
        ("block", pa.int64()),
        ("rows", pa.list_(pa.struct([("id", pa.int64()), ("bytes", pa.int64())]))),
        ("path", pa.string()),
        ("at", pa.int64()),
        ("packed", pa.int64()),
        ("size", pa.int64()),
    ]
)
_RESULT = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_bytes", pa.int64()),
        ("spans", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
        ("kept", pa.binary()),
    ]
)


def repeats_removed(docs: DataFrame, length: int = 400) -> DataFrame:
    """Per row of ``docs``: its bytes, those removed as repeats, the runs they form and a hash of what is left."""
    size = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return without_repeats(docs, length).select(
        "doc_id",
        "n_bytes",
        size.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
