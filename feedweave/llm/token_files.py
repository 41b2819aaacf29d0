"""Token ids in compressed binary files, by Re-Pair grammar compression.

Each shard of ids has a grammar of its own: the most frequent pairs of neighbouring ids are
replaced by new symbols, again and again, until no pair is frequent.  The file keeps the
shortened sequence, the rules, how many ids each rule stands for, and how many lie before every
``STEP``-th symbol, so any range of ids can be read and decoded without the ids before it.

Layout of a shard: eight little-endian 64-bit numbers (mark, first free symbol, rules, symbols,
documents, bits per symbol, two reserved), then rules (two unsigned 32-bit numbers each) and
their lengths (unsigned 32-bit), the documents' ids and lengths, the ids before every ``STEP``-th
symbol and before the end (all 64-bit), then the symbols: their low 16 bits as unsigned 16-bit
numbers, and each higher bit as a packed bit plane.
"""

from __future__ import annotations

import os
import re
import string
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedweave.llm.storage import create, open_file, stored, tasks
from feedweave.session import new_work_dir

END_ID = 1
#: Ids per shard, about; a document is never split.
SHARD_IDS = 1 << 21
#: Uses from which a pair of ids is frequent enough for a rule.
LEAST_USES = 24
#: Symbols from one position mark to the next; a multiple of 8, so bit planes can be read from there.
STEP = 4096
_MARK = 0x32524150_4E454B54
#: Word forms whose ids a task keeps at hand; further ones are encoded each time.
_KNOWN_WORDS = 1 << 20


def compress(ids: np.ndarray, least_uses: int = LEAST_USES) -> tuple[np.ndarray, np.ndarray, int]:
    """The shortened sequence, the rules (a pair of symbols each), and the first rule's symbol.

    Each pass replaces the pairs that occur at least a sixteenth as often as the most frequent one,
    from left to right, so that overlapping occurrences never clash.
    """
    first = next_symbol = int(ids.max(initial=0)) + 1
    seq, rules = ids.astype(np.uint32), []
    while len(seq) > 1:
        # A pair is no more frequent than its slot, so only pairs in full slots need counting.  The
        # fullest slot's first pair shows how frequent the most frequent pair is at least.
        slots = ((seq[:-1] * np.uint32(0x9E3779B1) + seq[1:] * np.uint32(0x85EBCA6B)) >> 7) & np.uint32(0xFFFFF)
        in_slot = np.bincount(slots, minlength=1 << 20)
        fullest = np.flatnonzero(slots == in_slot.argmax())
        same = (seq[fullest] == seq[fullest[0]]) & (seq[fullest + 1] == seq[fullest[0] + 1])
        at = np.flatnonzero((in_slot >= max(least_uses, np.count_nonzero(same) // 16))[slots])
        keys = (seq[at].astype(np.int64) << 32) | seq[at + 1]
        pairs, uses = np.unique(keys, return_counts=True)
        if not len(pairs) or uses.max() < least_uses:
            break
        pairs = pairs[uses >= max(least_uses, uses.max() // 16)]
        rank = np.minimum(np.searchsorted(pairs, keys), len(pairs) - 1)
        hit = pairs[rank] == keys
        at, rank = at[hit], rank[hit]
        new_run = np.ones(len(at), bool)
        new_run[1:] = at[1:] != at[:-1] + 1
        starts = np.flatnonzero(new_run)
        in_run = np.arange(len(at)) - np.repeat(starts, np.diff(np.append(starts, len(at))))
        at, rank = at[in_run % 2 == 0], rank[in_run % 2 == 0]
        seq[at] = next_symbol + rank
        stays = np.ones(len(seq), bool)
        stays[at + 1] = False
        seq = seq[stays]
        rules.append(np.column_stack([pairs >> 32, pairs & 0xFFFFFFFF]))
        next_symbol += len(pairs)
    return seq.astype(np.int64), np.concatenate(rules) if rules else np.empty((0, 2), np.int64), first


class Shard:
    """A shard in a file, from byte ``at`` on; any range of its ids is decoded from its own part."""

    def __init__(self, source: bytes | pa.NativeFile, at: int = 0):
        self._file = pa.BufferReader(source) if isinstance(source, bytes) else source
        mark, self.first, rules, self._n, documents, self._bits, _, _ = np.frombuffer(self._file.read_at(64, at), "<i8").tolist()
        if mark != _MARK:
            raise ValueError("not a shard of token ids")
        steps = -(-self._n // STEP) + 1
        tables = self._file.read_at(12 * rules + 16 * documents + 8 * steps, at + 64)
        self._rules = np.frombuffer(tables, "<u4", 2 * rules).reshape(-1, 2).astype(np.int64)
        self._sizes = np.frombuffer(tables, "<u4", rules, 8 * rules).astype(np.int64)
        self.doc_ids = np.frombuffer(tables, "<i8", documents, 12 * rules)
        self.lengths = np.frombuffer(tables, "<i8", documents, 12 * rules + 8 * documents)
        self._before = np.frombuffer(tables, "<i8", steps, 12 * rules + 16 * documents)
        self._at = at + 64 + len(tables)

    def _symbols(self, start: int, stop: int) -> np.ndarray:
        """Symbols from ``start``, a multiple of ``STEP``, to before ``stop``."""
        n = stop - start
        out = np.frombuffer(self._file.read_at(2 * n, self._at + 2 * start), "<u2").astype(np.int64)
        for bit in range(16, self._bits):
            plane = self._at + 2 * self._n + (bit - 16) * ((self._n + 7) // 8)
            packed = np.frombuffer(self._file.read_at((n + 7) // 8, plane + start // 8), "u1")
            out |= np.unpackbits(packed, count=n).astype(np.int64) << bit
        return out

    def _expanded(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rules that ``symbols`` lead to, one after the other, and where each rule's begin."""
        needed = np.zeros(len(self._rules), bool)
        new = np.unique(symbols[symbols >= self.first]) - self.first
        while len(new):
            needed[new] = True
            below = np.unique(self._rules[new])
            below = below[below >= self.first] - self.first
            new = below[~needed[below]]
        rules = np.flatnonzero(needed)
        done: dict[int, bytes] = {}
        for rule, pair in zip((rules + self.first).tolist(), self._rules[rules].tolist()):
            done[rule] = b"".join([done[s] if s >= self.first else s.to_bytes(4, "little") for s in pair])
        starts = np.zeros(len(needed), np.int64)
        starts[rules] = np.cumsum(self._sizes[rules]) - self._sizes[rules]
        return np.frombuffer(b"".join(done.values()), "<u4"), starts

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from position ``start`` to before ``stop``, as unsigned 32-bit numbers."""
        stop = min(stop, int(self._before[-1]))
        if start >= stop:
            return np.empty(0, "<u4")
        i, j = np.searchsorted(self._before, start, "right") - 1, np.searchsorted(self._before, stop, "left")
        symbols = self._symbols(int(i) * STEP, min(int(j) * STEP, self._n))
        ends = self._before[i] + np.cumsum(_lengths(symbols, self.first, self._sizes))
        a, b = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
        skipped = start - (ends[a - 1] if a else self._before[i])
        symbols = symbols[a:b]
        lengths = _lengths(symbols, self.first, self._sizes)
        out = np.repeat(symbols, lengths)
        rule = out >= self.first
        within = np.arange(len(out)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        expanded, starts = self._expanded(symbols)
        out[rule] = expanded[starts[out[rule] - self.first] + within[rule]]
        return out[skipped : skipped + stop - start].astype("<u4")


def _lengths(symbols: np.ndarray, first: int, sizes: np.ndarray) -> np.ndarray:
    """How many ids each symbol stands for, given the ``sizes`` of the rules."""
    out = np.ones(len(symbols), np.int64)
    rule = symbols >= first
    out[rule] = sizes[symbols[rule] - first]
    return out


def shard_bytes(ids: np.ndarray, doc_ids: np.ndarray, lengths: np.ndarray) -> bytes:
    """The file content of one shard; ``lengths`` says how many ids each document has."""
    symbols, rules, first = compress(ids)
    bits = max(16, int(symbols.max(initial=0)).bit_length())
    sizes: list[int] = []
    for a, b in rules.tolist():
        sizes.append((sizes[a - first] if a >= first else 1) + (sizes[b - first] if b >= first else 1))
    ends = np.cumsum(_lengths(symbols, first, np.array(sizes, np.int64)))
    before = np.concatenate([[0], ends[STEP - 1 : -1 : STEP], ends[-1:]])
    head = np.array([_MARK, first, len(rules), len(symbols), len(doc_ids), bits, 0, 0], "<i8")
    planes = [np.packbits(((symbols >> bit) & 1).astype(np.uint8)).tobytes() for bit in range(16, bits)]
    return b"".join([
        head.tobytes(), rules.astype("<u4").tobytes(), np.array(sizes, "<u4").tobytes(),
        doc_ids.astype("<i8").tobytes(), lengths.astype("<i8").tobytes(), before.astype("<i8").tobytes(),
        (symbols & 0xFFFF).astype("<u2").tobytes(), *planes,
    ])


class WordEncoder(dict):
    """Ids of texts, word by word, each word form encoded once by the tokenizers library.

    Right for tokenizers that drop white space and treat upper case like lower case: there, neither
    a space nor the border between a letter and the punctuation at a word's end changes any id.
    Texts with special tokens, or with controls that only Python takes for spaces, are encoded whole.
    The dictionary holds the ids of the word forms met so far.
    """

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def _encode(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        core = word.rstrip(string.punctuation)
        if len(core) < len(word) and _LETTERS.fullmatch(core[-1:]):
            ids = self[core] + self[word[len(core) :]]
        elif not _LETTERS.fullmatch(word):
            lower = word.lower() if word.isascii() else word
            ids = self._encode(word) if lower == word else self[lower]
        elif not word.islower():
            ids = self[word.lower()]
        else:
            # One lower-case run of letters: only the vocabulary's merges are left to apply.
            spelled = word if word.isascii() else self._bytes.pre_tokenize_str(word)[0][0]
            ids = b"".join([t.id.to_bytes(4, "little") for t in self._model.tokenize(spelled)])
        if len(self) < _KNOWN_WORDS:
            self[word] = ids
        return ids

    def __call__(self, text: str) -> bytes:
        """Little-endian unsigned 32-bit ids of the text."""
        if any(c in text for c in _WHOLE):
            return self._encode(text)
        return b"".join(map(self.__getitem__, text.split()))


_LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
_WHOLE = ("<|", "\x1c", "\x1d", "\x1e", "\x1f")
_encoders: dict[str, WordEncoder] = {}


def _encoder(path: str) -> WordEncoder:
    """One encoder per Python process, so tasks share the word forms seen before."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def write_token_files(docs: DataFrame, tokenizer: str, folder: str) -> DataFrame:
    """Encode every text, end it with ``END_ID``, and write files of shards in ascending ``doc_id`` order.

    Returns one row per shard: its file, place and size in it, and how many ids lie before it.
    A null text counts as empty.  Rows that share an id stay in the order of their texts' hash.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(tokenizer)
        end = np.array([END_ID], "<u4").tobytes()
        part, before, at, rows = TaskContext.get().partitionId(), 0, 0, []
        waiting: list[tuple[int, bytes]] = []
        size, out, path = 0, None, f"{folder}/{uuid.uuid4().hex}.ids"

        def flush():
            nonlocal before, at, size, out
            out = out or create(path)
            ids = np.frombuffer(b"".join(b for _, b in waiting), "<u4")
            data = shard_bytes(ids, np.array([d for d, _ in waiting]), np.array([len(b) // 4 for _, b in waiting]))
            out.write(data)
            rows.append({"part": part, "path": path, "at": at, "bytes": len(data), "before": before, "ids": len(ids)})
            before, at, size = before + len(ids), at + len(data), 0
            waiting.clear()

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "") + end
                waiting.append((doc_id, ids))
                size += len(ids) // 4
                if size >= SHARD_IDS:
                    flush()
        if waiting:
            flush()
        if out:
            out.close()
            yield pa.RecordBatch.from_pylist(rows)

    shards = stored(
        docs.where("doc_id is not null")
        .select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange(tasks(docs), "doc_id")
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
        .mapInArrow(write, "part long, path string, at long, bytes long, before long, ids long"),
        "token-shards",
    )
    parts = shards.groupBy("part").agg(F.sum("ids").alias("ids"))
    parts = parts.select("part", (F.sum("ids").over(Window.orderBy("part")) - F.col("ids")).alias("part_start"))
    return shards.join(F.broadcast(parts), "part").select(
        "path", "at", "bytes", (F.col("part_start") + F.col("before")).alias("start")
    )


def read_token_files(shards: DataFrame) -> DataFrame:
    """Per document of the shards: the ids before it, its number of ids, and their CRC-32."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with open_file(row["path"]) as file:
                    shard = Shard(file, row["at"])
                    ends = np.cumsum(shard.lengths)
                    ids = shard.ids(0, int(ends[-1])).tobytes()
                starts = ends - shard.lengths
                sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": shard.doc_ids, "start": starts + row["start"], "n_tokens": shard.lengths,
                    "ids_crc32": pa.array(sums, pa.int64()),
                })

    return shards.repartition(tasks(shards), "path", "at").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def token_file_round_trip(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Write all documents' ids to files in shared storage and describe what the files hold."""
    return read_token_files(write_token_files(docs, tokenizer, new_work_dir(docs.sparkSession, "token-ids")))
