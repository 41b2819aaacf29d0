"""Secrets in texts: fixed patterns, and values that would be hard to guess.

Patterns find assigned credentials, access keys and long hex strings.  On top of them, every
value that stands where a credential would is rated by the least number of guesses that finds
it: the cheapest way to split it into common words, dates, repeats, keyboard walks and
characters tried one by one.  Placeholders such as ``password123`` are cheap; keys are not.

What a word costs depends on how many documents use it, so ``password: required`` is no secret
where people write "required".  Values of credentials are left out of the count, and so are words
of a single document: a password does not become a common word by being copied with its text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedweave.llm.storage import stored

#: Kinds of spans in the order in which they are listed at equal starts.
KINDS = ("assign", "access", "hex", "guess")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: Words before a colon or equals sign that announce a credential, and the value after it.
_CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|api[_-]?key|access[_-]?key|private[_-]?key)"""
    r"""["']?[ \t]*[:=][ \t]*(?:"([^"\s]+)"|'([^'\s]+)'|([^\s"',;<>]+))""",
    re.ASCII | re.IGNORECASE,
)
#: Guesses, as a power of two, from which a value counts as a secret: about 10 billion.
HARD_TO_GUESS = 33.0
#: Letters in the longest word that is counted; longer runs are texts without spaces.
_LONGEST = 40
#: Frequent passwords and words in them, the most frequent first, then what forms and programs put in their place.
COMMON_WORDS = (
    "password 123456 qwerty admin letmein welcome secret changeme example test user login master hello monkey "
    "dragon love sunshine princess football baseball shadow superman iloveyou trustno1 abc123 default guest root "
    "pass token key api access private public null none true false your here placeholder sample demo dummy "
    "redacted hidden insert replace change my the and for with this that from value string "
    "required optional undefined unknown empty invalid missing disabled enabled expired"
).split()
_WORD = re.compile(r"[^\W_]+")
_KEY_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
#: Dates and the base-2 logarithm of how many there are in 120 years.
_DATES = (
    (re.compile(r"(?:19|20)\d\d"), math.log2(120)),
    (re.compile(r"(?:19|20)\d\d([-/.]?)[01]\d\1[0-3]\d"), math.log2(120 * 365)),
    (re.compile(r"[0-3]?\d([-/.])[01]?\d\1\d\d"), math.log2(120 * 365)),
    (re.compile(r"[0-3]?\d([-/.])[01]?\d\1(?:19|20)\d\d"), math.log2(120 * 365)),
)
_SHAPES = str.maketrans("@4301!5$7", "aaeoiisst")
_KEYS = {key: (row, place) for row, keys in enumerate(_KEY_ROWS) for place, key in enumerate(keys)}
#: Base-2 logarithm of each common word's rank, from 2 on.
_COMMON = {word: math.log2(rank) for rank, word in reversed(list(enumerate(COMMON_WORDS, 2)))}


def _bits(char: str) -> float:
    """Cost of trying one more character of this kind."""
    if char.isdigit():
        return math.log2(10)
    if char.isascii() and char.isalpha():
        return math.log2(26)
    return math.log2(33) if char.isascii() else 8.0


def _walk_ends(value: str, start: int) -> Iterator[int]:
    """Ends of runs of four or more characters from ``start`` that lie side by side on one row of keys."""
    direction, end = 0, start + 1
    while end < len(value):
        a, b = _KEYS.get(value[end - 1]), _KEYS.get(value[end])
        step = b[1] - a[1] if a and b and a[0] == b[0] else 0
        if abs(step) != 1 or (direction and step != direction):
            return
        direction, end = step, end + 1
        if end - start >= 4:
            yield end


def _segments(value: str, lower: str, plain: str, start: int, words: Callable[[str], float | None]) -> Iterator[tuple[int, float]]:
    """Words, dates and keyboard walks that begin at ``start``: their ends and costs."""
    for text, extra in {plain: 2.0, lower: 0.0}.items():
        for end in range(start + 2, min(start + _LONGEST, len(value)) + 1):
            bits = words(text[start:end])
            if bits is not None:
                yield end, bits + extra + (0.0 if value[start:end] == lower[start:end] else 2.0)
    for pattern, bits in _DATES:
        if m := pattern.match(value, start):
            yield m.end(), bits
    for end in _walk_ends(lower, start):
        yield end, math.log2(47 * 2 * (end - start))


def guess_bits(value: str, words: Callable[[str], float | None] = _COMMON.get, limit: float = math.inf) -> float:
    """Base-2 logarithm of the least number of guesses that finds ``value``; exact below ``limit``.

    ``best[i]`` is the least cost of the first ``i`` characters.  From there on, one more character
    is tried, or a known segment follows.  A repeat costs its unit and the choice of how often it
    stands there, up to as often as fits the value.  ``words`` gives the cost of a word, or None.
    Long values end the search early, once no beginning costs less than ``limit``.
    """
    n = len(value)
    lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in value)
    plain = lower.translate(_SHAPES)
    tried = [0.0]
    for char in value:
        tried.append(tried[-1] + _bits(char))
    longest = int(min(n // 2, limit / _bits("0")))
    #: For each length of a unit: characters in a row that equal those one unit before, and the
    #: least cost of what stands before a repeat that ends at each of the last places.
    equal = [0] * (longest + 1)
    before = [[math.inf] * size for size in range(longest + 1)]
    best = [0.0] + [math.inf] * n
    reached = 0
    for at in range(n + 1):
        for size in range(1, min(longest, at - 1) + 1):
            equal[size] = equal[size] + 1 if value[at - 1] == value[at - 1 - size] else 0
            if equal[size] >= size:
                least = before[size][at % size] = min(before[size][at % size], best[at - 2 * size])
                best[at] = min(best[at], least + tried[at] - tried[at - size] + math.log2(n // size) + 1)
            else:
                before[size][at % size] = math.inf
        if best[at] < limit:
            reached = max(reached, at)
        elif at > reached + 2 * longest:
            return math.inf
        if at < n and best[at] < limit:
            best[at + 1] = min(best[at + 1], best[at] + tried[at + 1] - tried[at])
            for end, bits in _segments(value, lower, plain, at, words):
                best[end] = min(best[end], best[at] + bits + 1)
                if best[end] < limit:
                    reached = max(reached, end)
    return best[n]


def possible_words(value: str) -> set[str]:
    """Parts of a value that could make it easy to guess if documents used them as words."""
    found = set()

    def cost(part: str) -> float | None:
        if part.isalpha():
            found.add(part)
            return 1.0
        return _COMMON.get(part)

    guess_bits(value, cost, HARD_TO_GUESS)
    return found


def _pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, place in ``KINDS`` and end of all that the fixed patterns find."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def _values(text: str) -> list[tuple[int, int, str]]:
    """Start, end and text of all values that stand where a credential would."""
    return [(*m.span(m.lastindex), m[m.lastindex]) for m in _CONTEXT.finditer(text)]


def find_secrets(text: str | None, words: Callable[[str], float | None] = _COMMON.get) -> list[tuple[int, int, str]]:
    """All spans as (start, end, kind), ends exclusive, in code points; a null text has none."""
    found = _pattern_spans(text or "")
    found += [(a, 3, b) for a, b, value in _values(text or "") if guess_bits(value, words, HARD_TO_GUESS) >= HARD_TO_GUESS]
    return [(start, end, KINDS[kind]) for start, kind, end in sorted(found)]


def _words(text: str) -> set[str]:
    """Different words of a text, without credentials."""
    return {w for w in _WORD.findall(_CONTEXT.sub(" ", text).lower()) if 2 <= len(w) <= _LONGEST and w.isalpha()}


def word_costs(docs: DataFrame) -> DataFrame:
    """Every ``word`` that two or more documents use, and its cost ``bits``.

    A word's rank is taken as the most frequent word's count divided by its own, as Zipf's law has it.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(_words(text.as_py()))
                if len(found) > 1 << 18:
                    yield pa.RecordBatch.from_arrays([pa.array(found.keys()), pa.array(found.values())], ["word", "n"])
                    found.clear()
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(found.keys()), pa.array(found.values())], ["word", "n"])

    counts = docs.where(F.col("text").isNotNull()).select("text").mapInArrow(count, "word string, n long")
    counts = stored(counts.groupBy("word").agg(F.sum("n").alias("n")).where("n > 1"), "words")
    most = counts.agg(F.max("n")).first()[0]
    return counts.select("word", F.log2(1 + F.lit(most) / F.col("n")).alias("bits"))


_FOUND = "spans array<struct<start: long, kind: int, end: long>>, values array<struct<start: long, end: long, value: string>>"


def _scan(texts: pa.Array) -> pa.Array:
    span = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())])
    value = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("value", pa.string())])
    rows = []
    for text in texts:
        text = text.as_py() or ""
        rows.append({
            "spans": [dict(zip(("start", "kind", "end"), s)) for s in _pattern_spans(text)],
            "values": [dict(zip(("start", "end", "value"), v)) for v in _values(text)],
        })
    return pa.array(rows, pa.struct([("spans", pa.list_(span)), ("values", pa.list_(value))]))


def _parts(values: pa.Array) -> pa.Array:
    return pa.array([list(possible_words(v.as_py())) for v in values], pa.list_(pa.string()))


def _hard(values: pa.Array, known: pa.Array) -> pa.Array:
    out = []
    for value, words in zip(values, known):
        bits = {w["word"]: w["bits"] for w in words.as_py() or ()}
        bits |= {word: min(cost, bits.get(word, cost)) for word, cost in _COMMON.items()}
        out.append(guess_bits(value.as_py(), bits.get, HARD_TO_GUESS) >= HARD_TO_GUESS)
    return pa.array(out, pa.bool_())


def _hard_values(values: DataFrame, words: DataFrame) -> DataFrame:
    """Those of the different ``value`` rows that are hard to guess, given what words cost."""
    parts = values.select("value", F.explode(F.arrow_udf(_parts, "array<string>")("value")).alias("word"))
    known = parts.join(words, "word").groupBy("value").agg(F.collect_list(F.struct("word", "bits")).alias("known"))
    return values.join(known, "value", "left").where(F.arrow_udf(_hard, "boolean")("value", "known")).select("value")


def _listed(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Every document's counts per kind, digest of the fixed patterns' spans, and all ``spans`` as text.

    Rows without text have no spans.  Repeated rows are each returned.  Only values that stand where
    a credential would, and their parts, are looked up among the words of all documents.
    """
    found = docs.select("doc_id", F.arrow_udf(_scan, _FOUND)("text").alias("found")).select("doc_id", "found.*")
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "secrets")
    values = found.select("row", F.inline("values"))
    hard = _hard_values(values.select("value").distinct(), word_costs(docs))
    guesses = values.join(hard, "value").groupBy("row").agg(
        F.collect_list(F.struct("start", F.lit(KINDS.index("guess")).alias("kind"), "end")).alias("guesses")
    )
    both = F.when(F.col("guesses").isNull(), F.col("spans")).otherwise(F.array_sort(F.concat("spans", "guesses")))
    counts = [_count(F.col("both"), kind).alias(f"n_{kind}") for kind in KINDS]
    return found.join(guesses, "row", "left").withColumn("both", both).select(
        "doc_id", *counts[:3], F.sha2(_listed(F.col("spans")), 256).alias("base_sha256"), _listed(F.col("both")).alias("spans"), counts[3]
    )
