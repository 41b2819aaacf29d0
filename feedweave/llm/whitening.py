"""Whiten embeddings by Golub-Kahan-Lanczos bidiagonalisation of the centred vectors.

Let X be the matrix of all distinct vectors less their mean, one a row.  Starting from a random
direction v, each step multiplies X by v, takes out what earlier steps already cover, which gives
u, and multiplies the transpose of X by u, which gives the next v.  In the bases of all u and v,
X is a small matrix with two diagonals, whose singular values and vectors lead to the components
and deviations of the vectors.

The long vectors u never exist as a whole: each is X times a short vector, so tasks work out their
part of it anew.  That way one read of the vectors does both products and the full
reorthogonalisation, and only sums as long as a vector return.  There are at most as many steps as
dimensions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedweave.llm.storage import stored

#: Entries of all vectors in one block.
BLOCK_ENTRIES = 1 << 18
#: Below this share of the largest, a length counts as zero.
TINY = 1e-13
#: Exact sums beyond this do not fit the type LONG.
_LONG = float(1 << 62)
ADDED = {
    "n": "long",
    "deviation": "long",
    "whitened": "array<double>",
    "explained": "array<double>",
    "identity_error": "double",
}


def whole_vectors(rows: DataFrame, vector: str, scale: int) -> DataFrame:
    """Each ``row`` with its vector as whole numbers ``x``: entries times ``scale``, rounded down.

    Rows whose vector is null, or holds a null or non-finite entry, are left out.
    """
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(c))
    return rows.where(F.col(vector).isNotNull() & finite).select(
        F.struct("*").alias("row"), F.transform(vector, lambda c: F.floor(c.cast("double") * scale).cast("long")).alias("x")
    )


def _filled(x: Column, dims: int) -> Column:
    return F.when(F.size(x) == dims, x).otherwise(F.slice(F.concat(x, F.array_repeat(F.lit(0).cast("long"), dims)), 1, dims))


def _fit_blocks(vectors: DataFrame, dims: int) -> DataFrame:
    """Each distinct vector once, many packed together in a row."""
    most = max(1, BLOCK_ENTRIES // dims)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), most):
                values = batch.column(0).slice(start, most).flatten().to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_pydict({"x": pa.array([values.astype(np.int64).tobytes()], pa.binary())})

    return stored(vectors.select("x").distinct().mapInArrow(pack, "x binary"), "distinct-vectors")


def _sums(blocks: DataFrame, dims: int, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """Sum of the short arrays that ``part`` makes of each block's vectors."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for data in batch.column(0):
                some = part(np.frombuffer(data.as_buffer(), np.int64).reshape(-1, dims))
                total = some if total is None else total + some
        if total is not None:
            yield pa.RecordBatch.from_pydict({"at": np.arange(len(total), dtype=np.int32), "value": total})

    sums = blocks.mapInArrow(add, f"at int, value {kind}").groupBy("at").agg(F.sum("value").alias("value")).collect()
    return np.array([r["value"] for r in sorted(sums, key=lambda r: r["at"])])


def _apart(basis: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """What is left of ``vector`` at right angles to the columns of ``basis``."""
    for _ in range(3):
        vector = vector - basis @ (basis.T @ vector)
    return vector


def principal_components(blocks: DataFrame, mean: np.ndarray, energy: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``count`` unit components, as columns, and the squared lengths of the data along them.

    ``energy`` is the squared length of all centred vectors together.  Where a direction leads
    nowhere new, a random one takes its place, so components of equal length are all found.
    """
    dims, tiny = len(mean), TINY * np.sqrt(energy)
    chance = np.random.default_rng(dims)
    right = np.empty((dims, 0))  # the directions v
    short = np.empty((dims, 0))  # X times a column of it is a direction u
    back = np.empty((dims, 0))  # the transpose of X times each u
    small = np.zeros((dims, dims))
    rest, beta = np.zeros(dims), 0.0
    for k in range(dims):
        if beta <= tiny:
            rest, beta = _apart(right, chance.normal(size=dims)), 0.0
        v = rest / np.linalg.norm(rest)

        def products(x: np.ndarray, v=v, beta=beta, short=short) -> np.ndarray:
            rows = x - mean
            earlier = rows @ short
            u = rows @ v - (beta * earlier[:, -1] if short.shape[1] else 0.0)
            return np.concatenate([[u @ u], earlier.T @ u, rows.T @ u])

        sums = _sums(blocks, dims, products)
        overlap, onto = sums[1 : k + 1], sums[k + 1 :]
        alpha = float(np.sqrt(max(sums[0] - overlap @ overlap, 0.0)))
        new, turned = v - short @ overlap, onto - back @ overlap
        if k:
            small[k - 1, k] = beta
            new = new - beta * short[:, -1]
        if alpha <= tiny:
            alpha, new, turned = 0.0, np.zeros(dims), np.zeros(dims)
        else:
            new, turned = new / alpha, turned / alpha
        small[k, k] = alpha
        right, short, back = (np.column_stack(m) for m in ((right, v), (short, new), (back, turned)))
        rest = _apart(right, turned)
        beta = float(np.linalg.norm(rest))
        left, lengths, _ = np.linalg.svd(small[: k + 1, : k + 1])
        settled = k + 1 >= count and beta * np.abs(left[-1, :count]).max() <= TINY * lengths[0]
        if settled and energy - (lengths**2).sum() <= lengths[count - 1] ** 2:
            break
    used = right.shape[1]
    _, lengths, turned = np.linalg.svd(small[:used, :used])
    keep = np.flatnonzero(lengths[:count] > 1e-7 * lengths[0])
    return right @ turned[keep].T, lengths[keep] ** 2


def whiten(rows: DataFrame, vector: str = "embedding", count: int = 4, scale: int = 256) -> DataFrame:
    """``rows`` with their place along each of the ``count`` main components, in units of its deviation.

    Components come from each distinct vector once, in whole numbers ``x`` (see
    :func:`whole_vectors`), so copies do not weigh more.  Added to the rows that have a usable
    vector: ``n`` distinct vectors, ``deviation`` (n times the distance to the mean, squared, exact;
    null where that exceeds a LONG), ``whitened`` and ``explained`` (a component's share of the
    variance), one entry per component, and ``identity_error``, how far the covariance of the
    whitened distinct vectors is from the identity.

    Shorter vectors are filled up with zeros.  Directions without variance are not components, so
    there are fewer of them among few distinct vectors, and none for a single one.  Columns of
    ``rows`` that have the name of an added one are replaced.
    """
    found = whole_vectors(rows, vector, scale)
    dims = found.agg(F.max(F.size("x"))).first()[0] or 0
    kept = [F.col(f"row.{c}") for c in rows.columns if c not in ADDED]
    if not dims:
        return found.select(*kept, *[F.lit(None).cast(kind).alias(c) for c, kind in ADDED.items()])
    found = found.withColumn("x", _filled(F.col("x"), dims))
    blocks = _fit_blocks(found, dims)
    totals = _sums(blocks, dims, lambda x: np.append(x.sum(axis=0), len(x)), "long")
    sums, n = totals[:-1].astype(np.int64), int(totals[-1])
    mean = sums / n
    energy = float(_sums(blocks, dims, lambda x: np.array([np.square(x - mean).sum()]))[0])
    components, lengths = principal_components(blocks, mean, energy, count) if energy else (np.empty((dims, 0)), np.empty(0))
    along = components / np.sqrt(lengths / n)
    k = len(lengths)
    error = 0.0
    if k:
        covariance = _sums(blocks, dims, lambda x: (((x - mean) @ along).T @ ((x - mean) @ along)).ravel()) / n
        error = float(np.abs(covariance.reshape(k, k) - np.eye(k)).max())

    @F.arrow_udf("struct<deviation: long, whitened: array<double>>")
    def place(x: pa.Array) -> pa.Array:
        values = x.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, dims)
        fits = np.square(n * values.astype(float) - sums).sum(axis=1) < _LONG
        exact = np.square(np.where(fits[:, None], n * values - sums, 0)).sum(axis=1)
        white = ((values - mean) @ along).ravel()
        return pa.StructArray.from_arrays(
            [
                pa.array(exact, pa.int64(), mask=~fits),
                pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * k, pa.int32()), pa.array(white, pa.float64())),
            ],
            ["deviation", "whitened"],
        )

    return found.select("row", place("x").alias("placed")).select(
        *kept,
        F.lit(n).cast("long").alias("n"),
        "placed.deviation",
        "placed.whitened",
        F.lit((lengths / energy).tolist() if k else []).cast("array<double>").alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whitened_entries(rows: DataFrame, count: int = 4) -> DataFrame:
    """One row per vector and component: ``component`` from 1, with its ``whitened`` and ``explained`` values."""
    placed = whiten(rows.select("vec_id", "embedding"), "embedding", count)
    return placed.select(
        "vec_id", "n", "deviation", "identity_error", F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "c")
    ).select(
        "vec_id",
        (F.col("at") + 1).cast("int").alias("component"),
        "n",
        "deviation",
        F.col("c.whitened").alias("whitened"),
        F.col("c.explained").alias("explained"),
        "identity_error",
    )
