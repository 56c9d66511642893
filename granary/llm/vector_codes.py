"""Compresses vectors to short codes: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are refined in rounds.  A part's entry is only searched again when
another one may have come nearer: the distance to the second nearest entry,
less the way that entries have really moved since it was measured, bounds all
others from below.  The net way between two rounds is never longer than the
sum of the steps between them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.session import fresh_path, shared_root
from granary.sources.tables import broadcast_if_small

# Vector components are fixed-point numbers with this many steps to one.
STEPS = 256
# Products of numbers below the first limit are exact as doubles; larger components count as the second one.
_EXACT, _LARGEST = 1 << 20, 1 << 27


def _distances(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of all rows to all entries, exact."""
    kind = np.float64 if max(np.abs(x).max(initial=0), np.abs(entries).max(initial=0)) < _EXACT else np.int64
    x, entries = x.astype(kind), entries.astype(kind)
    return ((x * x).sum(1)[:, None] - 2 * (x @ entries.T) + (entries * entries).sum(1)).astype(np.int64)


def _net_moves(history: list[np.ndarray], part: int) -> np.ndarray:
    """How far any entry but the given one has moved from each round to now, by round and entry."""
    moved = np.array([np.sqrt(((history[-1][part] - old[part]).astype(float) ** 2).sum(1)) for old in history])
    others = np.repeat(moved.max(1)[:, None], moved.shape[1], axis=1)
    farthest = moved.argmax(1)
    rest = moved.copy()
    rest[np.arange(len(moved)), farthest] = 0.0
    others[np.arange(len(moved)), farthest] = rest.max(1)
    return others


def assign_parts(vectors: np.ndarray, history: list[np.ndarray], codes: np.ndarray, rounds: np.ndarray,
                 bounds: np.ndarray) -> tuple[np.ndarray, int]:
    """Update each part's nearest entry, the bound on all others and the bound's round, in place.

    ``vectors`` has the shape (rows, parts, width), each codebook of ``history``
    (parts, entries, width).  Returns the squared error of every row and how
    many parts were searched anew.  Equally near entries go to the lower number.
    """
    error, searched = np.zeros(len(vectors), dtype=np.int64), 0
    for part in range(vectors.shape[1]):
        x, entries = vectors[:, part].astype(np.int64), history[-1][part]
        held = ((x - entries[codes[:, part]]) ** 2).sum(1)
        moved = _net_moves(history, part)[rounds[:, part], codes[:, part]]
        # The last term covers rounding.
        safe = bounds[:, part] - moved - 1e-9 * (bounds[:, part] + moved)
        again = np.flatnonzero(np.sqrt(held.astype(float)) >= safe)
        if len(again):
            near = _distances(x[again], entries)
            best, rows = near.argmin(1), np.arange(len(again))
            held[again] = near[rows, best]
            near[rows, best] = np.iinfo(np.int64).max
            codes[again, part], rounds[again, part] = best, len(history) - 1
            bounds[again, part] = np.sqrt(near.min(1).astype(float))
            searched += len(again)
        error += held
    return error, searched


def _matrix(column: pa.Array, kind: type, *shape: int) -> np.ndarray:
    if pa.types.is_binary(column.type):
        return np.frombuffer(b"".join(column.to_pylist()), dtype=kind).reshape(len(column), *shape).copy()
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), *shape)


def _assigned(state: DataFrame, history: list[np.ndarray]) -> DataFrame:
    parts, _, width = history[-1].shape

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            old = dict(zip(batch.schema.names, batch.columns))
            codes, rounds = (_matrix(old[name], np.uint8, parts) for name in ("codes", "rounds"))
            bounds = _matrix(old["bounds"], np.float64, parts)
            error, _ = assign_parts(_matrix(old["vector"], np.int64, parts, width), history, codes, rounds, bounds)
            ends = pa.array(np.arange(0, len(bounds) * parts + 1, parts, dtype=np.int32))
            new = {"codes": pa.array([c.tobytes() for c in codes], pa.binary()),
                   "rounds": pa.array([r.tobytes() for r in rounds], pa.binary()),
                   "bounds": pa.ListArray.from_arrays(ends, pa.array(bounds.ravel())), "error": pa.array(error)}
            yield pa.RecordBatch.from_arrays([new.get(name, column) for name, column in old.items()], batch.schema.names)
    return state.mapInArrow(run, state.schema)


def _refined(state: DataFrame, book: np.ndarray) -> np.ndarray:
    """Each entry replaced by the mean of its parts, rounded down; unused entries stay."""
    parts, entries, width = book.shape

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(book.shape, dtype=np.int64), np.zeros((parts, entries), dtype=np.int64)
        for batch in batches:
            codes, vectors = _matrix(batch.column(0), np.uint8, parts), _matrix(batch.column(1), np.int64, parts, width)
            for part in range(parts):
                np.add.at(sums[part], codes[:, part], vectors[:, part])
                counts[part] += np.bincount(codes[:, part], minlength=entries)
        places = np.arange(sums.size)
        yield pa.RecordBatch.from_arrays(
            [pa.array(places), pa.array(sums.ravel()), pa.array(np.repeat(counts.ravel(), width))], ["place", "total", "n"])

    # One row per codebook component reaches the driver, however many vectors there are.
    totals = (state.select("codes", "vector").mapInArrow(run, "place long, total long, n long")
              .groupBy("place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).filter("n > 0").collect())
    new = book.copy().ravel()
    for row in totals:
        new[row["place"]] = row["total"] // row["n"]
    return new.reshape(book.shape)


def _fixed_point(vectors: DataFrame, vector: str, parts: int) -> DataFrame:
    """The usable rows, with components as whole numbers and vectors filled up to equal parts."""
    usable = vectors.filter(F.col(vector).isNotNull() & F.forall(vector, lambda x: F.coalesce(
        F.abs(x) < F.lit(float("inf")), F.lit(False))))
    longest = usable.agg(F.max(F.size(vector))).first()[0] or 0
    length = parts * max(1, -(-longest // parts))
    whole = F.transform(vector, lambda x: F.greatest(F.lit(-_LARGEST), F.least(
        F.lit(_LARGEST), F.floor(x.cast("double") * STEPS))).cast("int"))
    return usable.withColumn("vector", F.concat(whole, F.array_repeat(F.lit(0), F.lit(length) - F.size(vector))))


def compress_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                     parts: int = 16, entries: int = 64, rounds: int = 2) -> DataFrame:
    """``key``, ``code``, ``error``, ``label_error`` and ``codebooks_sha256`` of every usable vector.

    ``code`` has two hexadecimal digits per part.  ``error`` is the squared
    distance between the vector and its code, ``label_error`` its sum over
    all vectors with an equal label.  Codebooks start from the vectors with the
    smallest keys, so repeated runs agree.

    NULL vectors and those with NULL or non-finite components are left out.
    Shorter vectors count as filled up with zeros, components beyond half a
    million as half a million.  Repeated rows and keys stay; NULL labels form one
    group.  An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    shared_root(spark)
    if not 1 <= entries <= 256:
        raise ValueError("a part's code has one byte: 1 to 256 entries")
    state = _fixed_point(vectors, vector, parts).select(
        F.col(key).alias("key"), F.col(label).alias("label"), "vector",
        F.lit(bytearray(parts)).alias("codes"), F.lit(bytearray(parts)).alias("rounds"),
        F.array_repeat(F.lit(0.0), parts).alias("bounds"), F.lit(0).cast("long").alias("error"))
    first = state.select("key", "vector").orderBy(F.col("key").asc_nulls_last(), "vector").limit(entries).collect()
    book = np.array([row["vector"] for row in first], dtype=np.int64).reshape(len(first), parts, -1 if first else 1)
    history = [book.transpose(1, 0, 2)]
    for number in range(rounds + 1 if first else 0):
        path = fresh_path(spark, "vector_codes", str(number))
        _assigned(state, history).write.parquet(path)
        state = spark.read.parquet(path)
        if number < rounds:
            history.append(_refined(state, history[-1]))
    digest = hashlib.sha256(",".join(map(str, history[-1].ravel().tolist())).encode()).hexdigest()
    errors = state.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return state.join(broadcast_if_small(errors), F.col("label").eqNullSafe(F.col("same"))).select(
        F.col("key").alias(key), F.lower(F.hex("codes")).alias("code"), "error", "label_error",
        F.lit(digest).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes of the embeddings table: 16 parts, 64 entries each, two rounds."""
    return compress_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
