"""Near-duplicate groups from SimHash fingerprints.

Fingerprints are cut into blocks.  Two fingerprints within the radius differ
in at most that many blocks, so they agree in all the others; every choice of
agreeing blocks is a join key, and the Hamming distance decides.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm.batches import map_texts
from granary.llm.components import connected_components
from granary.session import fresh_path, shared_root

HASH_SEED = 42
# Fingerprints that one task compares directly; larger blocks go through midpoints.
DIRECT_LIMIT = 16_384
_CHUNK = 1 << 16


def simhash(text: str | None, shingle_words: int = 4) -> int:
    """64-bit SimHash of the word shingles of a text; 0 without words.

    A bit is 1 if more than half of the shingle hashes have it.  Only A-Z are
    lower-cased and only ASCII white space separates words.
    """
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    spans = list(zip(starts[: len(words) - width + 1].tolist(), ends[width - 1:].tolist()))
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(spans), _CHUNK):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED)
                           for a, b in spans[at: at + _CHUNK]], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return sum(1 << i for i in np.flatnonzero(2 * ones > len(spans)).tolist())


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def agreement_masks(radius: int, agreeing: int = 3) -> list[int]:
    """Bit masks such that any pair within ``radius`` agrees under at least one."""
    edges = np.linspace(0, 64, radius + agreeing + 1).astype(int).tolist()
    blocks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(blocks, agreeing)]


def linking_tree(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Edges that connect exactly what links within ``radius`` connect."""
    edges, left = [], np.unique(values)
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            node = reached.pop()
            near = np.bitwise_count((left ^ node).view(np.uint64)) <= radius
            edges.extend((int(node), int(other)) for other in left[near])
            reached.extend(left[near])
            left = left[~near]
    return edges


def _block_edges(keyed: DataFrame, radius: int) -> DataFrame:
    blocks = (keyed.groupBy("mask", "part").agg(F.collect_list("fp").alias("fps"))
              .filter(F.size("fps") > 1).select("fps"))

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [edge for fps in batch.column(0)
                     for edge in linking_tree(fps.values.to_numpy(), radius)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([e[i] for e in edges], pa.int64()) for i in (0, 1)], ["a", "b"])

    return blocks.mapInArrow(link, "a long, b long")


def _midpoint_edges(fps: DataFrame, radius: int) -> DataFrame:
    """Links through shared midpoints: a pair within ``radius`` has one half-way.

    Each fingerprint yields all values up to half the radius away (rounded
    up), so the work grows with the fingerprints and not with their pairs.
    A midpoint's group is bounded by the number of values around it.
    """
    reach = (radius + 1) // 2
    flips = np.array([_signed(sum(1 << bit for bit in bits)) for n in range(reach + 1)
                      for bits in combinations(range(64), n)], dtype=np.int64)

    def spread(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            for at in range(0, len(values), 256):
                some = values[at: at + 256]
                yield pa.RecordBatch.from_arrays(
                    [pa.array((some[:, None] ^ flips).ravel()),
                     pa.array(np.repeat(some, len(flips)))], ["middle", "fp"])

    groups = (fps.mapInArrow(spread, "middle long, fp long").groupBy("middle")
              .agg(F.collect_list("fp").alias("fps")).filter(F.size("fps") > 1))

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = {edge for group in batch.column(0)
                     for edge in linking_tree(group.values.to_numpy(), radius)}
            yield pa.RecordBatch.from_arrays(
                [pa.array([e[i] for e in edges], pa.int64()) for i in (0, 1)], ["a", "b"])

    return groups.select("fps").mapInArrow(link, "a long, b long").distinct()


def fingerprint_edges(fps: DataFrame, radius: int, direct_limit: int = DIRECT_LIMIT) -> DataFrame:
    """Edges ``(a, b)`` connecting all distinct fingerprints linked within ``radius``."""
    masks = F.array(*[F.struct(F.lit(i).cast("short").alias("mask"),
                               F.col("fp").bitwiseAND(F.lit(_signed(m))).alias("part"))
                      for i, m in enumerate(agreement_masks(radius))])
    keyed = fps.select("fp", F.inline(masks))
    crowded = (keyed.groupBy("mask", "part").count().filter(F.col("count") > direct_limit)
               .select("mask", "part").checkpoint())
    direct = _block_edges(keyed.join(crowded, ["mask", "part"], "left_anti"), radius)
    if crowded.isEmpty():
        return direct
    return direct.unionByName(_midpoint_edges(
        keyed.join(crowded, ["mask", "part"], "left_semi").select("fp").distinct(), radius))


def simhash_components(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """Each row's fingerprint and the smallest ``doc_id`` of its near-duplicate group.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, one row per input row.  NULL, empty and blank texts share
    fingerprint zero.  A NULL ``doc_id`` never names a group unless the group
    has no other; other columns are ignored.
    """
    spark = docs.sparkSession
    shared_root(spark)
    path = fresh_path(spark, "simhash")
    map_texts(docs, lambda: lambda text: (_signed(simhash(text, shingle_words)),),
              [("fp", pa.int64(), "long")]).write.parquet(path)
    marked = spark.read.parquet(path)
    firsts = marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")).checkpoint()
    roots = connected_components(fingerprint_edges(firsts.select("fp"), radius))
    rooted = firsts.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "root", F.coalesce("root", "fp"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(smallest, "root").select("fp", "component_id")
    return marked.join(groups, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the documents table: 4-word shingles, at most 4 differing bits."""
    return simhash_components(spark.read.parquet(f"{root}/documents.parquet"))
