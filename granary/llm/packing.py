"""Best-fit packing of documents into training sequences, with conflicts.

A sequence never holds two documents of one source or of one duplicate
cluster.  Documents are packed longest first into the fullest sequence that
has room and no conflict.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.session import fresh_path, shared_root


def best_fit(lengths: list[int], sources: list, clusters: list, capacity: int) -> tuple[list[int], list[int]]:
    """Bin and start offset of each item, taken in the given order.

    Open bins are ordered by room left.  The search starts at the tightest
    bin that fits and moves on until the bin's bitmaps show no conflict.
    """
    source_bits = {s: 1 << i for i, s in enumerate(dict.fromkeys(sources))}
    seen, repeated = set(), {}
    for cluster in clusters:
        if cluster in seen:
            repeated.setdefault(cluster, 1 << len(repeated))
        seen.add(cluster)
    room: list[tuple[int, int]] = []
    held: list[list[int]] = []
    bins, starts = [], []
    for length, source, cluster in zip(lengths, sources, clusters):
        s_bit, c_bit = source_bits[source], repeated.get(cluster, 0)
        for at in range(bisect_left(room, (length, -1)), len(room)):
            left, target = room[at]
            if not held[target][0] & s_bit and not held[target][1] & c_bit:
                del room[at]
                break
        else:
            left, target = capacity, len(held)
            held.append([0, 0])
        held[target][0] |= s_bit
        held[target][1] |= c_bit
        bins.append(target)
        starts.append(capacity - left)
        if left > length:
            insort(room, (left - length, target))
    return bins, starts


def pack(docs: DataFrame, length: str, source: str = "source", cluster: str = "cluster",
         capacity: int = 2048, shard_bins: int = 1024, shard_parts: int = 8192) -> DataFrame:
    """``doc_id, piece, shard, bin, start, length`` of every document part.

    Documents above ``capacity`` are cut into full sequences and a rest.
    Parts are dealt by hash into shards of about ``shard_bins`` full sequences
    and at most about ``shard_parts`` parts, packed independently.  So the search
    for a place stays short, also among many short documents of one source.  Documents without words have one row with NULL ``bin``.  NULL
    sources and clusters conflict with nothing.
    """
    rows = docs.select("doc_id", F.coalesce(F.col(length), F.lit(0)).cast("long").alias("total"),
                       F.col(source).cast("string").alias("source"), F.col(cluster).cast("string").alias("cluster"))
    spark = docs.sparkSession
    shared_root(spark)
    path = fresh_path(spark, "packing")
    rows.write.parquet(path)
    # Numbers of stored rows do not change, and tell copies of a row apart.
    rows = spark.read.parquet(path).withColumn("row", F.monotonically_increasing_id())
    words, count = rows.agg(F.sum("total"), F.sum(F.greatest(F.lit(1), F.ceil(F.col("total") / capacity)))).first()
    shards = max(1, -(-(words or 0) // (capacity * shard_bins)), -(-(count or 0) // shard_parts))
    last = F.greatest(F.lit(0), F.ceil(F.col("total") / capacity) - 1)
    parts = (rows.select("*", F.explode(F.sequence(F.lit(0).cast("long"), last.cast("long"))).alias("piece"))
             .withColumn("length", F.least(F.lit(capacity), F.col("total") - F.col("piece") * capacity))
             .withColumn("shard", F.pmod(F.xxhash64("row", "piece"), F.lit(shards))))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece long, shard long, bin long, start long, length long"

    def pack_shard(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], kind="stable")
        free = [("row", i) for i in range(len(pdf))]
        bins, starts = best_fit(pdf["length"].tolist(),
                                [f if s is None else s for s, f in zip(pdf["source"], free)],
                                [f if c is None else c for c, f in zip(pdf["cluster"], free)], capacity)
        return pdf.assign(bin=bins, start=starts)[["doc_id", "piece", "shard", "bin", "start", "length"]]

    filled = parts.filter("length > 0").groupBy("shard").applyInPandas(pack_shard, schema)
    empty = parts.filter("length <= 0").select(
        "doc_id", "piece", "shard", F.lit(None).cast("long").alias("bin"),
        F.lit(None).cast("long").alias("start"), "length")
    return filled.unionByName(empty)


def pack_documents(docs: DataFrame, capacity: int = 2048) -> DataFrame:
    """Pack whole texts by word count; equal texts (ignoring case and spacing) form a cluster."""
    words = F.filter(F.split(F.coalesce("text", F.lit("")), r"\s+"), lambda w: w != "")
    measured = docs.select("doc_id", "source", F.size(words).alias("n_words"),
                           F.sha2(F.regexp_replace(F.lower("text"), r"\s+", " "), 256).alias("cluster"))
    return pack(measured, "n_words", capacity=capacity)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Training sequences of 2,048 words over the documents table."""
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"))
