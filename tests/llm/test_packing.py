"""Best-fit packing against a plain search over all sequences; documents are made up."""

from __future__ import annotations

import random
import time
from collections import defaultdict

from granary.llm.packing import best_fit, pack, pack_documents


def plain_best_fit(lengths, sources, clusters, capacity):
    """Every bin is looked at for every item."""
    bins = []
    placed = []
    for length, source, cluster in zip(lengths, sources, clusters):
        fits = [(capacity - sum(n for n, _, _ in held), at) for at, held in enumerate(bins)
                if sum(n for n, _, _ in held) + length <= capacity and all(s != source and c != cluster for _, s, c in held)]
        if not fits:
            bins.append([])
        at = min(fits)[1] if fits else len(bins) - 1
        bins[at].append((length, source, cluster))
        placed.append(at)
    return placed


def test_the_tightest_compatible_bin_is_taken():
    pick = random.Random(3)
    for _ in range(200):
        n = pick.randrange(1, 60)
        lengths = sorted((pick.randrange(1, 101) for _ in range(n)), reverse=True)
        sources, clusters = pick.choices("abcdef", k=n), pick.choices(range(20), k=n)
        assert best_fit(lengths, sources, clusters, 100)[0] == plain_best_fit(lengths, sources, clusters, 100)


def test_copies_of_a_row_spread_over_shards(spark):
    docs = spark.createDataFrame([(1, "same words here", "s", "x")] * 300 + [(None, None, None, "x"), (2, "", "s", "x")],
                                 "doc_id long, text string, source string, bin string")
    rows = pack(docs.selectExpr("doc_id", "source", "text as cluster", "size(split(coalesce(text, ''), ' ')) * 3 as n"),
                "n", shard_parts=50).collect()
    assert len(rows) == 302 and len({r["shard"] for r in rows}) > 3
    held = defaultdict(int)
    for r in rows:
        held[r["shard"], r["bin"]] += r["doc_id"] == 1
    assert max(held.values()) == 1
    assert pack_documents(docs.limit(0)).count() == 0 and pack_documents(docs).filter("bin is null").count() == 2


def test_time_grows_in_proportion(spark):
    def seconds(count):
        docs = spark.range(count).selectExpr("id as doc_id", "if(id % 3 = 0, 'hot', concat('s', id % 7)) as source",
                                             "cast(id as string) as cluster", "10 as n")
        start = time.time()
        assert pack(docs, "n").count() == count
        return time.time() - start
    seconds(1_000)
    assert seconds(100_000) < 20 * max(seconds(10_000), 1)
