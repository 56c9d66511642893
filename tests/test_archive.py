"""The archive of scoring runs; messages are made up."""

from __future__ import annotations

import datetime
import json
import random
from collections import Counter
from granary.session import fresh_path
from granary.streaming.archive import merge_batch, read_archive, run_archive
from granary.streaming.topics import MESSAGE_SCHEMA, folder_stream

DAY = 86_400


def made_up_messages(pick: random.Random) -> list[tuple]:
    runs = [json.dumps({"timestamp": 1_720_000_000 + i * DAY / 4, "num_predictions": i, "metadata": {"producer": f"p{i % 3}"}})
            for i in range(20)]
    runs += ['{"timestamp": 0}', '{"timestamp": null, "num_predictions": 3}', '{"num_predictions": 1, "num_predictions": 2}',
             '{"timestamp": 1720000000000}', "no json", "[1]"]
    values = runs + pick.choices(runs, k=60)
    when = datetime.datetime(2024, 7, 9)
    return [("t", i % 3, i // 3, when, None, bytearray(v.encode())) for i, v in enumerate(values)] + [("t", 0, 999, when, None, None)]


def expected(messages: list[tuple]) -> list[tuple]:
    """The archive by one pass over all messages."""
    firsts, copies = {}, Counter()
    for _, partition, offset, _, _, value in messages:
        text = bytes(value).decode() if value is not None else "no json"
        if text.startswith("{"):
            copies[text] += 1
            firsts[text] = min(firsts.get(text, (partition, offset)), (partition, offset))
    rows = []
    for text, (partition, offset) in firsts.items():
        body = json.loads(text)
        seconds = body.get("timestamp") or None
        moment = datetime.datetime(1970, 1, 1) + datetime.timedelta(seconds=seconds) if seconds and seconds < 1e11 else None
        shown = str(moment.replace(microsecond=0)) if moment else None if seconds else "N/A"
        rows.append((partition, offset, moment and moment.date(), shown, body.get("num_predictions", 0),
                     body.get("metadata", {}).get("producer", "unknown"), copies[text]))
    return sorted(rows)


COLUMNS = ["partition", "offset", "event_date", "event_time", "num_predictions", "producer", "deliveries"]


def test_arrival_order_and_restarts_change_nothing(spark):
    pick = random.Random(1)
    messages = made_up_messages(pick)
    for _ in range(2):
        pick.shuffle(messages)
        topic, out, progress = (fresh_path(spark, "archive-test") for _ in range(3))
        for part in (messages[:30], messages[30:50], messages[50:]):
            spark.createDataFrame(part, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(topic)
            run_archive(folder_stream(spark, topic), out, progress)
        assert sorted(map(tuple, read_archive(spark, out).select(*COLUMNS).collect())) == expected(messages)
        assert spark.read.parquet(f"{out}/rejects").count() == sum(
            m[5] is None or not bytes(m[5]).startswith(b"{") for m in messages)


def test_a_repeated_batch_counts_once(spark):
    messages = made_up_messages(random.Random(2))
    out = fresh_path(spark, "archive-test")
    for number, part in ((0, messages[:40]), (1, messages[40:]), (1, messages[40:])):
        merge_batch(spark.createDataFrame(part, MESSAGE_SCHEMA), number, out, f"{out}-staged")
    assert sorted(map(tuple, read_archive(spark, out).select(*COLUMNS).collect())) == expected(messages)
    day = datetime.date(2024, 7, 4)
    assert {r["event_date"] for r in read_archive(spark, out, [day, None]).collect()} == {day, None}
