"""The live window job against its batch replay, with late data and a restart."""

import datetime as dt
import json
import os
import tempfile
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from basketry.operators import windows
from basketry.sources import messages as msg
from basketry.streaming import catchup, landing, live, replay
from basketry.streaming.sources import read_topic

UTC = dt.timezone.utc


def _t(h, m, s=0):
    return dt.datetime(2024, 1, 1, h, m, s, tzinfo=UTC)


# Made-up purchase messages: each inner list is one trigger's worth, with the
# broker time in its own ten-minute interval and the event times given.
BATCHES = [
    (_t(10, 5, 30), [_t(10, 5)]),
    (_t(10, 16), [_t(10, 6)]),
    (_t(13, 0, 30), [_t(13, 0)]),
    (_t(13, 11), [_t(13, 1)]),
    (_t(13, 21), [_t(10, 7), _t(12, 15)]),
]


def _write_topic(folder, batches, start_offset=0):
    os.makedirs(folder, exist_ok=True)
    offset = start_offset
    for i, (broker_ts, event_times) in enumerate(batches):
        rows = []
        for et in event_times:
            body = {"customer_id": 1, "product_id": "p1", "seller_id": 2, "quantity": 1,
                    "price_at_time": 10.0, "purchased_at": et.strftime("%Y-%m-%dT%H:%M:%S")}
            rows.append((offset, 0, broker_ts, json.dumps(body).encode()))
            offset += 1
        if i == 0:
            rows.append((offset, 0, broker_ts, b'{"id": "x", "deleted": true}'))
            offset += 1
            rows.append((offset, 0, broker_ts, b'{"customer_id": 1,'))
            offset += 1
        schema = pa.schema([("msg_offset", pa.int64()), ("msg_partition", pa.int32()),
                            ("msg_ts", pa.timestamp("us", tz="UTC")), ("value", pa.binary())])
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, r)) for r in rows], schema=schema)
        path = os.path.join(folder, f"slice-{broker_ts:%Y%m%d%H%M%S}.parquet")
        pq.write_table(table, path)
        stamp = time.time() - 1000 + i + start_offset
        os.utime(path, (stamp, stamp))
    return offset


@pytest.fixture
def products(spark):
    return spark.createDataFrame([("p1", "Audio")], "product_id string, category string")


def _replay(spark, topic, products):
    messages = spark.read.parquet(topic)
    batches = replay.assign_batches(messages, tempfile.mkdtemp())
    events = live.categorise(msg.purchase_events(messages), products)
    return replay.window_contributions(replay.batch_watermarks(events, batches))


def _rows(df):
    return sorted((r["product_category"], r["window_start"], r["cnt"], r["total_amount"],
                   r["total_quantity"]) for r in df.collect())


def _run(spark, topic, products, store, ck):
    stream = read_topic(spark, topic, files_per_trigger=1)
    queries = live.start(spark, stream, products, store, ck, trigger={"availableNow": True})
    for q in queries:
        q.awaitTermination()
    return queries


def test_stream_equals_replay_and_drops_late_windows(spark, products):
    base = tempfile.mkdtemp(prefix="live-")
    topic = os.path.join(base, "topic")
    _write_topic(topic, BATCHES)
    queries = _run(spark, topic, products, os.path.join(base, "store"), os.path.join(base, "ck"))
    stored = live.current_windows(spark, os.path.join(base, "store"))
    contributions = _replay(spark, topic, products)
    assert _rows(stored) == _rows(replay.replay_windows(contributions))
    dropped = {r["purchased_at"].hour * 60 + r["purchased_at"].minute:
               (r["windows_counted"], r["windows_dropped"])
               for r in replay.dropped_events(contributions).collect()}
    assert dropped == {10 * 60 + 7: (0, 6), 12 * 60 + 15: (2, 4)}
    assert live.dropped_by_watermark(queries[0]) >= 1
    starts = sorted(r["window_start"].strftime("%H:%M") for r in stored.collect()
                    if r["cnt"] and r["window_start"].hour == 12)
    assert "12:00" in starts and "12:10" in starts and "11:20" not in starts
    rejects = spark.read.parquet(os.path.join(base, "store", "rejects"))
    assert sorted(r["kind"] for r in rejects.collect()) == ["delete", "malformed"]
    top = live.current_rollup(spark, os.path.join(base, "store"), "top_categories").collect()
    want = windows.top_categories(stored).collect()
    assert [(r["product_category"], r["total_cnt"]) for r in top] == \
           [(r["product_category"], r["total_cnt"]) for r in want]


def test_restart_from_checkpoint_gives_same_table(spark, products):
    base = tempfile.mkdtemp(prefix="live-restart-")
    topic = os.path.join(base, "topic")
    store, ck = os.path.join(base, "store"), os.path.join(base, "ck")
    nxt = _write_topic(topic, BATCHES[:2])
    _run(spark, topic, products, store, ck)
    _write_topic(topic, BATCHES[2:], start_offset=nxt)
    _run(spark, topic, products, store, ck)
    _run(spark, topic, products, store, ck)
    stored = live.current_windows(spark, store)
    assert _rows(stored) == _rows(replay.replay_windows(_replay(spark, topic, products)))


def test_sliding_window_overlap_and_reemission(spark, products):
    base = tempfile.mkdtemp(prefix="live-overlap-")
    topic = os.path.join(base, "topic")
    _write_topic(topic, [(_t(10, 5, 30), [_t(10, 5)]), (_t(10, 16), [_t(10, 6)])])
    _run(spark, topic, products, os.path.join(base, "store"), os.path.join(base, "ck"))
    stored = live.current_windows(spark, os.path.join(base, "store")).collect()
    assert len(stored) == 6
    assert {r["cnt"] for r in stored} == {2}
    assert sorted(r["window_start"].strftime("%H:%M") for r in stored) == \
        ["09:10", "09:20", "09:30", "09:40", "09:50", "10:00"]


def test_landing_rerun_adds_nothing(spark):
    base = tempfile.mkdtemp(prefix="land-")
    topic = os.path.join(base, "topic")
    _write_topic(topic, BATCHES)
    for _ in range(2):
        landing.drain_topic(spark, read_topic(spark, topic), os.path.join(base, "raw"),
                            os.path.join(base, "rejects"), os.path.join(base, "ck"))
    landed = landing.read_landed(spark, os.path.join(base, "raw"))
    assert landed.count() == sum(len(b[1]) for b in BATCHES)
    assert landed.where(F.col("purchase_date") == F.lit(dt.date(2024, 1, 1))).count() == 6


def test_crowded_interval_is_cut_into_chunks(spark):
    base = tempfile.mkdtemp(prefix="crowded-")
    rows = [(i, 0, _t(10, 1), b"{}") for i in range(25)] + [(100, 0, _t(10, 12), b"{}")]
    df = spark.createDataFrame(rows, "msg_offset long, msg_partition int, msg_ts timestamp, "
                                     "value binary")
    got = {r["msg_offset"]: (r["interval"], r["chunk"])
           for r in replay.assign_batches(df, base, max_per_batch=10).collect()}
    first = got[0][0]
    assert {o: c for o, (_, c) in got.items() if o < 25} == {i: i // 10 for i in range(25)}
    assert got[100] == (first + 1, 0)


def test_snapshots_do_not_change_the_window_table(spark, products, monkeypatch):
    base = tempfile.mkdtemp(prefix="live-snap-")
    topic = os.path.join(base, "topic")
    _write_topic(topic, BATCHES)
    monkeypatch.setattr(live, "SNAPSHOT_EVERY", 2)
    _run(spark, topic, products, os.path.join(base, "store"), os.path.join(base, "ck"))
    assert os.path.isdir(os.path.join(base, "store", "windows_snapshot"))
    stored = live.current_windows(spark, os.path.join(base, "store"))
    assert _rows(stored) == _rows(replay.replay_windows(_replay(spark, topic, products)))


def test_catching_up_equals_one_trigger_per_slice(spark, products):
    """The backlog job stores what Spark's own watermark keeps with one trigger per slice, over a restart too."""
    base = tempfile.mkdtemp(prefix="catch-up-")
    topic, one, many = (os.path.join(base, name) for name in ("topic", "one", "many"))

    def catch_up():
        stream = read_topic(spark, topic, files_per_trigger=2)
        catchup.start(stream, products, many, f"{many}/ck").awaitTermination()

    nxt = _write_topic(topic, BATCHES[:3])
    catch_up()
    _write_topic(topic, BATCHES[3:], start_offset=nxt)
    catch_up()
    catch_up()
    _run(spark, topic, products, one, f"{one}/ck")
    assert _rows(live.current_windows(spark, many)) == _rows(live.current_windows(spark, one))
    late = {(r["purchased_at"].strftime("%H:%M"), r["windows_counted"], r["windows_dropped"])
            for r in catchup.late_events(spark, many).collect()}
    assert late == {("10:07", 0, 6), ("12:15", 2, 4)}
    for name in live.ROLLUPS:
        got, want = ([tuple(r) for r in live.current_rollup(spark, store, name).drop("updated_at").collect()]
                     for store in (many, one))
        assert sorted(got) == sorted(want)
    # Each part of the made-up topic begins with one marker and one broken message.
    assert sorted(r["kind"] for r in spark.read.parquet(f"{many}/rejects").collect()) == ["delete"] * 2 + ["malformed"] * 2


def test_a_slice_read_in_two_triggers_is_cut_where_one_trigger_would_cut_it(spark, products):
    base = tempfile.mkdtemp(prefix="catch-up-cut-")
    # Made-up slice of five events: with two per chunk, the last one is judged after 14:00 was seen.
    times = [_t(10, 1), _t(10, 2), _t(14, 0), _t(10, 3), _t(10, 4)]
    tables = []
    for name, cuts in (("whole", [5]), ("parts", [1, 4, 5])):
        topic, store, at = os.path.join(base, name), os.path.join(base, name + "-store"), 0
        for n, cut in enumerate(cuts):
            events = [json.dumps({"product_id": "p1", "quantity": 1, "price_at_time": 1.0,
                                  "purchased_at": t.strftime("%Y-%m-%dT%H:%M:%S")}).encode() for t in times[at:cut]]
            rows = [(at + i, 0, _t(14, 5), e) for i, e in enumerate(events)]
            (spark.createDataFrame(rows, "msg_offset long, msg_partition int, msg_ts timestamp, value binary")
             .coalesce(1).write.mode("append").parquet(topic))
            at = cut
            catchup.start(read_topic(spark, topic), products, store, f"{store}/ck", max_per_slice=2).awaitTermination()
        tables.append(_rows(live.current_windows(spark, store)))
        assert [r["msg_offset"] for r in catchup.late_events(spark, store).collect()] == [4]
    assert tables[0] == tables[1]


def test_an_empty_topic_leaves_empty_tables(spark, products):
    base = tempfile.mkdtemp(prefix="catch-up-empty-")
    spark.createDataFrame([], "msg_offset long, msg_partition int, msg_ts timestamp, value binary").write.parquet(f"{base}/topic")
    catchup.start(read_topic(spark, f"{base}/topic"), products, f"{base}/store", f"{base}/ck").awaitTermination()
    assert live.current_windows(spark, f"{base}/store").count() == 0
    assert live.current_rollup(spark, f"{base}/store", "top_categories").count() == 0
    assert catchup.late_events(spark, f"{base}/store").count() == 0
