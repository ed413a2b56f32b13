from collections import Counter

import pytest
from conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark

from eventide.plans import broker as b

ORACLES = [
    (b.dead_letters, b.DEAD_LETTERS_DUCKDB, 2),
    (b.consumer_lag, b.CONSUMER_LAG_DUCKDB, 3),
    (b.pending_messages, b.PENDING_MESSAGES_DUCKDB, 2),
    (b.delivery_latency, b.DELIVERY_LATENCY_DUCKDB, 2),
    (b.assign_seq_ids, b.ASSIGN_SEQ_IDS_DUCKDB, 1),
    (b.filter_messages, b.FILTER_MESSAGES_DUCKDB, 1),
    (b.compact_latest, b.COMPACT_LATEST_DUCKDB, 2),
    (b.dedup_order_steps, b.DEDUP_ORDER_STEPS_DUCKDB, 2),
    (b.committed_transfers, b.COMMITTED_TRANSFERS_DUCKDB, 1),
    (b.ordered_order_steps, b.ORDERED_ORDER_STEPS_DUCKDB, None),
    (b.unpaid_orders, b.UNPAID_ORDERS_DUCKDB, 1),
    (b.expire_messages, b.EXPIRE_MESSAGES_DUCKDB, 1),
    (b.replay_from_time, b.REPLAY_FROM_TIME_DUCKDB, 2),
]


@pytest.mark.parametrize("fn,sql,key_len", ORACLES, ids=[f.__name__ for f, _, _ in ORACLES])
def test_broker_job_matches_reference_sql(spark, sf_dir, fn, sql, key_len):
    assert_same_rows(rows_of_spark(fn(spark, sf_dir)), rows_of_duck(duck(sf_dir), sql),
                     key_len=key_len)


def test_due_messages(spark, sf_dir):
    import datetime as dt
    rows = spark.read.parquet(f"{sf_dir}/messages.parquet").collect()
    as_of = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)
    want = []
    for r in rows:
        if r.control is not None or "DELAY" not in dict(r.props):
            continue
        raw = dict(r.props)["DELAY"]
        try:
            lvl = int(raw)
        except (TypeError, ValueError):
            lvl = 0
        lvl = 0 if lvl <= 0 else min(lvl, 18)
        due = r.store_ts.replace(tzinfo=dt.timezone.utc) if r.store_ts.tzinfo is None else r.store_ts
        due = due + dt.timedelta(seconds=b.DELAY_LEVELS_S[lvl - 1] if lvl else 0)
        if due <= as_of:
            want.append((r.msg_id, r.topic, lvl, due.replace(tzinfo=None)))
    got = rows_of_spark(b.due_messages(spark, sf_dir))
    assert want and len(got) == len(want)
    assert_same_rows(got, want, key_len=1)


def _greedy(sizes, limit):
    out, batch, fill = [], 1, 0
    for s in sizes:
        if fill and fill + s > limit:
            batch, fill = batch + 1, 0
        out.append(batch)
        fill += s
    return out


def test_size_batches_respect_limit_and_greedy(spark, sf_dir):
    got = b.size_batches(spark, sf_dir).collect()
    per = {}
    for r in got:
        per.setdefault((r.topic, r.queue_id, r.batch_no), []).append(r.size)
    for sizes in per.values():
        assert sum(sizes) <= 4 * 1024 * 1024 or len(sizes) == 1
    offsets = {r.msg_id: r.queue_offset for r in
               spark.read.parquet(f"{sf_dir}/messages.parquet").collect()}
    queues = {}
    for r in got:
        queues.setdefault((r.topic, r.queue_id), []).append((offsets[r.msg_id], r.size, r.batch_no))
    for rows in queues.values():
        rows.sort()
        assert [x[2] for x in rows] == _greedy([x[1] for x in rows], 4 * 1024 * 1024)


def test_blocked_greedy_packing_matches_sequential(spark):
    import random

    from eventide.operators.packing import greedy_batches
    rng = random.Random(7)
    rows = []
    for q in range(3):
        for off in range(400):
            if rng.random() < 0.1:
                continue  # gaps in the offsets, as control records leave
            size = rng.choice([rng.randint(1, 30), rng.randint(1, 30), rng.randint(90, 140)])
            rows.append(("t", q, off, size, f"m{q}-{off}"))
    df = spark.createDataFrame(rows, "topic string, queue_id int, off long, size long, id string")
    for limit, block in [(100, 17), (100, 1000), (45, 5), (1000, 64)]:
        got = greedy_batches(df, ["topic", "queue_id"], "off", "size", limit, ["id"],
                             block_records=block)
        got = {r.id: r.batch_no for r in got.collect()}
        for q in range(3):
            mine = sorted((off, size, i) for t, qq, off, size, i in rows if qq == q)
            want = _greedy([m[1] for m in mine], limit)
            assert [got[m[2]] for m in mine] == want, (limit, block, q)


def test_nested_deliveries_and_undecided(spark, sf_dir):
    messages = spark.read.parquet(f"{sf_dir}/messages.parquet").collect()
    attempts = {}
    for d in spark.read.parquet(f"{sf_dir}/deliveries.parquet").collect():
        attempts.setdefault(d.msg_id, []).append((d.consumer_group, d.attempt, d.delivered_ts, d.status))
    want = {m.msg_id: [(g, a, s, t) for g, a, t, s in sorted(
        attempts.get(m.msg_id, []), key=lambda x: (*x[:3], x[3] is not None, x[3] or ""))]
        for m in messages if m.topic == "order_events" and m.control is None}
    got = {r.msg_id: [tuple(d) for d in r.deliveries] for r in b.message_deliveries_nested(spark, sf_dir).collect()}
    assert got == want
    assert any(want.values()) and not all(want.values())

    transfers = [m for m in messages if m.topic == "transfers" and m.txn_id is not None]
    decided = {m.txn_id for m in transfers if m.control in ("COMMIT", "ABORT")}
    records = Counter(m.txn_id for m in transfers if m.control is None and m.txn_id not in decided)
    assert {r.txn_id: r.records for r in b.undecided_transfers(spark, sf_dir).collect()} == records
