"""Message-log jobs over ``messages``, ``deliveries`` and ``offset_commits``.

The broker's features (compaction, transactions, delayed delivery, retention,
retries, consumer offsets) are restated as jobs over the stored log: each
takes the tables and returns a new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.strings import decimal_long
from eventide.functions.time import utc_instant
from eventide.operators.ordering import block_by, number_rows, running, with_balanced_blocks
from eventide.operators.logs import replay_from
from eventide.operators.packing import greedy_batches
from eventide.operators.quantiles import exact_percentiles
from eventide.session import work_dir
from eventide.sources.tables import read_table, stream_table
from eventide.streaming.stateful import FIRST_OF_EACH_KIND, keyed_state, run_to_view
from eventide.streaming.views import latest_per_key


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "messages")


def _data_records(spark: SparkSession, data_dir: str, topic: str | None = None) -> DataFrame:
    m = _messages(spark, data_dir).where(F.col("control").isNull())
    return m.where(F.col("topic") == topic) if topic else m


def _deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery attempts with repeated rows (equal except delivery_id) counted once."""
    d = read_table(spark, data_dir, "deliveries")
    return d.drop("delivery_id").distinct()


# --- consumers and deliveries -----------------------------------------------------------

def classify_deliveries(deliveries: DataFrame, max_retries: int = 16) -> DataFrame:
    """Per (group, message): attempts, done / retrying / dead, last delivery time."""
    per = deliveries.groupBy("consumer_group", "msg_id").agg(
        F.count_distinct("attempt").cast("int").alias("attempts"),
        F.max(F.col("status") == "CONSUME_SUCCESS").alias("_done"),
        F.max("attempt").alias("_max_attempt"),
        F.max("delivered_ts").alias("last_delivered_ts"))
    status = (F.when(F.coalesce("_done", F.lit(False)), F.lit("done"))
              .when(F.col("_max_attempt") >= max_retries + 1, F.lit("dead"))
              .otherwise(F.lit("retrying")))
    return per.select("consumer_group", "msg_id", "attempts", status.alias("status_class"),
                      "last_delivered_ts")


def dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered message per group classed done, retrying or dead (dead ones also stored)."""
    classes = classify_deliveries(_deliveries(spark, data_dir))
    path = f"{work_dir(spark, 'dead_letters')}/dead"
    (classes.where(F.col("status_class") == "dead").write.partitionBy("consumer_group")
     .parquet(path))
    return classes


DEAD_LETTERS_DUCKDB = """
WITH d AS (SELECT DISTINCT consumer_group, consumer, msg_id, topic, queue_id, queue_offset, attempt,
                  delivered_ts, status, acked_ts FROM deliveries)
SELECT consumer_group, msg_id, count(DISTINCT attempt)::INT AS attempts,
       CASE WHEN bool_or(status = 'CONSUME_SUCCESS') THEN 'done'
            WHEN max(attempt) >= 17 THEN 'dead' ELSE 'retrying' END AS status_class,
       max(delivered_ts) AS last_delivered_ts
FROM d GROUP BY 1, 2
"""


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag, lead and size per group, topic and queue, with totals per group and topic."""
    bounds = (_messages(spark, data_dir).groupBy("topic", "queue_id")
              .agg(F.min("queue_offset").alias("_first"),
                   (F.max("queue_offset") + 1).alias("end_offset")))
    commits = read_table(spark, data_dir, "offset_commits")
    consumed = (commits.groupBy("consumer_group", "topic", "queue_id")
                .agg(F.max_by("committed_offset", F.struct("commit_ts", "committed_offset"))
                     .alias("consumed")))
    per_queue = (consumed.join(bounds, ["topic", "queue_id"], "left")
                 .select("consumer_group", "topic", "queue_id", "end_offset", "consumed",
                         (F.col("end_offset") - F.col("consumed")).alias("lag"),
                         (F.col("consumed") - F.col("_first")).alias("lead"),
                         (F.col("end_offset") - F.col("_first")).alias("size")))
    measures = ["end_offset", "consumed", "lag", "lead", "size"]
    totals = per_queue.groupBy("consumer_group", "topic").agg(
        *[F.sum(m).alias(m) for m in measures]).withColumn("queue_id", F.lit(None).cast("int"))
    return per_queue.unionByName(totals).select("consumer_group", "topic", "queue_id", *measures)


CONSUMER_LAG_DUCKDB = """
WITH b AS (SELECT topic, queue_id, min(queue_offset) AS f, max(queue_offset) + 1 AS e
           FROM messages GROUP BY ALL),
c AS (SELECT consumer_group, topic, queue_id,
             arg_max(committed_offset, (commit_ts, committed_offset)) AS consumed
      FROM offset_commits GROUP BY ALL),
q AS (SELECT consumer_group, topic, queue_id, e AS end_offset, consumed, e - consumed AS lag,
             consumed - f AS lead, e - f AS size FROM c LEFT JOIN b USING (topic, queue_id))
SELECT * FROM q
UNION ALL
SELECT consumer_group, topic, NULL, sum(end_offset), sum(consumed), sum(lag), sum(lead), sum(size)
FROM q GROUP BY ALL
"""


def pending_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages delivered but never answered, per (group, consumer) with first and last ids."""
    d = _deliveries(spark, data_dir)
    last = d.groupBy("consumer_group", "msg_id").agg(F.max("attempt").alias("attempt"))
    at_last = d.join(last, ["consumer_group", "msg_id", "attempt"])
    per_msg = at_last.groupBy("consumer_group", "msg_id").agg(
        F.bool_and(F.col("status").isNull()).alias("_pending"),
        F.min("consumer").alias("consumer"), F.min("delivered_ts").alias("delivered_ts"))
    return (per_msg.where("_pending").groupBy("consumer_group", "consumer")
            .agg(F.count(F.lit(1)).alias("pending"), F.min("msg_id").alias("first_msg_id"),
                 F.max("msg_id").alias("last_msg_id"),
                 F.min("delivered_ts").alias("oldest_delivered_ts")))


PENDING_MESSAGES_DUCKDB = """
WITH d AS (SELECT DISTINCT consumer_group, consumer, msg_id, topic, queue_id, queue_offset, attempt,
                  delivered_ts, status, acked_ts FROM deliveries),
l AS (SELECT * FROM d QUALIFY attempt = max(attempt) OVER (PARTITION BY consumer_group, msg_id)),
p AS (SELECT consumer_group, msg_id, min(consumer) AS consumer, min(delivered_ts) AS ts
      FROM l GROUP BY ALL HAVING bool_and(status IS NULL))
SELECT consumer_group, consumer, count(*), min(msg_id), max(msg_id), min(ts) FROM p GROUP BY ALL
"""


def delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay from production to first delivery per group and topic: count, mean, p50, p99."""
    first = _deliveries(spark, data_dir).where(F.col("attempt") == 1)
    born = _messages(spark, data_dir).select("msg_id", "born_ts")
    lat = first.join(born, "msg_id").select(
        "consumer_group", "topic",
        ((F.unix_micros("delivered_ts") - F.unix_micros("born_ts")) / 1000.0).alias("ms"))
    keys = ["consumer_group", "topic"]
    summary = lat.groupBy(*keys).agg(F.count(F.lit(1)).alias("deliveries"),
                                     F.avg("ms").alias("avg_ms"))
    q = exact_percentiles(lat, keys, F.col("ms"), [0.5, 0.99])
    return summary.join(q, keys).select(*keys, "deliveries", "avg_ms",
                                         F.col("p_0").alias("p50_ms"), F.col("p_1").alias("p99_ms"))


DELIVERY_LATENCY_DUCKDB = """
WITH d AS (SELECT DISTINCT consumer_group, consumer, msg_id, topic, queue_id, queue_offset, attempt,
                  delivered_ts, status, acked_ts FROM deliveries WHERE attempt = 1),
l AS (SELECT d.consumer_group, d.topic,
             (epoch_us(d.delivered_ts) - epoch_us(m.born_ts)) / 1000.0 AS ms
      FROM d JOIN messages m USING (msg_id))
SELECT consumer_group, topic, count(*), avg(ms), quantile_cont(ms, 0.5), quantile_cont(ms, 0.99)
FROM l GROUP BY ALL
"""

DELIVERY_ITEM = "array<struct<consumer_group:string,attempt:int,status:string,delivered_ts:timestamp>>"


def message_deliveries_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order event with its delivery attempts attached in order (empty when none)."""
    orders = _data_records(spark, data_dir, "order_events").select("msg_id", "msg_key", "tag")
    d = read_table(spark, data_dir, "deliveries")
    nested = d.groupBy("msg_id").agg(F.sort_array(F.collect_list(F.struct(
        "consumer_group", "attempt", "delivered_ts", "status"))).alias("_d"))
    attempts = F.transform("_d", lambda x: F.struct(
        x["consumer_group"].alias("consumer_group"), x["attempt"].alias("attempt"),
        x["status"].alias("status"), x["delivered_ts"].alias("delivered_ts")))
    return orders.join(nested, "msg_id", "left").select(
        "msg_id", "msg_key", "tag",
        F.coalesce(attempts, F.array().cast(DELIVERY_ITEM)).alias("deliveries"))


# --- ordering, ids and subscriptions ----------------------------------------------------

def assign_seq_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """A unique increasing id per message in store order (store_ts, msg_id), from 1."""
    order = ["store_ts", "msg_id"]
    blocks = with_balanced_blocks(_messages(spark, data_dir).select(*order), [], order)
    numbered = number_rows(blocks, [], order, F.col("_rblk"), "seq_id")
    return numbered.select("msg_id", "seq_id")


ASSIGN_SEQ_IDS_DUCKDB = """
SELECT msg_id, row_number() OVER (ORDER BY store_ts, msg_id) AS seq_id FROM messages
"""


def filter_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscription filter: tags ``paid || shipped`` and ``a BETWEEN 0 AND 3`` on properties."""
    a = decimal_long(F.col("props").getItem("a"))
    return (_data_records(spark, data_dir, "order_events")
            .where(F.col("tag").isin("paid", "shipped") & a.between(0, 3))
            .select("msg_id", "msg_key", "tag", a.alias("a")))


FILTER_MESSAGES_DUCKDB = r"""
SELECT msg_id, msg_key, tag, props['a']::BIGINT AS a FROM messages
WHERE topic = 'order_events' AND control IS NULL AND tag IN ('paid', 'shipped')
  AND regexp_full_match(props['a'], '[+-]?[0-9]+') AND props['a']::BIGINT BETWEEN 0 AND 3
"""


def compact_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log compaction: the newest record of each message key per topic."""
    newest = F.max_by(F.struct("msg_id", "tag", "body", "store_ts"),
                      F.struct("store_ts", "queue_id", "queue_offset", "msg_id"))
    return (_data_records(spark, data_dir).where(F.col("msg_key").isNotNull())
            .groupBy("topic", "msg_key").agg(newest.alias("_r"))
            .select("topic", "msg_key", "_r.msg_id", "_r.tag", "_r.body", "_r.store_ts"))


COMPACT_LATEST_DUCKDB = """
WITH k AS (
  SELECT topic, msg_key,
         arg_max({'msg_id': msg_id, 'tag': tag, 'body': body},
                 (store_ts, queue_id, queue_offset, msg_id)) AS r, max(store_ts) AS store_ts
  FROM messages WHERE control IS NULL AND msg_key IS NOT NULL GROUP BY ALL)
SELECT topic, msg_key, r.msg_id, r.tag, r.body, store_ts FROM k
"""


def dedup_order_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per business key (order, step): the earliest stored copy."""
    first = F.min(F.struct("store_ts", "msg_id"))
    return (_data_records(spark, data_dir, "order_events")
            .where(F.col("msg_key").isNotNull() & F.col("tag").isNotNull())
            .groupBy("msg_key", "tag").agg(first.alias("_r"))
            .select("msg_key", "tag", "_r.msg_id", "_r.store_ts"))


DEDUP_ORDER_STEPS_DUCKDB = """
SELECT msg_key, tag, arg_min(msg_id, (store_ts, msg_id)), min(store_ts) FROM messages
WHERE topic = 'order_events' AND control IS NULL AND msg_key IS NOT NULL AND tag IS NOT NULL
GROUP BY ALL
"""


def transaction_outcomes(messages: DataFrame) -> DataFrame:
    """``committed`` / ``aborted`` per transaction id from its control rows."""
    return (messages.where(F.col("control").isNotNull() & F.col("txn_id").isNotNull())
            .groupBy("txn_id").agg(
                F.when(F.max(F.col("control") == "COMMIT"), F.lit("committed"))
                .when(F.max(F.col("control") == "ABORT"), F.lit("aborted")).alias("outcome")))


def committed_transfers_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Readable records under committed isolation, and the undecided transactions."""
    m = _messages(spark, data_dir).where(F.col("topic") == "transfers")
    outcomes = transaction_outcomes(m)
    data = m.where(F.col("control").isNull())
    tagged = data.join(outcomes, "txn_id", "left")
    visible = tagged.where(F.col("txn_id").isNull() | (F.col("outcome") == "committed")).select(
        "msg_id", "txn_id", "msg_key", "tag", "body")
    undecided = (tagged.where(F.col("txn_id").isNotNull() & F.col("outcome").isNull())
                 .groupBy("txn_id").agg(F.count(F.lit(1)).alias("records")))
    return visible, undecided


def committed_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfer records of committed transactions (and non-transactional ones)."""
    return committed_transfers_tables(spark, data_dir)[0]


def undecided_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfer transactions with neither a COMMIT nor an ABORT, with their record counts."""
    return committed_transfers_tables(spark, data_dir)[1]


COMMITTED_TRANSFERS_DUCKDB = """
WITH t AS (SELECT txn_id, bool_or(control = 'COMMIT') AS c FROM messages
           WHERE topic = 'transfers' AND control IS NOT NULL AND txn_id IS NOT NULL GROUP BY 1)
SELECT msg_id, txn_id, msg_key, tag, body FROM messages m LEFT JOIN t USING (txn_id)
WHERE m.topic = 'transfers' AND m.control IS NULL AND (m.txn_id IS NULL OR t.c)
"""


def ordered_order_steps(spark: SparkSession, data_dir: str, queues: int = 8) -> DataFrame:
    """Order events routed to queue ``order number mod 8``, positioned in production order.

    The output has one partition per queue, sorted by position, which is
    what a consumer of one queue reads in sequence.
    """
    records = _data_records(spark, data_dir, "order_events").where(F.col("msg_key").isNotNull())
    number = decimal_long(F.regexp_extract("msg_key", r"-([^-]*)$", 1))
    routed = records.withColumn("queue", F.pmod(number, F.lit(queues)).cast("int")).where(
        F.col("queue").isNotNull())
    order = ["born_ts", "msg_id"]
    blocks = with_balanced_blocks(routed.select("queue", *order, "msg_key", "tag"), ["queue"], order)
    numbered = number_rows(blocks, ["queue"], order, F.col("_rblk"), "_n")
    out = numbered.select("queue", (F.col("_n") - 1).alias("pos"), "msg_id", "msg_key", "tag",
                          "born_ts")
    return out.repartitionById(queues, "queue").sortWithinPartitions("queue", "pos")


ORDERED_ORDER_STEPS_DUCKDB = r"""
WITH r AS (SELECT *, (regexp_extract(msg_key, '-([^-]*)$', 1)::BIGINT % 8)::INT AS queue
           FROM messages WHERE topic = 'order_events' AND control IS NULL AND msg_key IS NOT NULL)
SELECT queue, row_number() OVER (PARTITION BY queue ORDER BY born_ts, msg_id) - 1 AS pos,
       msg_id, msg_key, tag, born_ts FROM r
"""


def unpaid_orders(spark: SparkSession, data_dir: str, within_s: int = 3600) -> DataFrame:
    """Orders created but not paid within an hour, by a time-bounded anti join."""
    orders = _data_records(spark, data_dir, "order_events")
    as_of = orders.agg(F.max("born_ts").alias("as_of"))
    created = (orders.where(F.col("tag") == "created").groupBy("msg_key")
               .agg(F.min("born_ts").alias("created_ts")))
    paid = orders.where(F.col("tag") == "paid").select("msg_key", F.col("born_ts").alias("_p"))
    first_paid = (created.join(paid, "msg_key").where(F.col("_p") >= F.col("created_ts"))
                  .groupBy("msg_key").agg(F.min("_p").alias("paid_ts")))
    deadline = F.col("created_ts") + F.expr(f"INTERVAL {within_s} SECONDS")
    return (created.join(first_paid, "msg_key", "left")
            .join(as_of.hint("broadcast"), how="inner")
            .where((deadline <= F.col("as_of"))
                   & (F.col("paid_ts").isNull() | (F.col("paid_ts") > deadline)))
            .select("msg_key", "created_ts", "paid_ts"))


UNPAID_ORDERS_DUCKDB = """
WITH o AS (SELECT * FROM messages WHERE topic = 'order_events' AND control IS NULL),
c AS (SELECT msg_key, min(born_ts) AS created_ts FROM o WHERE tag = 'created' GROUP BY 1),
p AS (SELECT c.msg_key, min(o.born_ts) AS paid_ts FROM c JOIN o ON o.msg_key = c.msg_key
      AND o.tag = 'paid' AND o.born_ts >= c.created_ts GROUP BY 1)
SELECT c.msg_key, created_ts, paid_ts FROM c LEFT JOIN p USING (msg_key)
WHERE created_ts + INTERVAL 1 HOUR <= (SELECT max(born_ts) FROM o)
  AND (paid_ts IS NULL OR paid_ts > created_ts + INTERVAL 1 HOUR)
"""

# The broker's eighteen delay levels, in seconds: 1s 5s 10s 30s 1m 2m 3m 4m 5m 6m 7m 8m 9m 10m 20m 30m 1h 2h.
DELAY_LEVELS_S = [1, 5, 10, 30, 60, 120, 180, 240, 300, 360, 420, 480, 540, 600, 1200, 1800,
                  3600, 7200]


def due_messages(spark: SparkSession, data_dir: str,
                 as_of: str = "2026-03-05 00:00:00") -> DataFrame:
    """Delayed messages whose delivery time has come by ``as_of``."""
    text = F.col("props").getItem("DELAY")
    too_long = text.rlike(r"^\+?[0-9]+\z") & text.try_cast("long").isNull()
    raw = F.when(too_long, F.lit(18)).otherwise(decimal_long(text))
    level = F.when(raw.isNull() | (raw <= 0), F.lit(0)).otherwise(F.least(raw, F.lit(18)))
    delays = F.array(*[F.lit(s) for s in DELAY_LEVELS_S])
    delay = F.when(level == 0, F.lit(0)).otherwise(F.element_at(delays, level.cast("int")))
    recs = _data_records(spark, data_dir).where(F.map_contains_key("props", F.lit("DELAY")))
    due = F.timestamp_micros(F.unix_micros("store_ts") + delay.cast("long") * 1000000)
    return (recs.select("msg_id", "topic", level.cast("int").alias("level"), due.alias("due_ts"))
            .where(F.col("due_ts") <= utc_instant(as_of)))


def expire_messages(spark: SparkSession, data_dir: str, as_of: str = "2026-03-09 00:00:00",
                    retention_s: int = 72 * 3600, max_bytes: int = 262144) -> DataFrame:
    """Records still retained: younger than three days and within a byte budget per queue."""
    m = _messages(spark, data_dir).select(
        "msg_id", "topic", "queue_id", "queue_offset", "store_ts",
        F.coalesce(F.octet_length("body"), F.lit(0)).cast("long").alias("_size"),
        (-F.col("queue_offset")).alias("_back"))
    summed = running(m, ["topic", "queue_id"], ["_back"], block_by("_back", 1 << 20),
                     [("_bytes", "sum", F.col("_size"))])
    as_of_us = F.unix_micros(utc_instant(as_of))
    retention_us = F.lit(retention_s).cast("long") * 1000000
    age_ok = F.unix_micros("store_ts") > as_of_us - retention_us
    ttl = F.floor((F.unix_micros("store_ts") + retention_us - as_of_us) / 1000000).cast("long")
    return (summed.where(age_ok & (F.col("_bytes") <= max_bytes))
            .select("msg_id", "topic", "queue_id", "queue_offset", ttl.alias("ttl_left_s")))


EXPIRE_MESSAGES_DUCKDB = """
WITH s AS (SELECT *, sum(coalesce(octet_length(body::BLOB), 0)) OVER (PARTITION BY topic, queue_id
             ORDER BY queue_offset DESC ROWS UNBOUNDED PRECEDING) AS b FROM messages)
SELECT msg_id, topic, queue_id, queue_offset,
       floor((epoch_us(store_ts) + 259200000000::BIGINT - epoch_us(TIMESTAMPTZ '2026-03-09 00:00:00+00')) / 1000000)::BIGINT
FROM s WHERE store_ts > TIMESTAMPTZ '2026-03-09 00:00:00+00' - INTERVAL 72 HOUR AND b <= 262144
"""


def replay_from_time(spark: SparkSession, data_dir: str, topic: str = "order_events",
                     start: str = "2026-03-05 00:00:00") -> DataFrame:
    """Per queue, every record from the first offset stored at or after ``start``."""
    m = _messages(spark, data_dir).where(F.col("topic") == topic)
    return (replay_from(m, "time", start, partition=["queue_id"])
            .select("queue_id", "queue_offset", "msg_id", "store_ts"))


REPLAY_FROM_TIME_DUCKDB = """
WITH m AS (SELECT * FROM messages WHERE topic = 'order_events'),
s AS (SELECT queue_id, min(queue_offset) AS st FROM m
      WHERE store_ts >= TIMESTAMPTZ '2026-03-05 00:00:00+00' GROUP BY 1)
SELECT queue_id, queue_offset, msg_id, store_ts FROM m JOIN s USING (queue_id)
WHERE queue_offset >= st
"""

def message_size(topic: F.Column, body: F.Column, props: F.Column) -> F.Column:
    """Bytes of topic, body and every property key and value, plus 20 bytes of overhead."""
    prop_bytes = F.aggregate(
        F.map_entries(props), F.lit(0).cast("long"),
        lambda acc, e: acc + F.octet_length(e["key"]) + F.coalesce(F.octet_length(e["value"]),
                                                                   F.lit(0)))
    return (F.octet_length(topic) + F.coalesce(F.octet_length(body), F.lit(0))
            + F.coalesce(prop_bytes, F.lit(0)) + 20).cast("long")


def size_batches(spark: SparkSession, data_dir: str, limit: int = 4 * 1024 * 1024) -> DataFrame:
    """Greedy in-order send batches of at most 4 MiB per queue; oversize records go alone.

    Greedy packing is sequential within a queue (a running sum is not
    equivalent); it runs block by block with a small per-queue fold between
    two passes, so a long queue is spread over many tasks.
    """
    recs = _data_records(spark, data_dir).select(
        "msg_id", "topic", "queue_id", "queue_offset",
        message_size(F.col("topic"), F.col("body"), F.col("props")).alias("size"))
    batches = greedy_batches(recs, ["topic", "queue_id"], "queue_offset", "size", limit,
                             ["msg_id", "topic", "queue_id", "size"])
    return batches.select("msg_id", "topic", "queue_id", "batch_no", "size")


STEPS = ["created", "paid", "shipped", "finished", "cancelled"]


def follow_orders(messages: DataFrame, root: str) -> DataFrame:
    """How far each order of a stream of messages has come; a later call goes on from there.

    The state of an order holds its first event of each step, so the result does
    not depend on the order in which files arrive.
    """
    events = messages.where((F.col("topic") == "order_events") & F.col("control").isNull() & F.col("msg_key").isNotNull()
                            & F.col("tag").isin(STEPS)).select(
        F.col("msg_key").alias("key"), F.col("tag").alias("kind"), F.unix_micros("store_ts").alias("at"),
        F.col("msg_id").alias("id"), F.unix_micros("born_ts").alias("value"))
    firsts = keyed_state(events, ["key"], FIRST_OF_EACH_KIND)
    run_to_view(firsts, f"{root}/first_events", f"{root}/checkpoint")
    stored = latest_per_key(messages.sparkSession, f"{root}/first_events", ["key", "kind"], ["at", "id", "value"], firsts)
    nth = F.array_position(F.array(*map(F.lit, STEPS)), F.col("kind"))
    orders = stored.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("at", "id", nth.alias("nth"), "kind", "value"))).alias("s"))
    late = F.filter("s", lambda x, i: F.exists(F.slice("s", 1, i), lambda y: y["nth"] > x["nth"]))
    return orders.select(
        F.col("key").alias("msg_key"), F.element_at(F.array(*map(F.lit, STEPS)), F.array_max("s.nth").cast("int")).alias("status"),
        F.transform("s", lambda x: F.struct(x["kind"].alias("step"), F.timestamp_micros(x["value"]).alias("born_ts"))).alias("steps"),
        F.size(late).alias("out_of_turn"))


def order_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow every order through its steps on the stream of order events."""
    return follow_orders(stream_table(spark, data_dir, "messages"), work_dir(spark, "order_progress"))


ORDER_PROGRESS_DUCKDB = """
WITH firsts AS (
  SELECT msg_key, tag, born_ts, store_ts, msg_id,
         list_position(['created', 'paid', 'shipped', 'finished', 'cancelled'], tag) AS nth
  FROM messages
  WHERE topic = 'order_events' AND control IS NULL AND msg_key IS NOT NULL
    AND tag IN ('created', 'paid', 'shipped', 'finished', 'cancelled')
  QUALIFY row_number() OVER (PARTITION BY msg_key, tag ORDER BY store_ts, msg_id) = 1),
turns AS (
  SELECT *, max(nth) OVER (PARTITION BY msg_key ORDER BY store_ts, msg_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > nth AS late FROM firsts)
SELECT msg_key, arg_max(tag, nth) AS status,
       list({'step': tag, 'born_ts': born_ts} ORDER BY store_ts, msg_id) AS steps,
       CAST(count(*) FILTER (WHERE late) AS INTEGER) AS out_of_turn
FROM turns GROUP BY msg_key
"""
