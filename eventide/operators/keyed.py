"""Replaying a key/value store's command log as bulk table operations.

Commands are applied per key in ``op_id`` order, but none of the replays
below walks the log row by row. Each one finds, per key (or per key and
field/member), the few commands that decide the final state — the last reset
and what follows it — with aggregations and blocked running folds, so a hot
key is spread across tasks like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.strings import decimal_double, decimal_long
from eventide.operators.ordering import block_by, running

OP_BLOCK = 1 << 20


def normalise(ops: DataFrame) -> DataFrame:
    """Upper-case the command and count its arguments."""
    return ops.withColumn("cmd", F.upper("cmd")).withColumn("nargs", F.size("args"))


def _op_block() -> F.Column:
    return block_by("op_id", OP_BLOCK)


#: Microseconds at the start of the year 10000, beyond which timestamps have no date.
END_OF_TIME = 253_402_300_800_000_000


def string_values(ops: DataFrame) -> DataFrame:
    """Final string value per key after SET, SETNX, GETSET, DEL, GET and EXPIRE.

    A DEL starts a new *segment* of a key's history. Within a segment the key
    is empty until its first write; SETNX only takes effect as that first
    write, while SET and GETSET always do. An EXPIRE on a key holding a value
    records ``ts + s`` until the next write or DEL, or null beyond the year 9999. Returns ``(key, value,
    writes, expire_at)`` for keys holding a value at the end.
    """
    ops = normalise(ops)
    one_arg = F.col("nargs") == 1
    is_write = F.col("cmd").isin("SET", "GETSET", "SETNX") & one_arg
    is_del = (F.col("cmd") == "DEL") & (F.col("nargs") == 0)
    secs = decimal_long(F.get("args", 0))
    is_expire = (F.col("cmd") == "EXPIRE") & one_arg & secs.isNotNull()
    relevant = ops.where(is_write | is_del | is_expire).select(
        "key", "op_id", "ts", "cmd", F.get("args", 0).alias("arg"),
        is_write.alias("w"), is_del.alias("d"), is_expire.alias("e"),
        F.when(is_expire, secs).alias("secs"))
    seg = running(relevant, ["key"], ["op_id"], _op_block(),
                  [("seg", "count", F.when(F.col("d"), F.lit(1)))])
    first = seg.where("w").groupBy("key", "seg").agg(F.min("op_id").alias("first_write"))
    tagged = seg.join(first, ["key", "seg"], "left")
    effective_write = F.col("w") & ((F.col("cmd") != "SETNX") | (F.col("op_id") == F.col(
        "first_write")))
    effective_expire = F.col("e") & (F.col("op_id") > F.col("first_write"))
    tagged = tagged.withColumn("ew", F.coalesce(effective_write, F.lit(False))).withColumn(
        "ee", F.coalesce(effective_expire, F.lit(False)))
    last_seg = tagged.groupBy("key").agg(F.max("seg").alias("seg"))
    expiry = F.try_add(F.unix_micros("ts"), F.try_multiply(F.col("secs"), F.lit(1000000)))
    final = (tagged.join(last_seg, ["key", "seg"]).groupBy("key").agg(
        F.max_by("arg", F.when(F.col("ew"), F.col("op_id"))).alias("value"),
        F.max(F.when(F.col("ew"), F.col("op_id"))).alias("_last_write"),
        F.max_by(F.when(expiry < END_OF_TIME, F.timestamp_micros(expiry)),
                 F.when(F.col("ee"), F.col("op_id"))).alias("_exp"),
        F.max(F.when(F.col("ee"), F.col("op_id"))).alias("_last_exp")))
    writes = tagged.groupBy("key").agg(F.count_if("ew").alias("writes"))
    expire_at = F.when(F.col("_last_exp") > F.col("_last_write"), F.col("_exp"))
    return (final.where(F.col("_last_write").isNotNull()).join(writes, "key")
            .select("key", "value", "writes", expire_at.alias("expire_at")))


def counters(ops: DataFrame) -> DataFrame:
    """Net counter totals from INCR, DECR, INCRBY, DECRBY and INCRBYFLOAT, from zero."""
    ops = normalise(ops)
    n = decimal_long(F.get("args", 0))
    f = decimal_double(F.get("args", 0))
    no_args, one = F.col("nargs") == 0, F.col("nargs") == 1
    delta = (F.when((F.col("cmd") == "INCR") & no_args, F.lit(1.0))
             .when((F.col("cmd") == "DECR") & no_args, F.lit(-1.0))
             .when((F.col("cmd") == "INCRBY") & one, n.cast("double"))
             .when((F.col("cmd") == "DECRBY") & one, -n.cast("double"))
             .when((F.col("cmd") == "INCRBYFLOAT") & one, f))
    applied = ops.select("key", "cmd", delta.alias("delta")).where(F.col("delta").isNotNull())
    return applied.groupBy("key").agg(
        F.sum("delta").alias("total"), F.count(F.lit(1)).alias("ops"),
        F.max(F.col("cmd") == "INCRBYFLOAT").alias("has_float"))


def hash_fields(ops: DataFrame) -> DataFrame:
    """Field maps per key after HSET, HSETNX, HDEL and HINCRBY.

    Per (key, field), an HDEL starts a new segment in which the field is
    absent until its first creating command. HSET always assigns; HSETNX
    assigns only as that first creating command; HINCRBY adds to the value
    of the last assignment (0 when none), and fails for good once that value
    is not an integer.
    """
    ops = normalise(ops)
    two, one = F.col("nargs") == 2, F.col("nargs") == 1
    n = decimal_long(F.get("args", 1))
    kind = (F.when((F.col("cmd") == "HSET") & two, F.lit("set"))
            .when((F.col("cmd") == "HSETNX") & two, F.lit("setnx"))
            .when((F.col("cmd") == "HDEL") & one, F.lit("del"))
            .when((F.col("cmd") == "HINCRBY") & two & n.isNotNull(), F.lit("incr")))
    rel = ops.select("key", F.get("args", 0).alias("field"), "op_id", kind.alias("kind"),
                     F.get("args", 1).alias("value"), n.alias("n")).where(F.col("kind").isNotNull())
    keys = ["key", "field"]
    seg = running(rel, keys, ["op_id"], _op_block(),
                  [("seg", "count", F.when(F.col("kind") == "del", F.lit(1)))])
    first = (seg.where(F.col("kind") != "del").groupBy(*keys, "seg")
             .agg(F.min("op_id").alias("_first")))
    seg = seg.join(first, [*keys, "seg"], "left")
    assigns = (F.col("kind") == "set") | ((F.col("kind") == "setnx") & (F.col("op_id") == F.col(
        "_first")))
    last_seg = seg.groupBy(*keys).agg(F.max("seg").alias("seg"))
    cur = seg.join(last_seg, [*keys, "seg"]).withColumn("_assign", F.coalesce(assigns, F.lit(False)))
    base = cur.groupBy(*keys).agg(
        F.max(F.when(F.col("_assign"), F.col("op_id"))).alias("_base_at"),
        F.max_by("value", F.when(F.col("_assign"), F.col("op_id"))).alias("_base"),
        F.min("_first").alias("_first"))
    incs = (cur.where(F.col("kind") == "incr").join(base, keys)
            .where(F.col("_base_at").isNull() | (F.col("op_id") > F.col("_base_at")))
            .groupBy(*keys).agg(F.sum("n").alias("_inc")))
    merged = base.join(incs, keys, "left").where(F.col("_first").isNotNull())
    base_int = decimal_long(F.col("_base"))
    value = (F.when(F.col("_base_at").isNull(), F.col("_inc").cast("string"))
             .when(F.col("_inc").isNull() | base_int.isNull(), F.col("_base"))
             .otherwise((base_int + F.col("_inc")).cast("string")))
    return merged.select("key", "field", value.alias("value"))


def list_elements(ops: DataFrame) -> DataFrame:
    """Lists per key after LPUSH, RPUSH, LPOP and RPOP, as ``(key, pos, value)``.

    The length after each command is a running sum clamped at zero (a pop of
    an empty list does nothing), which equals the running sum minus its
    running minimum. Effective pushes and pops move the head and tail
    positions; each pushed element gets a position from them, and the final
    list is the latest element written at every position between the final
    head and tail.
    """
    ops = normalise(ops)
    is_push = F.col("cmd").isin("LPUSH", "RPUSH") & (F.col("nargs") >= 1)
    is_pop = F.col("cmd").isin("LPOP", "RPOP") & (F.col("nargs") == 0)
    rel = ops.where(is_push | is_pop).select(
        "key", "op_id", "cmd", "args",
        F.when(is_push, F.col("nargs")).otherwise(F.lit(-1)).cast("long").alias("x"))
    # _s is the unclamped length before the command; its running minimum gives the clamp.
    step = running(rel, ["key"], ["op_id"], _op_block(), [("_s", "sum", F.col("x"))],
                   inclusive=False)
    step = step.withColumn("_s", F.coalesce("_s", F.lit(0)))
    step = running(step, ["key"], ["op_id"], _op_block(),
                   [("_min_s", "min", F.col("_s"))], inclusive=True)
    length_before = F.col("_s") - F.least(F.lit(0), F.col("_min_s"))
    step = step.withColumn("_eff_pop", F.col("cmd").isin("LPOP", "RPOP") & (length_before > 0))
    d_head = (F.when(F.col("cmd") == "LPUSH", -F.col("x"))
              .when((F.col("cmd") == "LPOP") & F.col("_eff_pop"), F.lit(1)).otherwise(F.lit(0)))
    d_tail = (F.when(F.col("cmd") == "RPUSH", F.col("x"))
              .when((F.col("cmd") == "RPOP") & F.col("_eff_pop"), F.lit(-1)).otherwise(F.lit(0)))
    ends = running(step.withColumn("_dh", d_head.cast("long")).withColumn("_dt", d_tail.cast("long")),
                   ["key"], ["op_id"], _op_block(),
                   [("_head", "sum", F.col("_dh")), ("_tail", "sum", F.col("_dt"))],
                   inclusive=False)
    ends = ends.withColumn("_head", F.coalesce("_head", F.lit(0))).withColumn(
        "_tail", F.coalesce("_tail", F.lit(0)))
    pushed = ends.where(F.col("cmd").isin("LPUSH", "RPUSH")).select(
        "key", "op_id", "cmd", "_head", "_tail", F.posexplode("args").alias("j", "value"))
    pos = F.when(F.col("cmd") == "LPUSH", F.col("_head") - F.col("j") - 1).otherwise(
        F.col("_tail") + F.col("j"))
    latest = (pushed.groupBy("key", pos.alias("p"))
              .agg(F.max_by("value", "op_id").alias("value")))
    final = ends.groupBy("key").agg(F.sum("_dh").alias("h"), F.sum("_dt").alias("t"))
    return (latest.join(final, "key").where((F.col("p") >= F.col("h")) & (F.col("p") < F.col("t")))
            .select("key", (F.col("p") - F.col("h")).alias("pos"), "value"))


def set_members(ops: DataFrame) -> DataFrame:
    """Members per set key after SADD and SREM: the latest command naming a member decides."""
    ops = normalise(ops)
    rel = ops.where(F.col("cmd").isin("SADD", "SREM") & (F.col("nargs") >= 1)).select(
        "key", "op_id", "cmd", F.explode("args").alias("member"))
    final = rel.groupBy("key", "member").agg(F.max_by("cmd", "op_id").alias("cmd"))
    present = final.where(F.col("cmd") == "SADD").select("key", "member")
    cards = present.groupBy("key").agg(F.count(F.lit(1)).alias("card"))
    return present.join(cards, "key")


def sorted_set_scores(ops: DataFrame) -> DataFrame:
    """Scores per (key, member) after ZADD, ZINCRBY and ZREM.

    The last ZADD or ZREM is the member's reset; the score is that ZADD's
    score (0 after a ZREM or with no reset) plus the ZINCRBYs after it. A
    member exists if its reset is a ZADD or some ZINCRBY follows the reset.
    """
    ops = normalise(ops)
    two, one = F.col("nargs") == 2, F.col("nargs") == 1
    score = decimal_double(F.get("args", 0))
    kind = (F.when((F.col("cmd") == "ZADD") & two & score.isNotNull(), F.lit("add"))
            .when((F.col("cmd") == "ZINCRBY") & two & score.isNotNull(), F.lit("incr"))
            .when((F.col("cmd") == "ZREM") & one, F.lit("rem")))
    member = F.when(F.col("cmd") == "ZREM", F.get("args", 0)).otherwise(F.get("args", 1))
    rel = ops.select("key", member.alias("member"), "op_id", kind.alias("kind"),
                     score.alias("score")).where(F.col("kind").isNotNull())
    keys = ["key", "member"]
    resets = (rel.where(F.col("kind") != "incr").groupBy(*keys)
              .agg(F.max_by(F.struct("op_id", "kind", "score"), "op_id").alias("_r")))
    incs = (rel.where(F.col("kind") == "incr").join(resets, keys, "left")
            .where(F.col("_r").isNull() | (F.col("op_id") > F.col("_r.op_id")))
            .groupBy(*keys).agg(F.sum("score").alias("_inc")))
    merged = resets.join(incs, keys, "full")
    base = F.when(F.col("_r.kind") == "add", F.col("_r.score")).otherwise(F.lit(0.0))
    exists = (F.col("_r.kind") == "add") | F.col("_inc").isNotNull()
    return merged.where(exists).select(*keys, (base + F.coalesce("_inc", F.lit(0.0))).alias(
        "score"))


def bit_values(ops: DataFrame) -> DataFrame:
    """Latest value per (key, offset) of valid SETBIT commands."""
    ops = normalise(ops)
    off = decimal_long(F.get("args", 0))
    v = F.get("args", 1)
    ok = ((F.col("cmd") == "SETBIT") & (F.col("nargs") == 2) & off.between(0, (1 << 32) - 1)
          & v.isin("0", "1"))
    return (ops.where(ok).groupBy("key", off.alias("offset"))
            .agg(F.max_by(v, "op_id").cast("int").alias("bit")))


GEO_LAT_LIMIT = 85.05112878


def geo_positions(ops: DataFrame) -> DataFrame:
    """Latest valid GEOADD position per (key, member), with the winning op_id."""
    ops = normalise(ops)
    lon = decimal_double(F.get("args", 0))
    lat = decimal_double(F.get("args", 1))
    ok = ((F.col("cmd") == "GEOADD") & (F.col("nargs") == 3) & lon.between(-180, 180)
          & lat.between(-GEO_LAT_LIMIT, GEO_LAT_LIMIT))
    return (ops.where(ok).groupBy("key", F.get("args", 2).alias("member"))
            .agg(F.max_by(F.struct(lon.alias("lon"), lat.alias("lat"), F.col("op_id")), "op_id")
                 .alias("_p"))
            .select("key", "member", "_p.lon", "_p.lat", "_p.op_id"))
