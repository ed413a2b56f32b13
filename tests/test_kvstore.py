import datetime as dt
import json
import math
import re

import pytest
from conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark

from eventide.plans import kvstore as kv

INT = re.compile(r"^[+-]?[0-9]+$")
NUM = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


@pytest.fixture(scope="module")
def log(spark, sf_dir):
    rows = spark.read.parquet(f"{sf_dir}/kv_ops.parquet").collect()
    return sorted(((r.op_id, r.ts, r.cmd.upper(), r.key, list(r.args)) for r in rows))


def _utc(ts):
    return ts.replace(tzinfo=None) if ts.tzinfo else ts


def replay(log):
    strings, writes, expire = {}, {}, {}
    hashes, lists, sets, zsets, bits, geo = {}, {}, {}, {}, {}, {}
    for op_id, ts, cmd, key, args in log:
        n = len(args)
        if cmd in ("SET", "GETSET", "SETNX") and n == 1:
            if cmd == "SETNX" and key in strings:
                continue
            strings[key] = args[0]
            writes[key] = writes.get(key, 0) + 1
            expire.pop(key, None)
        elif cmd == "DEL" and n == 0:
            strings.pop(key, None)
            expire.pop(key, None)
        elif cmd == "EXPIRE" and n == 1 and INT.match(args[0]) and key in strings:
            expire[key] = _utc(ts) + dt.timedelta(seconds=int(args[0]))
        elif cmd in ("HSET", "HSETNX") and n == 2:
            h = hashes.setdefault(key, {})
            if cmd == "HSET" or args[0] not in h:
                h[args[0]] = args[1]
        elif cmd == "HDEL" and n == 1:
            hashes.get(key, {}).pop(args[0], None)
        elif cmd == "HINCRBY" and n == 2 and INT.match(args[1]):
            h = hashes.setdefault(key, {})
            cur = h.get(args[0], "0")
            if INT.match(cur):
                h[args[0]] = str(int(cur) + int(args[1]))
        elif cmd in ("LPUSH", "RPUSH") and n >= 1:
            lst = lists.setdefault(key, [])
            for v in args:
                if cmd == "LPUSH":
                    lst.insert(0, v)
                else:
                    lst.append(v)
        elif cmd in ("LPOP", "RPOP") and n == 0:
            lst = lists.get(key, [])
            if lst:
                lst.pop(0 if cmd == "LPOP" else -1)
        elif cmd in ("SADD", "SREM") and n >= 1:
            s = sets.setdefault(key, set())
            for m in args:
                (s.add if cmd == "SADD" else s.discard)(m)
        elif cmd in ("ZADD", "ZINCRBY") and n == 2 and NUM.match(args[0]):
            z = zsets.setdefault(key, {})
            z[args[1]] = float(args[0]) + (z.get(args[1], 0.0) if cmd == "ZINCRBY" else 0.0)
        elif cmd == "ZREM" and n == 1:
            zsets.get(key, {}).pop(args[0], None)
        elif (cmd == "SETBIT" and n == 2 and INT.match(args[0]) and 0 <= int(args[0]) < 2**32
              and args[1] in ("0", "1")):
            bits.setdefault(key, {})[int(args[0])] = int(args[1])
        elif cmd == "GEOADD" and n == 3 and NUM.match(args[0]) and NUM.match(args[1]):
            lon, lat = float(args[0]), float(args[1])
            if -180 <= lon <= 180 and -85.05112878 <= lat <= 85.05112878:
                geo.setdefault(key, {})[args[2]] = (lon, lat, op_id)
    return dict(strings=strings, writes=writes, expire=expire, hashes=hashes, lists=lists,
                sets=sets, zsets=zsets, bits=bits, geo=geo)


@pytest.fixture(scope="module")
def state(log):
    return replay(log)


def test_string_values(spark, sf_dir, state):
    got = rows_of_spark(kv.kv_string_values(spark, sf_dir))
    want = [(k, v, state["writes"][k], state["expire"].get(k)) for k, v in state["strings"].items()]
    assert_same_rows(got, want, key_len=1)


def test_counters(spark, sf_dir):
    assert_same_rows(rows_of_spark(kv.kv_counters(spark, sf_dir)),
                     rows_of_duck(duck(sf_dir), kv.KV_COUNTERS_DUCKDB), key_len=1)


def test_hashes(spark, sf_dir, state):
    want = [(k, f, v) for k, h in state["hashes"].items() for f, v in h.items()]
    assert_same_rows(rows_of_spark(kv.kv_hashes(spark, sf_dir)), want, key_len=2)


def test_lists(spark, sf_dir, state):
    want = [(k, i, v) for k, lst in state["lists"].items() for i, v in enumerate(lst)]
    assert_same_rows(rows_of_spark(kv.kv_lists(spark, sf_dir)), want, key_len=2)


def test_list_replay_on_made_up_commands(spark):
    from eventide.operators.keyed import list_elements
    ops = [(1, "l", "RPUSH", ["a", "b"]), (2, "l", "LPOP", []), (3, "l", "LPOP", []),
           (4, "l", "LPOP", []), (5, "l", "LPUSH", ["x", "y"]), (6, "l", "RPOP", []),
           (7, "l", "RPUSH", ["z"]), (8, "m", "RPOP", [])]
    df = spark.createDataFrame(ops, "op_id long, key string, cmd string, args array<string>")
    got = sorted((r.key, r.pos, r.value) for r in list_elements(df).collect())
    assert got == [("l", 0, "y"), ("l", 1, "z")]


def test_sets_algebra_leaderboard(spark, sf_dir, state):
    want = [(k, m, len(s)) for k, s in state["sets"].items() for m in s]
    assert_same_rows(rows_of_spark(kv.kv_sets(spark, sf_dir)), want, key_len=2)
    tags = sorted(((-len(s), k) for k, s in state["sets"].items() if k.startswith("tags:") and s))
    a, b = tags[0][1], tags[1][1]
    sa, sb = state["sets"][a], state["sets"][b]
    want = ([("union", m, a, b) for m in sa | sb] + [("inter", m, a, b) for m in sa & sb]
            + [("diff", m, a, b) for m in sa - sb])
    assert_same_rows(rows_of_spark(kv.kv_set_algebra(spark, sf_dir)), want, key_len=2)
    want = []
    for k, z in state["zsets"].items():
        for i, (m, s) in enumerate(sorted(z.items(), key=lambda x: (x[1], x[0].encode()))):
            want.append((k, m, s, i))
    assert_same_rows(rows_of_spark(kv.kv_leaderboard(spark, sf_dir)), want, key_len=2)


def test_bitmaps(spark, sf_dir, state):
    want = []
    for k, b in state["bits"].items():
        ones = sorted(o for o, v in b.items() if v)
        want.append((k, len(ones), sum(1 for o in ones if o < 7), ones[0] if ones else None,
                     "".join("1" if b.get(i) == 1 else "0" for i in range(31))))
    assert_same_rows(rows_of_spark(kv.kv_sign_in_bitmaps(spark, sf_dir)), want, key_len=1)


def test_pf_counts_within_bound(spark, sf_dir, log):
    exact = {}
    for _, _, cmd, key, args in log:
        if cmd == "PFADD":
            exact.setdefault(key, set()).update(args)
            m = re.match(r"^uv:([^:]+):([^:]+)$", key)
            if m:
                exact.setdefault(f"uv:{m.group(1)}:all", set()).update(args)
    got = {r.key: r.estimate for r in kv.kv_pf_counts(spark, sf_dir).collect()}
    assert set(got) == set(exact)
    for k, s in exact.items():
        assert abs(got[k] - len(s)) <= (2 if len(s) < 100 else 0.025 * len(s))


def test_hot_and_matching_keys(spark, sf_dir, log, state):
    as_of = max(_utc(t) for _, t, _, _, _ in log)
    counts = {}
    for _, t, _, k, _ in log:
        if as_of - dt.timedelta(hours=24) < _utc(t) <= as_of:
            counts[k] = counts.get(k, 0) + 1
    top = sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:10]
    want = [(i + 1, k, c, state["strings"].get(k)) for i, (k, c) in enumerate(top)]
    assert_same_rows(rows_of_spark(kv.kv_hot_keys(spark, sf_dir)), want, key_len=2)
    import fnmatch
    keys = {k for _, _, _, k, _ in log}
    want = [(p, k) for p in kv.KV_PATTERNS for k in keys if fnmatch.fnmatchcase(k, p)]
    assert_same_rows(rows_of_spark(kv.kv_match_keys(spark, sf_dir)), want)


def _hav(la1, lo1, la2, lo2):
    p1, p2 = math.radians(la1), math.radians(la2)
    a = (math.sin(math.radians(la2 - la1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lo2 - lo1) / 2) ** 2)
    return 2 * 6371.0088 * math.asin(min(1.0, math.sqrt(a)))


def test_geo(spark, sf_dir, state):
    geo = state["geo"]
    want = [(k, m, lon, lat, o) for k, g in geo.items() for m, (lon, lat, o) in g.items()]
    assert_same_rows(rows_of_spark(kv.kv_geo_positions(spark, sf_dir)), want, key_len=2)
    want = []
    for k, g in geo.items():
        ref = min(g)
        for m, (lon, lat, _) in g.items():
            d = _hav(lat, lon, g[ref][1], g[ref][0])
            want.append((k, m, ref, d, d / 1.609344))
    assert_same_rows(rows_of_spark(kv.geo_distance(spark, sf_dir)), want, key_len=2)
    want = []
    for c, la, lo in kv.CENTRES:
        near = sorted((_hav(la, lo, lat, lon), k, m) for k, g in geo.items()
                      for m, (lon, lat, _) in g.items() if _hav(la, lo, lat, lon) <= 10)
        want += [(c, i + 1, k, m, d) for i, (d, k, m) in enumerate(near[:10])]
    assert_same_rows(rows_of_spark(kv.geo_radius(spark, sf_dir)), want, key_len=2)
    cent = {r.key: r for r in kv.geo_centroid(spark, sf_dir).collect()}
    for k, g in geo.items():
        assert abs(cent[k].lat - sum(v[1] for v in g.values()) / len(g)) < 1e-9
    lines = {r.key: r for r in kv.geo_line(spark, sf_dir).collect()}
    for k, g in geo.items():
        pts = [[lon, lat] for lon, lat, _ in sorted(g.values(), key=lambda v: v[2])]
        assert json.loads(lines[k].line) == {"type": "LineString", "coordinates": pts}
        assert lines[k].complete
    cells = {r.cell: r.points for r in kv.geo_cells(spark, sf_dir).collect()}
    assert sum(cells.values()) == sum(len(g) for g in geo.values())
    bounds = {r.key: r for r in kv.geo_bounds(spark, sf_dir).collect()}
    assert all(bounds[k].top >= bounds[k].bottom for k in geo)


def test_geohash_known_value():
    import numpy as np

    from eventide.functions.geo import geohash_values
    assert geohash_values(np.array([57.64911]), np.array([10.40744]), 5) == ["u4pru"]
