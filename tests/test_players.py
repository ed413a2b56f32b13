import json

import pytest
from conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark

from eventide.plans import players as pl

FIELDS = pl.FIELD_NAMES
INT_COLS = {"draft", "play_year", "age"}


def _conforms(doc):
    try:
        d = json.loads(doc)
    except (TypeError, ValueError):
        return None
    if not isinstance(d, dict) or any(k not in FIELDS for k in d):
        return None
    for k, v in d.items():
        if v is None:
            continue
        if k in INT_COLS:
            if not (isinstance(v, int) and not isinstance(v, bool) and -2**31 <= v < 2**31):
                return None
        elif k == "birth_day":
            if not (isinstance(v, int) and not isinstance(v, bool) and -2**63 <= v < 2**63):
                return None
        elif k == "height_value":
            if not (isinstance(v, (int, float)) and not isinstance(v, bool)):
                return None
        elif not isinstance(v, str):
            return None
    return d


def _replay(spark, sf_dir, changes_filter=None):
    snap = {r.id: r.asDict() for r in spark.read.parquet(f"{sf_dir}/players.parquet").collect()}
    rows = sorted(spark.read.parquet(f"{sf_dir}/player_changes.parquet").collect(),
                  key=lambda r: r.lsn)
    seen = set()
    for r in rows:
        sig = (r.txn_id, r.commit_ts, r.op, r.id, r.base_version, r.fields)
        if sig in seen:
            continue
        seen.add(sig)
        if changes_filter and not changes_filter(r):
            continue
        if r.op == "DELETE":
            snap.pop(r.id, None)
            continue
        d = _conforms(r.fields)
        if d is None:
            continue
        if r.op == "INSERT":
            row = {k: None for k in FIELDS}
            row.update(d)
            row.update(id=r.id, version=1)
            snap[r.id] = row
        elif r.id in snap:
            snap[r.id].update(d)
            snap[r.id]["version"] += 1
    return snap


def _as_rows(snap):
    cols = [n for n, _ in pl.PLAYER_FIELDS]
    return [tuple(float(v) if k == "height_value" and v is not None else v
                  for k, v in ((c, row[c]) for c in cols)) for row in snap.values()]


def test_partial_upsert_matches_replay(spark, sf_dir):
    got = rows_of_spark(pl.player_partial_upsert(spark, sf_dir))
    assert_same_rows(got, _as_rows(_replay(spark, sf_dir)), key_len=1)


def test_until_with_skips_matches_replay(spark, sf_dir):
    import datetime as dt
    changes = spark.read.parquet(f"{sf_dir}/player_changes.parquet").collect()
    skip = {r.txn_id for r in changes if r.op == "DELETE"}
    until = dt.datetime(2026, 3, 5, 12, tzinfo=dt.timezone.utc)

    def keep(r):
        ts = r.commit_ts if r.commit_ts.tzinfo else r.commit_ts.replace(tzinfo=dt.timezone.utc)
        return ts <= until and r.txn_id not in skip
    got = rows_of_spark(pl.apply_player_changes_until(spark, sf_dir))
    assert_same_rows(got, _as_rows(_replay(spark, sf_dir, keep)), key_len=1)


def test_conformance_matches_python_check(spark, sf_dir):
    accepted = {r.lsn for r in pl.conform_player_changes(spark, sf_dir).collect()}
    rejected = {r.lsn for r in pl.rejected_player_changes(spark, sf_dir).collect()}
    rows = spark.read.parquet(f"{sf_dir}/player_changes.parquet").collect()
    want = {r.lsn for r in rows if r.op != "DELETE" and _conforms(r.fields) is not None}
    assert accepted == want
    assert rejected == {r.lsn for r in rows if r.op != "DELETE"} - want
    assert rejected


def test_versioned_updates_match_replay(spark, sf_dir, tmp_path):
    snap = {r.id: r.version for r in spark.read.parquet(f"{sf_dir}/players.parquet").collect()}
    rows = sorted(spark.read.parquet(f"{sf_dir}/player_changes.parquet").collect(),
                  key=lambda r: r.lsn)
    want = []
    for r in rows:
        if r.op != "DELETE" and _conforms(r.fields) is None:
            continue
        if r.op == "INSERT":
            snap[r.id] = 1
        elif r.op == "DELETE":
            snap.pop(r.id, None)
        else:
            ok = r.id in snap and r.base_version == snap[r.id]
            if ok:
                snap[r.id] = r.base_version + 1
            want.append((r.lsn, r.id, ok, snap[r.id] if ok else None))
    players, changes = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("players", "player_changes"))
    got = rows_of_spark(pl.update_versioned(players, changes, str(tmp_path)))
    assert_same_rows(got, want, key_len=1)
    written = spark.read.parquet(str(tmp_path / "players"))
    assert {r.id: r.version for r in written.collect()} == snap


def test_undo_log_restores_snapshot(spark, sf_dir):
    final = _replay(spark, sf_dir)
    log = sorted(pl.player_undo_log(spark, sf_dir).collect(), key=lambda r: r.undo_seq)
    assert [r.undo_seq for r in log] == list(range(1, len(log) + 1))
    assert all(a.lsn > b.lsn for a, b in zip(log, log[1:]))
    state = {k: {c: v[c] for c in FIELDS} for k, v in final.items()}
    for r in log:
        if r.op == "DELETE":
            state.pop(r.id)
        elif r.op == "INSERT":
            state[r.id] = json.loads(r.fields)
        else:
            state[r.id].update(json.loads(r.fields))
    snap = {r.id: {c: r[c] for c in FIELDS}
            for r in spark.read.parquet(f"{sf_dir}/players.parquet").collect()}
    assert state.keys() == snap.keys()
    for k in snap:
        for c in FIELDS:
            a, b = state[k][c], snap[k][c]
            assert (a == b) or (isinstance(a, (int, float)) and abs(a - b) < 1e-9), (k, c, a, b)


def test_change_history_and_index_sync(spark, sf_dir):
    hist = pl.player_change_history(spark, sf_dir).collect()
    assert len(hist) == spark.read.parquet(f"{sf_dir}/players.parquet").count()
    assert all([c.lsn for c in h.changes] == sorted(c.lsn for c in h.changes) for h in hist)
    docs = pl.player_index_sync(spark, sf_dir).collect()
    assert all(None not in json.loads(d.source).values() for d in docs)
    assert all(json.loads(d.source)["id"] == int(d.doc_id) for d in docs)


def test_shards_prune_to_one_folder(spark, sf_dir):
    shards = pl.player_shards(spark, sf_dir)
    assert shards.where("shard2 <> pmod(id, 2) OR shard3 <> pmod(id, 3)").count() == 0
    path = shards.inputFiles()[0].rsplit("/shard2=", 1)[0]
    some = shards.first().id
    one = pl.lookup_player(spark, path, some)
    assert one.count() == 1
    plan = one._jdf.queryExecution().executedPlan().toString()
    pruned = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "shard2" in pruned and "shard3" in pruned


ORACLES = [
    (pl.player_team_terms, pl.PLAYER_TEAM_TERMS_DUCKDB, 1),
    (pl.player_height_stats, pl.PLAYER_HEIGHT_STATS_DUCKDB, None),
    (pl.player_multi_facets, pl.PLAYER_MULTI_FACETS_DUCKDB, 2),
    (pl.player_nested_buckets, pl.PLAYER_NESTED_BUCKETS_DUCKDB, 3),
    (pl.player_filter_buckets, pl.PLAYER_FILTER_BUCKETS_DUCKDB, 1),
    (pl.player_height_histogram, pl.PLAYER_HEIGHT_HISTOGRAM_DUCKDB, 1),
    (pl.player_top_metrics, pl.PLAYER_TOP_METRICS_DUCKDB, 1),
]


@pytest.mark.parametrize("fn,sql,key_len", ORACLES, ids=[f.__name__ for f, _, _ in ORACLES])
def test_player_facets_match_reference_sql(spark, sf_dir, fn, sql, key_len):
    assert_same_rows(rows_of_spark(fn(spark, sf_dir)), rows_of_duck(duck(sf_dir), sql),
                     key_len=key_len)


def test_ranges_matrix_summary_prefixes(spark, sf_dir):
    con = duck(sf_dir)
    ages = {r.range_key: r.doc_count for r in pl.player_age_ranges(spark, sf_dir).collect()}
    assert ages["25-30"] == con.execute(
        "SELECT count(*) FROM players WHERE age >= 25 AND age < 30").fetchall()[0][0]
    births = {r.range_key: r.doc_count for r in pl.player_birth_ranges(spark, sf_dir).collect()}
    assert births["1995-01-01-*"] == con.execute(
        "SELECT count(*) FROM players WHERE birth_day >= 788918400000").fetchall()[0][0]
    m = {(r.field, r.other_field): r for r in pl.player_matrix_stats(spark, sf_dir).collect()}
    want = con.execute("""SELECT corr(height_value, age), covar_samp(height_value, age),
        kurtosis_pop(age), skewness(age) FROM players
        WHERE height_value IS NOT NULL AND age IS NOT NULL AND play_year IS NOT NULL""").fetchall()[0]
    assert abs(m[("height_value", "age")].correlation - want[0]) < 1e-9
    assert abs(m[("height_value", "age")].covariance - want[1]) < 1e-9
    assert abs(m[("age", "age")].kurtosis - want[2]) < 1e-6
    s = pl.team_bucket_summary(spark, sf_dir).first()
    means = con.execute("""SELECT team_name_en, avg(height_value) m FROM players
        WHERE team_name_en IS NOT NULL GROUP BY 1 HAVING m IS NOT NULL""").fetchall()
    hi, lo = max(m for _, m in means), min(m for _, m in means)
    assert abs(s.max_value - hi) < 1e-12 and abs(s.min_value - lo) < 1e-12
    assert s.max_teams == sorted(t for t, m in means if m == hi)
    assert s.min_teams == sorted(t for t, m in means if m == lo)
    assert s.buckets == len(means)
    assert abs(s.sum_value - sum(m for _, m in means)) < 1e-9
    p = {r.prefix_len: r for r in pl.name_prefix_selectivity(spark, sf_dir).collect()}
    assert sorted(p) == list(range(11))
    assert p[0].distinct_values == con.execute(
        "SELECT count(DISTINCT display_name_en) FROM players").fetchall()[0][0]
