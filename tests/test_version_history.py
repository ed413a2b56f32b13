"""The version history of a table against a replay of its change log."""

import random

from conftest import assert_same_rows, rows_of_spark
from pyspark.sql import functions as F
from eventide.plans import players as P


def replay(snapshot, log):
    """{(id, history_no): (from, to, a, b, version)} change by change."""
    now = {i: [None, None, a, b, v] for i, a, b, v in snapshot}
    history = {i: [row] for i, row in now.items()}
    for lsn, op, i, given, a, b in sorted(log):
        old = now.get(i)
        if op == "UPDATE" and old is None:
            continue
        if old:
            old[1] = lsn
            del now[i]
        if op != "DELETE":
            new = {"a": a, "b": b}
            if op == "UPDATE":
                new = {"a": old[2], "b": old[3]} | {c: new[c] for c in given}
            now[i] = [lsn, None, new["a"], new["b"], old[4] + 1 if op == "UPDATE" else 1]
            history.setdefault(i, []).append(now[i])
    return sorted((i, n, *row) for i, rows in history.items() for n, row in enumerate(rows, 1))


def test_players_at_any_position(spark, sf_dir):
    history = P.player_versions(spark, sf_dir).cache()
    now = history.where("to_lsn IS NULL").select(P.ALL_COLUMNS)
    assert_same_rows(rows_of_spark(now), rows_of_spark(P.player_partial_upsert(spark, sf_dir)), key_len=1)
    changes = P._changes(spark, sf_dir)
    at = changes.agg(F.percentile_approx("lsn", 0.5)).first()[0]
    then = history.where(f"coalesce(from_lsn, -1) <= {at} AND coalesce(to_lsn, {at} + 1) > {at}").select(P.ALL_COLUMNS)
    want = P.upsert_players(P._players(spark, sf_dir), changes.where(F.col("lsn") <= at))
    assert_same_rows(rows_of_spark(then), rows_of_spark(want), key_len=1)
