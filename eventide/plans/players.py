"""Jobs over the ``players`` table and its change feed ``player_changes``.

Two families: keeping a table in step with a change log (conformance,
upserts, optimistic locking, point-in-time rebuilds, undo logs, index sync,
sharded layout) and faceted statistics over the table (terms, ranges,
histograms, moments, bucket pipelines).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.buckets import conditional_buckets, histogram, range_buckets, terms_buckets
from eventide.operators.changes import (apply_changes, conform_documents, drop_redeliveries,
                                        undo_log, version_history, versioned_updates)
from eventide.functions.time import utc_epoch_ms, utc_instant
from eventide.session import checkpoint_root, work_dir
from eventide.sources.sinks import (DocumentWriter, documents_without_nulls, write_documents,
                                    write_sharded)
from eventide.sources.tables import PLAYER_FIELDS, read_table

DOC_COLUMNS = [(n, t) for n, t in PLAYER_FIELDS if n not in ("id", "version")]
FIELD_NAMES = [n for n, _ in DOC_COLUMNS]
ALL_COLUMNS = [n for n, _ in PLAYER_FIELDS]


def _players(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "players")


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "player_changes")


def conform_changes(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed accepted changes (every DELETE, conforming INSERT/UPDATE) and the rejected ones."""
    docs = changes.where(F.col("op").isin("INSERT", "UPDATE"))
    accepted, rejected = conform_documents(docs, "fields", DOC_COLUMNS)
    deletes = changes.where(F.col("op") == "DELETE").select(
        *changes.columns, F.array().cast("array<string>").alias("present"),
        *[F.lit(None).cast(t).alias(n) for n, t in DOC_COLUMNS])
    return accepted.unionByName(deletes), rejected.select("lsn", "reason")


def conform_player_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted change documents, typed per players column; the rejected ones go to a quarantine table."""
    accepted, rejected = conform_changes(_changes(spark, data_dir))
    rejected.write.parquet(f"{work_dir(spark, 'player_changes')}/quarantine")
    return accepted.where(F.col("op") != "DELETE").select(
        "lsn", "op", "id", "present", *FIELD_NAMES)


def rejected_player_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine: change documents that do not fit the players schema, with a reason."""
    return conform_changes(_changes(spark, data_dir))[1]


def _effective_feed(changes: DataFrame) -> DataFrame:
    """Accepted, de-duplicated changes, checkpointed: the feed is read by several
    aggregations and joins, and parsing every document once is the costly part."""
    checkpoint_root(changes.sparkSession)
    accepted, _ = conform_changes(drop_redeliveries(changes, "lsn"))
    return accepted.checkpoint(eager=True)


def upsert_players(players: DataFrame, changes: DataFrame) -> DataFrame:
    applied = apply_changes(players, _effective_feed(changes), "id", "lsn", FIELD_NAMES)
    return applied.select(*ALL_COLUMNS)


def player_partial_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players after applying the change feed; written as a new table version."""
    result = upsert_players(_players(spark, data_dir), _changes(spark, data_dir))
    path = f"{work_dir(spark, 'players')}/version"
    result.write.parquet(path)
    return spark.read.schema(_players(spark, data_dir).schema).parquet(path)


def player_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state each player's row has had, with the log positions between which it was valid."""
    return version_history(_players(spark, data_dir), _effective_feed(_changes(spark, data_dir)), "id", "lsn", FIELD_NAMES)


def player_versioned_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which updates apply under optimistic locking, and the version they produce.

    The players table with those updates is written as a new version beside the outcomes.
    """
    return update_versioned(_players(spark, data_dir), _changes(spark, data_dir), work_dir(spark, "players"))


def update_versioned(players: DataFrame, changes: DataFrame, root: str) -> DataFrame:
    """Write ``outcomes`` and the updated ``players`` below ``root``; returns the outcomes."""
    spark = players.sparkSession
    checkpoint_root(spark)
    accepted = conform_changes(changes)[0].checkpoint()
    versioned_updates(players, accepted).select("lsn", "id", "applied", "new_version").write.parquet(
        f"{root}/outcomes")
    outcomes = spark.read.parquet(f"{root}/outcomes")
    kept = accepted.join(outcomes.where(~F.col("applied")), ["lsn", "id"], "left_anti")
    apply_changes(players, kept, "id", "lsn", FIELD_NAMES).select(*ALL_COLUMNS).write.parquet(f"{root}/players")
    return outcomes


UNTIL = "2026-03-05 12:00:00"


def rebuild_until(players: DataFrame, changes: DataFrame, until: str,
                  skip_txns: DataFrame) -> DataFrame:
    """The table as of ``until`` from the snapshot and the feed, leaving out ``skip_txns``."""
    kept = (changes.where(F.col("commit_ts") <= utc_instant(until))
            .join(skip_txns, "txn_id", "left_anti"))
    return upsert_players(players, kept)


def team_counts(players: DataFrame) -> DataFrame:
    """Derived table kept in step with a players table: players per team."""
    return players.groupBy("team_name_en").agg(F.count(F.lit(1)).alias("players"))


def apply_player_changes_until(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players as of 2026-03-05 12:00 UTC, leaving out transactions that delete anything."""
    changes = _changes(spark, data_dir)
    skip = changes.where(F.col("op") == "DELETE").select("txn_id").distinct()
    rebuilt = rebuild_until(_players(spark, data_dir), changes, UNTIL, skip)
    root = work_dir(spark, "players_until")
    rebuilt.write.parquet(f"{root}/players")
    stored = spark.read.parquet(f"{root}/players")
    team_counts(stored).write.parquet(f"{root}/team_counts")
    return stored


def player_undo_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverse of every effective change, newest first; applying it restores the snapshot."""
    return undo_log(_players(spark, data_dir), _effective_feed(_changes(spark, data_dir)),
                    FIELD_NAMES)


def player_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player with the ordered list of its raw change records (empty when none)."""
    changes = _changes(spark, data_dir).groupBy("id").agg(F.array_sort(F.collect_list(
        F.struct("lsn", "op", "commit_ts"))).alias("changes"))
    return (_players(spark, data_dir).select("id", "display_name_en").join(changes, "id", "left")
            .select("id", "display_name_en", F.coalesce(
                "changes", F.array().cast("array<struct<lsn:bigint,op:string,commit_ts:timestamp>>"))
                .alias("changes")))


def player_index_sync(spark: SparkSession, data_dir: str,
                      writer_factory: Callable[[], DocumentWriter] | None = None) -> DataFrame:
    """Index one search document per player, replaced by id; null fields are left out."""
    documents = documents_without_nulls(_players(spark, data_dir), "id")
    write_documents(documents, "players", "source", writer_factory, id_col="doc_id")
    return documents


def player_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players laid out by ``id mod 2`` and ``id mod 3``; returns the layout read back."""
    players = _players(spark, data_dir)
    sharded = players.select("id", F.pmod("id", F.lit(2)).cast("int").alias("shard2"),
                             F.pmod("id", F.lit(3)).cast("int").alias("shard3"),
                             "display_name_en")
    path = f"{work_dir(spark, 'player_shards')}/players"
    write_sharded(sharded, path, ["shard2", "shard3"])
    return spark.read.parquet(path).select("id", "shard2", "shard3", "display_name_en")


def lookup_player(spark: SparkSession, sharded_path: str, player_id: int) -> DataFrame:
    """Read one player from the sharded layout; the shard predicate prunes to one folder."""
    return (spark.read.parquet(sharded_path)
            .where((F.col("shard2") == player_id % 2) & (F.col("shard3") == player_id % 3)
                   & (F.col("id") == player_id)))


# --- facets and statistics --------------------------------------------------------------

def player_team_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten teams by player count with mean height, oldest age and the count left over."""
    terms = terms_buckets(_players(spark, data_dir), "team_name_en", 10, {
        "avg_height": F.avg("height_value"), "max_age": F.max("age")})
    return terms.select("team_name_en", "doc_count", "avg_height", "max_age", "rank",
                        "other_doc_count")


PLAYER_TEAM_TERMS_DUCKDB = """
WITH c AS (SELECT team_name_en, count(*) AS doc_count, avg(height_value) AS avg_height,
                  max(age) AS max_age FROM players WHERE team_name_en IS NOT NULL GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY doc_count DESC, team_name_en) AS rank FROM c)
SELECT team_name_en, doc_count, avg_height, max_age, rank,
       (SELECT sum(doc_count) FROM c) - (SELECT sum(doc_count) FROM r WHERE rank <= 10)
         AS other_doc_count
FROM r WHERE rank <= 10
"""


def player_height_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary and extended statistics of height, with row count against value count."""
    h = F.col("height_value")
    stats = _players(spark, data_dir).agg(
        F.count(F.lit(1)).alias("row_count"), F.count(h).alias("value_count"),
        F.min(h).alias("min"), F.max(h).alias("max"), F.avg(h).alias("avg"),
        F.sum(h).alias("sum"), F.sum(h * h).alias("sum_of_squares"),
        F.var_pop(h).alias("variance"), F.stddev_pop(h).alias("std_deviation"))
    return stats.withColumns({
        "std_upper": F.col("avg") + 2 * F.col("std_deviation"),
        "std_lower": F.col("avg") - 2 * F.col("std_deviation")})


PLAYER_HEIGHT_STATS_DUCKDB = """
SELECT count(*) AS row_count, count(height_value) AS value_count, min(height_value),
       max(height_value), avg(height_value), sum(height_value),
       sum(height_value * height_value), var_pop(height_value), stddev_pop(height_value),
       avg(height_value) + 2 * stddev_pop(height_value), avg(height_value) - 2 * stddev_pop(height_value)
FROM players
"""

FACETS = [("conference", "team_conference_en"), ("position", "position"), ("country", "country_en")]


def player_multi_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts by conference, by position and by country in one pass (grouping sets)."""
    players = _players(spark, data_dir).select(*[F.col(c).alias(f) for f, c in FACETS])
    names = [f for f, _ in FACETS]
    grouped = players.groupingSets([[n] for n in names], *names).agg(
        F.count(F.lit(1)).alias("doc_count"), F.grouping_id().alias("_gid"))
    facet = F.lit(None).cast("string")
    value = F.lit(None).cast("string")
    for i, n in enumerate(names):
        mask = (1 << len(names)) - 1 - (1 << (len(names) - 1 - i))
        facet = F.when(F.col("_gid") == mask, F.lit(n)).otherwise(facet)
        value = F.when(F.col("_gid") == mask, F.col(n)).otherwise(value)
    return (grouped.select(facet.alias("facet"), value.alias("value"), "doc_count")
            .where(F.col("value").isNotNull()))


PLAYER_MULTI_FACETS_DUCKDB = """
SELECT 'conference' AS facet, team_conference_en AS value, count(*) AS doc_count FROM players
WHERE team_conference_en IS NOT NULL GROUP BY 2
UNION ALL SELECT 'position', position, count(*) FROM players WHERE position IS NOT NULL GROUP BY 2
UNION ALL SELECT 'country', country_en, count(*) FROM players WHERE country_en IS NOT NULL GROUP BY 2
"""


def player_nested_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts by conference, team and position with mean age in leaves and parent counts."""
    p = _players(spark, data_dir)
    leaves = (p.where(F.col("team_conference_en").isNotNull() & F.col("team_name_en").isNotNull()
                      & F.col("position").isNotNull())
              .groupBy(F.col("team_conference_en").alias("conference"),
                       F.col("team_name_en").alias("team"), "position")
              .agg(F.count(F.lit(1)).alias("doc_count"), F.avg("age").alias("avg_age")))
    teams = (p.where(F.col("team_conference_en").isNotNull() & F.col("team_name_en").isNotNull())
             .groupBy(F.col("team_conference_en").alias("conference"),
                      F.col("team_name_en").alias("team"))
             .agg(F.count(F.lit(1)).alias("team_count")))
    confs = (p.where(F.col("team_conference_en").isNotNull())
             .groupBy(F.col("team_conference_en").alias("conference"))
             .agg(F.count(F.lit(1)).alias("conference_count")))
    return leaves.join(teams, ["conference", "team"]).join(confs, "conference").select(
        "conference", "team", "position", "doc_count", "avg_age", "team_count",
        "conference_count")


PLAYER_NESTED_BUCKETS_DUCKDB = """
WITH l AS (SELECT team_conference_en c, team_name_en t, position p, count(*) n, avg(age) a
           FROM players WHERE c IS NOT NULL AND t IS NOT NULL AND p IS NOT NULL GROUP BY ALL),
tt AS (SELECT team_conference_en c, team_name_en t, count(*) n FROM players
       WHERE c IS NOT NULL AND t IS NOT NULL GROUP BY ALL),
cc AS (SELECT team_conference_en c, count(*) n FROM players WHERE c IS NOT NULL GROUP BY ALL)
SELECT l.c, l.t, l.p, l.n, l.a, tt.n, cc.n FROM l JOIN tt USING (c, t) JOIN cc USING (c)
"""


def player_filter_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and mean age for named overlapping predicates and for players matching none."""
    tall = F.col("height_value") >= 2.05
    veteran = F.col("play_year") >= 10
    drafted = F.col("draft").isNotNull()
    none = ~(F.coalesce(tall, F.lit(False)) | F.coalesce(veteran, F.lit(False)) | drafted)
    return conditional_buckets(
        _players(spark, data_dir),
        [("tall", tall), ("veteran", veteran), ("drafted", drafted), ("other", none)],
        {"avg_age": ("avg", F.col("age"))}).select(
            "bucket", F.col("doc_count").cast("long"), "avg_age")


PLAYER_FILTER_BUCKETS_DUCKDB = """
SELECT 'tall', count(*) FILTER (WHERE height_value >= 2.05), avg(age) FILTER (WHERE height_value >= 2.05) FROM players
UNION ALL SELECT 'veteran', count(*) FILTER (WHERE play_year >= 10), avg(age) FILTER (WHERE play_year >= 10) FROM players
UNION ALL SELECT 'drafted', count(*) FILTER (WHERE draft IS NOT NULL), avg(age) FILTER (WHERE draft IS NOT NULL) FROM players
UNION ALL SELECT 'other',
  count(*) FILTER (WHERE NOT (coalesce(height_value >= 2.05, false) OR coalesce(play_year >= 10, false) OR draft IS NOT NULL)),
  avg(age) FILTER (WHERE NOT (coalesce(height_value >= 2.05, false) OR coalesce(play_year >= 10, false) OR draft IS NOT NULL))
FROM players
"""

AGE_RANGES = [("*-25", None, 25), ("25-30", 25, 30), ("30-35", 30, 35), ("35-*", 35, None)]


def player_age_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players per age range (lower bound inclusive), empty ranges kept."""
    counted = range_buckets(_players(spark, data_dir), F.col("age"), AGE_RANGES)
    lo = F.create_map(*[x for k, a, _ in AGE_RANGES for x in (F.lit(k), F.lit(a))])
    hi = F.create_map(*[x for k, _, b in AGE_RANGES for x in (F.lit(k), F.lit(b))])
    return counted.select("range_key", lo[F.col("range_key")].cast("int").alias("from_age"),
                          hi[F.col("range_key")].cast("int").alias("to_age"),
                          F.col("doc_count").cast("long"))


BIRTH_RANGES = [("*-1990-01-01", None, "1990-01-01"),
                ("1990-01-01-2000-01-01", "1990-01-01", "2000-01-01"),
                ("1995-01-01-*", "1995-01-01", None)]


def player_birth_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players per (overlapping) birth-date range with formatted keys."""
    born = F.col("birth_day")
    ranges = [(k, None if a is None else F.lit(utc_epoch_ms(a)),
               None if b is None else F.lit(utc_epoch_ms(b))) for k, a, b in BIRTH_RANGES]
    preds = []
    for key, lo, hi in ranges:
        cond = born.isNotNull()
        if lo is not None:
            cond = cond & (born >= lo)
        if hi is not None:
            cond = cond & (born < hi)
        preds.append((key, cond))
    counted = conditional_buckets(_players(spark, data_dir), preds, key_col="range_key")
    lo = F.create_map(*[x for k, a, _ in BIRTH_RANGES for x in (F.lit(k), F.lit(a))])
    hi = F.create_map(*[x for k, _, b in BIRTH_RANGES for x in (F.lit(k), F.lit(b))])
    return counted.select("range_key", F.to_date(lo[F.col("range_key")]).alias("from_date"),
                          F.to_date(hi[F.col("range_key")]).alias("to_date"),
                          F.col("doc_count").cast("long"))


def player_height_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Height histogram in 5 cm buckets from the lowest to the highest, gaps as zero rows."""
    bucket = (F.floor(F.round(F.col("height_value") * 100) / 5) * 5).cast("int")
    return histogram(_players(spark, data_dir), bucket, 5, {"avg_age": F.avg("age")},
                     bucket_col="bucket_cm").select("bucket_cm", F.col("doc_count").cast("long"),
                                                    "avg_age")


PLAYER_HEIGHT_HISTOGRAM_DUCKDB = """
WITH b AS (SELECT (floor(round(height_value * 100) / 5) * 5)::INT AS bucket_cm, age FROM players
           WHERE height_value IS NOT NULL),
r AS (SELECT unnest(range(min(bucket_cm), max(bucket_cm) + 1, 5)) AS bucket_cm FROM b)
SELECT r.bucket_cm, count(b.bucket_cm) AS doc_count, avg(b.age) AS avg_age
FROM r LEFT JOIN b USING (bucket_cm) GROUP BY 1
"""

MATRIX_FIELDS = ["height_value", "age", "play_year"]


def player_matrix_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moments, covariance and correlation of height, age and playing years on complete rows."""
    p = _players(spark, data_dir).select(*[F.col(c).cast("double").alias(c) for c in MATRIX_FIELDS])
    p = p.dropna()
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in MATRIX_FIELDS:
        aggs += [F.avg(c).alias(f"mean_{c}"), F.var_samp(c).alias(f"var_{c}"),
                 F.skewness(c).alias(f"skew_{c}"), F.kurtosis(c).alias(f"kurt_{c}")]
        for o in MATRIX_FIELDS:
            aggs += [F.covar_samp(c, o).alias(f"cov_{c}_{o}"), F.corr(c, o).alias(f"corr_{c}_{o}")]
    one = p.agg(*aggs)
    rows = F.array(*[F.struct(
        F.lit(c).alias("field"), F.lit(o).alias("other_field"), F.col("n").alias("count"),
        F.col(f"mean_{c}").alias("mean"), F.col(f"var_{c}").alias("variance"),
        F.col(f"skew_{c}").alias("skewness"), F.col(f"kurt_{c}").alias("kurtosis"),
        F.col(f"cov_{c}_{o}").alias("covariance"),
        (F.lit(1.0) if c == o else F.col(f"corr_{c}_{o}")).alias("correlation"))
        for c in MATRIX_FIELDS for o in MATRIX_FIELDS])
    return one.select(F.inline(rows))


def player_top_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team, the fields of its tallest player (ties by lowest id)."""
    p = _players(spark, data_dir).where(F.col("team_name_en").isNotNull()
                                        & F.col("height_value").isNotNull())
    best = F.max(F.struct(F.col("height_value"), (-F.col("id")).alias("neg_id"),
                          F.col("display_name_en")))
    return p.groupBy("team_name_en").agg(best.alias("_b")).select(
        "team_name_en", (-F.col("_b.neg_id")).alias("id"), F.col("_b.display_name_en").alias(
            "display_name_en"), F.col("_b.height_value").alias("height_value"))


PLAYER_TOP_METRICS_DUCKDB = """
SELECT team_name_en, arg_max(id, (height_value, -id)), arg_max(display_name_en, (height_value, -id)),
       max(height_value)
FROM players WHERE team_name_en IS NOT NULL AND height_value IS NOT NULL GROUP BY 1
"""


def team_bucket_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics over per-team mean heights: best and worst teams, mean, sum and count."""
    means = (_players(spark, data_dir).where(F.col("team_name_en").isNotNull())
             .groupBy("team_name_en").agg(F.avg("height_value").alias("m"))
             .where(F.col("m").isNotNull()))
    # Means are compared with their extremes below, so both must come from one computation.
    checkpoint_root(spark)
    means = means.checkpoint()
    s = means.agg(F.max("m").alias("max_value"), F.min("m").alias("min_value"),
                  F.avg("m").alias("avg_value"), F.sum("m").alias("sum_value"),
                  F.count(F.lit(1)).alias("buckets")).withColumn("_one", F.lit(1))
    # Only the teams tied at the extremes are gathered, never the list of all teams.
    extremes = (means.join(F.broadcast(s.select("max_value", "min_value")),
                           (F.col("m") == F.col("max_value")) | (F.col("m") == F.col("min_value")))
                .agg(F.array_sort(F.collect_list(F.when(F.col("m") == F.col("max_value"),
                                                        F.col("team_name_en")))).alias("max_teams"),
                     F.array_sort(F.collect_list(F.when(F.col("m") == F.col("min_value"),
                                                        F.col("team_name_en")))).alias("min_teams"))
                .withColumn("_one", F.lit(1)))
    return s.join(extremes, "_one").select("max_value", "max_teams", "min_value", "min_teams",
                                           "avg_value", "sum_value", "buckets")


def name_prefix_selectivity(spark: SparkSession, data_dir: str, longest: int = 10) -> DataFrame:
    """Distinct prefixes of player names per prefix length, and their share of all rows."""
    p = _players(spark, data_dir)
    name = F.col("display_name_en")
    aggs = [F.count(F.lit(1)).alias("rows"), F.count_distinct(name).alias("d0")]
    aggs += [F.count_distinct(F.substring(name, 1, k)).alias(f"d{k}") for k in range(1, longest + 1)]
    one = p.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(k).alias("prefix_len"), F.col(f"d{k}").alias("distinct_values"),
                              (F.col(f"d{k}") / F.col("rows")).alias("selectivity"))
                     for k in range(0, longest + 1)])
    return one.select(F.inline(rows))
