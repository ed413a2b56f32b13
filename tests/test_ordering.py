from pyspark.sql import Window
from pyspark.sql import functions as F

from eventide.operators.ordering import block_by, number_rows, running, with_balanced_blocks


def _skewed(spark):
    # Made-up rows: nine in ten share one key and one timestamp.
    return spark.range(0, 3000).select(
        F.when(F.col("id") % 10 < 9, F.lit("hot")).otherwise(F.concat(F.lit("k"), F.col("id") % 7))
        .alias("key"),
        F.when(F.col("id") % 10 < 9, F.lit(1000)).otherwise(F.col("id")).alias("ts"),
        F.col("id").alias("seq"), (F.col("id") * 37 % 101).alias("v"))


def test_balanced_blocks_number_rows_like_row_number(spark):
    df = _skewed(spark)
    blocked = with_balanced_blocks(df, ["key"], ["ts", "seq"], parts=7)
    got = number_rows(blocked, ["key"], ["ts", "seq"], F.col("_rblk"))
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("key").orderBy("ts", "seq")))
    assert sorted(got.select("seq", "n").collect()) == sorted(want.select("seq", "n").collect())
    assert blocked.where("key = 'hot'").select("_rblk").distinct().count() > 1


def test_running_folds_across_small_blocks(spark):
    df = _skewed(spark)
    got = running(df, ["key"], ["seq"], block_by("seq", 13),
                  [("mx", "max", F.col("v")), ("sm", "sum", F.col("v")), ("prev", "max",
                                                                         F.struct("seq", "v"))],
                  inclusive=True)
    w = Window.partitionBy("key").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("seq", F.max("v").over(w).alias("mx"), F.sum("v").over(w).alias("sm"))
    assert (sorted((r.seq, r.mx, r.sm) for r in got.collect())
            == sorted(tuple(r) for r in want.collect()))
    excl = running(df, ["key"], ["seq"], block_by("seq", 13), [("p", "max", F.struct("seq", "v"))],
                   inclusive=False)
    lag = df.select("seq", F.lag("v").over(Window.partitionBy("key").orderBy("seq")).alias("p"))
    assert (sorted((r.seq, r.p.v if r.p else None) for r in excl.collect())
            == sorted(tuple(r) for r in lag.collect()))
