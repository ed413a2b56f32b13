import pytest
from pyspark.sql import functions as F

from eventide.operators.windows import contending_panes, sliding_pane_counts, top_n_per_group, windows_of_panes


def _panes(spark):
    """Made-up counts of 200 keys in 40 slides: few keys are busy, many tie, and a slide, a key and a time are missing."""
    return spark.createDataFrame(
        [(key, 300 * slide, 1 + (12 // (key + 1) if (key + slide) % 3 else 0))
         for key in range(200) for slide in range(40) if (key < 6 or (7 * key + slide) % 20 == 0) and slide != 20]
        + [(None, 300, 9), (None, 600, 1), (1, None, 2), (2, None, 1)] + [(key, 99_000, 1) for key in (5, 3)],
        "key long, pane_end long, cnt long")


def test_contending_panes_rank_like_all_panes(spark):
    panes = _panes(spark)

    def ranked(counts):
        windows = windows_of_panes(counts, ["key"], 3600, 300)
        return set(top_n_per_group(windows, ["window_end"], [F.desc("cnt"), F.asc("key")], 3).collect())
    few = contending_panes(panes, ["key"], "pane_end", "cnt", 3300, 3)
    assert ranked(few) == ranked(panes)
    assert few.count() < panes.count() / 2


def test_panes_are_all_kept_when_every_count_ties(spark):
    panes = _panes(spark).withColumn("cnt", F.lit(1).cast("long"))
    assert contending_panes(panes, ["key"], "pane_end", "cnt", 3300, 3).count() == panes.count()


def test_best_counts_are_those_of_all_counts(spark):
    """Also with repeated rows and without a key or a time."""
    rows = _panes(spark).select("key", F.col("pane_end").alias("ts"), F.explode(F.sequence(F.lit(1), "cnt")))

    def ranked(**given):
        counts = sliding_pane_counts(rows, ["key"], F.col("ts"), 3600, 300, **given)
        return set(top_n_per_group(counts, ["window_end"], [F.desc("cnt"), F.asc("key")], 3).collect())
    assert ranked(best=3) == ranked()
    with pytest.raises(ValueError, match="skip windows"):
        ranked(best=3, first_window=F.lit(1))
