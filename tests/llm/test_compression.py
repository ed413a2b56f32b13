"""The compression classifier on held-out labels and on odd rows."""

import zlib

import numpy as np
from pyspark.sql import functions as F

from eventide.llm import compression
from eventide.sources.tables import read_table


def test_held_out_accuracy(spark, sf_dir):
    labels = read_table(spark, sf_dir, "labels")
    scores = compression.quality_scores(spark, sf_dir)
    assert scores.count() == read_table(spark, sf_dir, "documents").count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1
               and r.predicted == (r.score >= 0.3) for r in scores.collect())
    held = scores.where("held_out").join(labels, "doc_id").toPandas()
    good, bad = held.score[held.quality == 1].to_numpy(), held.score[held.quality == 0].to_numpy()
    assert (good[:, None] > bad).mean() > 0.95
    assert (held.predicted == held.quality).mean() > 0.9


def test_held_out_labels_are_never_read(spark, sf_dir):
    docs, labels = (read_table(spark, sf_dir, t) for t in ("documents", "labels"))
    turned = labels.withColumn("quality", F.when(compression.fold() == 0, 1 - F.col("quality")).otherwise(F.col("quality")))
    assert compression.fit(docs, labels) == compression.fit(docs, turned)


def test_odd_rows(spark):
    rows = [(n, "good words make sense. " * 20 if n % 2 else "$$ junk %% !! " * 30, n % 2) for n in range(200)]
    docs = spark.createDataFrame([*rows, (None, None, None), (500, "", 1), (501, "é" * 300_000, 7), (1, rows[1][1], 1)],
                                 "doc_id long, text string, row long")
    labels = docs.select("doc_id", F.col("row").alias("quality"))
    model = compression.fit(docs, labels)
    got = {r.row.doc_id: r.score for r in compression.score(docs, model).collect()}
    assert len(got) == 203 and all(0 <= s <= 1 for s in got.values()) and got[None] == got[500]
    assert min(got[n] for n in range(1, 200, 2)) > 0.7 and max(got[n] for n in range(0, 200, 2)) < 0.3
    assert compression.score(docs.limit(0), model).count() == 0
    unlabelled = compression.fit(docs, labels.limit(0))
    assert {r.score for r in compression.score(docs, unlabelled).collect()} == {0.5}


def test_pieces_hold_the_whole_text():
    text = np.random.default_rng(1).bytes(5000)
    assert b"".join(compression.pieces_of(text)) == text and compression.pieces_of(b"") == [b""]
