import json

from eventide.sources.files import file_inventory


def test_file_inventory(spark, tmp_path):
    made = {"x.txt": "hello", "empty": "", "a b/c=1/%41/é.txt": "é", "a b/.hidden": "12", "a b/_temp/q?.x": "1"}
    for name, text in made.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)
    (tmp_path / "no files").mkdir()
    for path in (str(tmp_path), f"file://{tmp_path}", f"file:{tmp_path}/"):
        rows = file_inventory(spark, path).collect()
        assert {r.path: r.size for r in rows} == {name: len(text.encode()) for name, text in made.items()}
        assert all(r.modified for r in rows)
    assert file_inventory(spark, str(tmp_path / "no files")).count() == 0


def test_delimited_round_trip_with_quarantine(spark, tmp_path):
    from pyspark.sql import types as T

    from eventide.sources.sinks import write_delimited
    from eventide.sources.text import read_delimited
    # Made-up sensor lines for the test; the third has a bad number.
    (tmp_path / "in.csv").write_text("a,1,20.5\nb,2,\nc,x,1.0\n")
    schema = T.StructType([T.StructField("name", T.StringType()),
                           T.StructField("ts", T.LongType()),
                           T.StructField("temperature", T.DoubleType())])
    rows = read_delimited(spark, str(tmp_path / "in.csv"), schema).collect()
    good = [(r.name, r.ts, r.temperature) for r in rows if r._corrupt_record is None]
    assert good == [("a", 1, 20.5), ("b", 2, None)]
    assert [r._corrupt_record for r in rows if r._corrupt_record] == ["c,x,1.0"]
    df = spark.createDataFrame(good, schema)
    write_delimited(df, str(tmp_path / "out"))
    back = read_delimited(spark, str(tmp_path / "out"), schema, quarantine=False).collect()
    assert sorted((r.name, r.ts, r.temperature) for r in back) == good


def _calls(folder):
    import glob
    return [json.loads(line) for p in glob.glob(f"{folder}/*.jsonl") for line in open(p)]


def test_injected_hash_and_document_writers(spark, tmp_path):
    from eventide.sources.sinks import documents_without_nulls, write_documents, write_hash
    folder = str(tmp_path)

    def _file_writer(folder):
        """A stand-in store client: appends each call as a JSON line to a per-task file."""
        import json as js
        import os
        import uuid
        path = os.path.join(folder, uuid.uuid4().hex + ".jsonl")

        class Writer:
            def _put(self, record):
                with open(path, "a") as f:
                    f.write(js.dumps(record) + "\n")

            def hset(self, name, field, value):
                self._put(["hset", name, field, value])

            def index(self, index, doc_id, source):
                self._put(["index", index, doc_id, source])
        return Writer()

    df = spark.createDataFrame([("s1", "20.5"), ("s2", "30.0")], "field string, value string")
    write_hash(df, "sensor_temp", "field", "value", lambda: _file_writer(folder))
    docs = documents_without_nulls(
        spark.createDataFrame([(1, "ann", None), (2, None, 3.5)], "id long, name string, h double"),
        "id")
    write_documents(docs, "players", "source", lambda: _file_writer(folder), id_col="doc_id")
    calls = _calls(folder)
    assert sorted(c[2:] for c in calls if c[0] == "hset") == [["s1", "20.5"], ["s2", "30.0"]]
    indexed = {c[2]: json.loads(c[3]) for c in calls if c[0] == "index"}
    assert indexed == {"1": {"id": 1, "name": "ann"}, "2": {"id": 2, "h": 3.5}}
