"""Seeds, the raw lake and refreshes keep every row and every character."""

from __future__ import annotations

import glob
import gzip
import json
import os
import tempfile

from pyspark.sql import functions as F

from tankobon.plans import export_jobs
from tankobon.sources import lake, seeds
from tankobon.sources.tables import load


def test_seed_round_trip_keeps_quotes_newlines_unicode(spark):
    df = spark.createDataFrame(
        [("a", 'say "hi", ok', "line1\nline2", "Đảo Hải Tặc 進撃", " edge ")],
        "k string, q string, n string, u string, e string")
    for profile in ("lean", "wide"):
        out = tempfile.mkdtemp(prefix="seed-") + "/t"
        seeds.write_seed_csv(df, out, profile)
        back = seeds.read_seed_csv(spark, out, df.schema)
        assert back.collect() == df.collect()


def test_empty_seed_keeps_its_header(spark):
    df = spark.createDataFrame([], "a string, b bigint")
    out = tempfile.mkdtemp(prefix="seed-") + "/t"
    seeds.write_seed_csv(df, out, "lean")
    heads = [open(p, encoding="utf-8").readline().strip()
             for p in glob.glob(f"{out}/*.csv")]
    assert '"a","b"' in heads or "a,b" in heads


def test_raw_lake_lands_every_row_once(spark, sf001):
    env = load(spark, sf001, "source_envelopes")
    root = tempfile.mkdtemp(prefix="lake-")
    lake.write_raw_lake(env, root)
    counts = lake.lake_partition_counts(spark, root)
    assert counts.agg(F.sum("rows")).first()[0] == env.count()
    files = glob.glob(f"{root}/source=*/YYYY=*/MM=*/DD=*/*.json.gz")
    assert files
    with gzip.open(files[0], "rt", encoding="utf-8") as f:
        doc = json.loads(f.readline())
    import hashlib
    assert doc["key_sha1"] == hashlib.sha1(doc["_id"].encode()).hexdigest()


def test_seed_round_trip_job_keeps_every_table(spark, sf001):
    rows = export_jobs.seed_csv_roundtrip(spark, sf001).collect()
    assert {r.table_name for r in rows} == set(export_jobs.SEED_ROUNDTRIP_TABLES)
    assert all(r.same and r.rows_written == r.rows_read for r in rows)


def test_materialize_replaces_the_target(spark, sf001):
    target = tempfile.mkdtemp(prefix="mat-") + "/t"
    spark.range(5).write.parquet(target)
    tags = load(spark, sf001, "tag_docs")
    export_jobs.materialize_table(tags, target, ["_id"])
    again = export_jobs.materialize_table(tags, target, ["_id"])
    assert again.columns == ["type", "attributes"]
    assert again.count() == tags.count()


def test_read_collection_tolerates_a_missing_collection(spark, sf001):
    got = {r.collection: (r.present, r.rows) for r in export_jobs.read_collection(spark, sf001).collect()}
    assert got["missing_docs"] == (False, 0)
    assert got["manga_docs"][0] and got["manga_docs"][1] == load(spark, sf001, "manga_docs").count()
    assert os.path.basename(sf001) == "sf0.01"


def test_json_exports_read_as_lines_or_array(spark):
    from tankobon.sources.tables import read_collection
    folder = tempfile.mkdtemp(prefix="json-")
    docs = [{"_id": "t1", "attributes": {"name": {"en": "A"}, "group": "genre", "version": 1}},
            {"_id": "t2", "attributes": {"name": {"en": "B"}, "group": "theme", "version": 2}}]
    with open(f"{folder}/tags.jsonl", "w", encoding="utf-8") as f:
        f.write("\n".join(json.dumps(d) for d in docs))
    with open(f"{folder}/tags.json", "w", encoding="utf-8") as f:
        json.dump(docs, f, indent=1)
    for path in (f"{folder}/tags.jsonl", f"{folder}/tags.json"):
        got = read_collection(spark, path, "tag_docs", ["_id", "attributes"]).collect()
        assert [(r._id, r.attributes.name["en"]) for r in got] == [("t1", "A"), ("t2", "B")]
    assert read_collection(spark, folder, "manga_docs") is None
