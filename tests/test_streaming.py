"""Streaming arrival jobs give the batch results, also when stopped and restarted midway."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.plans.arrivals import arrival_dedup
from quarry.sources import xml_lines as X
from quarry.streaming import arrivals as S


def _land(spark, lines, landing, names):
    for name in names:
        lines.where(F.col("file") == name).coalesce(1).write.mode("overwrite").parquet(f"{landing}/{name}")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_ingest_resumes_and_matches_batch(spark, sf001, tmp_path):
    lines = spark.read.parquet(f"{sf001}/post_xml.parquet")
    names = [r[0] for r in lines.select("file").distinct().orderBy("file").collect()]
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    _land(spark, lines, landing, names[: len(names) // 2])
    S.start_dump_ingest(spark, landing, state, files_per_batch=3).awaitTermination()
    _land(spark, lines, landing, names[len(names) // 2:])
    _land(spark, lines, landing, names[:1])
    S.start_dump_ingest(spark, landing, state, files_per_batch=3).awaitTermination()
    assert _rows(S.newest_versions(spark, state)) == _rows(arrival_dedup(lines))
    quarantined = S.quarantine(spark, state).select("file", "line_no").distinct().count()
    assert quarantined == X.malformed_rows(lines).count()


def test_file_checks_match_batch_verdicts(spark, sf001, tmp_path):
    lines = spark.read.parquet(f"{sf001}/post_xml.parquet")
    names = [r[0] for r in lines.select("file").distinct().orderBy("file").collect()]
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    _land(spark, lines, landing, names)
    S.start_file_checks(spark, landing, state, files_per_batch=5).awaitTermination()
    assert _rows(S.file_verdicts(spark, state)) == _rows(X.file_verdicts(lines))


def test_hourly_activity_closes_hours_after_the_watermark(spark, tmp_path):
    # Made-up arrival lines, one file per batch: two rows of hour 10, later rows that move the
    # watermark past it (the hour closes), then a row of hour 10 that arrives after it closed.
    texts = ['<row Id="1" LastActivityDate="2025-01-01T10:05:00.000" />',
             '<row Id="2" LastActivityDate="2025-01-01T10:55:00.000" />',
             '<row Id="3" LastActivityDate="2025-01-01T20:00:00.000" />',
             '<row Id="4" LastActivityDate="2025-01-01T21:00:00.000" />',
             '<row Id="5" LastActivityDate="2025-01-01T10:30:00.000" />',
             '<row Id="6" LastActivityDate="2025-01-02T09:00:00.000" />']
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    for i, t in enumerate(texts):
        spark.createDataFrame([(f"posts-2025-01-0{i + 1}-s000.xml", 1, t)], "file string, line_no bigint, text string") \
            .coalesce(1).write.parquet(f"{landing}/f{i}")
    S.start_hourly_activity(spark, landing, state, delay="1 hour").awaitTermination()
    got = {(r["hour_start"].hour, r["activity"]) for r in S.hourly_counts(spark, state).collect()}
    assert (10, 2) in got and (10, 3) not in got and (20, 1) in got


def test_the_state_of_a_stream_lies_in_few_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(S, "STATE_PARTITIONS", 2)
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    landing, state = str(tmp_path / "landing"), tmp_path / "state"
    line = '<row Id="1" LastActivityDate="2025-01-01T10:00:00.000" />'  # made up
    spark.createDataFrame([("a", 1, line)], "file string, line_no bigint, text string").write.parquet(f"{landing}/a")
    S.start_hourly_activity(spark, landing, str(state)).awaitTermination()
    assert len([p for p in (state / "_checkpoint/state/0").iterdir() if p.name.isdigit()]) == 2
    assert spark.conf.get("spark.sql.shuffle.partitions") == partitions != "2"


def test_a_bucket_stays_one_file_however_many_tasks_merge_it(spark, tmp_path):
    table = str(tmp_path / "table")
    for batch in range(2):
        rows = spark.range(2000).selectExpr("id", f"{batch} as version", "repeat(uuid(), 40) as text").repartition(8)
        S.upsert_bucketed(rows, table, "id", ["version"], batch, buckets=4)
    assert S.read_bucketed(spark, table).where("version = 1").count() == 2000
    assert len(list((tmp_path / "table").glob("_bucket=*/*.parquet"))) == 4
