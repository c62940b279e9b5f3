"""Structured Streaming over arrival files as they land.

Arrival files land in a folder as Parquet files of ``(file, line_no, text)``
lines. Each job reads that folder with ``readStream`` and keeps its progress in
a checkpoint, so a restart resumes after the last committed micro-batch.

State that outlives a batch lives in **bucketed tables**: Parquet partitioned by
``pmod(xxhash64(key), buckets)``. A batch reads only the buckets its keys touch,
merges, and rewrites just those partitions (dynamic partition overwrite). The
merge keeps the greatest (or least) version per key, an operation that gives
the same table however often a batch or a file is replayed and in whatever
order files are processed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from quarry import schemas
from quarry.operators.bridge import post_tag_names
from quarry.sources import xml_lines as X
from quarry.sources.tables import stored

DEFAULT_BUCKETS = 64

#: Partitions of a stream's state. In every batch each of them reports to the driver on all of them, rows or none.
STATE_PARTITIONS = 24


def arrival_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Stream of arrival lines from Parquet files landing under ``landing/<name>/``."""
    return (spark.readStream.schema(schemas.POST_XML_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(f"{landing.rstrip('/')}/*/"))


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def pick_versions(df: DataFrame, key: str, order: Sequence[str], pick: str = "max") -> DataFrame:
    """One row per key: the greatest (``max``) or least (``min``) by ``order``, then the other columns."""
    others = [c for c in df.columns if c != key and c not in order]
    agg = F.max if pick == "max" else F.min
    best = df.groupBy(key).agg(agg(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in others])).alias("_v"))
    return best.select(*[F.col(key) if c == key else F.col(f"_v.{c}").alias(c) for c in df.columns])


def upsert_bucketed(batch: DataFrame, path: str, key: str, order: Sequence[str], batch_id: int,
                    pick: str = "max", buckets: int = DEFAULT_BUCKETS) -> None:
    """Merge ``batch`` into the bucketed table at ``path``, rewriting only the touched buckets."""
    spark = batch.sparkSession
    rows = batch.withColumn("_bucket", F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)))
    current = _read_or_none(spark, path)
    if current is not None:
        touched = rows.select("_bucket").distinct()  # at most ``buckets`` rows
        rows = current.join(F.broadcast(touched), "_bucket", "left_semi").select(*rows.columns).unionByName(rows)
    merged = pick_versions(rows, key, order, pick)
    scratch = f"{path.rstrip('/')}_pending/batch={batch_id}"
    merged.write.mode("overwrite").parquet(scratch)
    # A bucket is written by one task: else each task adds a file to every bucket, and the next batch reads them all.
    (spark.read.schema(merged.schema).parquet(scratch).repartition(buckets, "_bucket").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("_bucket").parquet(path))


def read_bucketed(spark: SparkSession, path: str) -> DataFrame | None:
    df = _read_or_none(spark, path)
    return None if df is None else df.drop("_bucket")


def _start(stream: DataFrame, checkpoint: str, handler, available_now: bool = True) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# --------------------------------------------------------------------------- newest versions

NEWEST_ORDER = ("LastActivityDate", "file", "line_no")


def start_dump_ingest(spark: SparkSession, landing: str, state: str, files_per_batch: int = 1,
                      available_now: bool = True, buckets: int = DEFAULT_BUCKETS) -> StreamingQuery:
    """Keep the newest version of every post as files land; quarantine malformed lines.

    Tables under ``state``: ``newest`` (bucketed by Id) and ``quarantine``
    (``file, line_no, text`` per malformed line, one folder per batch).
    """
    root = state.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = stored(X.parse_row_lines(batch), "parsed")
        parsed.where(F.col(X.CORRUPT).isNotNull()).select(
            "file", "line_no", F.col(X.CORRUPT).alias("text")).write.mode("overwrite").parquet(
            f"{root}/quarantine/batch={batch_id}")
        good = parsed.where(F.col(X.CORRUPT).isNull()).drop(X.CORRUPT)
        upsert_bucketed(good, f"{root}/newest", "Id", NEWEST_ORDER, batch_id, "max", buckets)

    return _start(arrival_stream(spark, landing, files_per_batch), f"{root}/_checkpoint", handle, available_now)


def newest_versions(spark: SparkSession, state: str) -> DataFrame:
    """The newest version per post kept by :func:`start_dump_ingest` (arrival columns)."""
    df = read_bucketed(spark, f"{state.rstrip('/')}/newest")
    cols = ["file", "line_no", *schemas.POSTS_NAMES]
    if df is None:
        schema = T.StructType([T.StructField("file", T.StringType()), T.StructField("line_no", T.LongType()),
                               *schemas.POSTS_SCHEMA.fields])
        return spark.createDataFrame([], schema)
    return df.select(*cols)


def quarantine(spark: SparkSession, state: str) -> DataFrame | None:
    return _read_or_none(spark, f"{state.rstrip('/')}/quarantine")


# --------------------------------------------------------------------------- file verdicts

def start_file_checks(spark: SparkSession, landing: str, state: str, files_per_batch: int = 1,
                      available_now: bool = True) -> StreamingQuery:
    """Check each landed file whole and load the accepted ones into a typed staging table.

    ``verdicts`` and ``staging`` are partitioned by file name and overwritten per
    file, so a file delivered twice gives one verdict and is loaded once.
    """
    root = state.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = stored(X.parse_row_lines(batch), "parsed")
        verdicts = stored(X.file_verdicts(batch, parsed), "verdicts")
        verdicts.withColumn("_file", F.col("file")).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("_file").parquet(f"{root}/verdicts")
        accepted = verdicts.where(F.col("status") == "accepted").select("file")  # at most files_per_batch rows
        rows = parsed.drop(X.CORRUPT).join(F.broadcast(accepted), "file", "left_semi")  # these have no malformed lines
        rows.withColumn("_file", F.col("file")).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("_file").parquet(f"{root}/staging")

    return _start(arrival_stream(spark, landing, files_per_batch), f"{root}/_checkpoint", handle, available_now)


def file_verdicts(spark: SparkSession, state: str) -> DataFrame:
    df = _read_or_none(spark, f"{state.rstrip('/')}/verdicts")
    if df is None:
        return spark.createDataFrame([], "file string, row_lines bigint, malformed_lines bigint, status string, "
                                         "rows_loaded bigint")
    return df.select("file", "row_lines", "malformed_lines", "status", "rows_loaded")


# --------------------------------------------------------------------------- new-question tag counts

FIRST_ORDER = ("file", "line_no")


def start_first_rows(spark: SparkSession, landing: str, state: str, files_per_batch: int = 1,
                     available_now: bool = True, buckets: int = DEFAULT_BUCKETS) -> StreamingQuery:
    """Keep each post's first arrival row (least file name, then line number)."""
    root = state.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        good = stored(X.well_formed_rows(batch).select("Id", "file", "line_no", "PostTypeId", "CreationDate", "Tags"), "parsed")
        upsert_bucketed(good, f"{root}/first_rows", "Id", FIRST_ORDER, batch_id, "min", buckets)

    return _start(arrival_stream(spark, landing, files_per_batch), f"{root}/_checkpoint", handle, available_now)


def new_question_tag_counts(spark: SparkSession, state: str, posts: DataFrame, tags: DataFrame) -> DataFrame:
    """Questions per creation day and known tag name among posts first seen in the arrivals.

    A post counts when its Id is absent from ``posts`` and its first arrival row
    is a question, with the tag names of that first row.
    """
    first = read_bucketed(spark, f"{state.rstrip('/')}/first_rows")
    if first is None:
        return spark.createDataFrame([], "day date, TagName string, questions bigint")
    new = first.where(F.col("PostTypeId") == schemas.QUESTION).join(posts.select("Id"), "Id", "left_anti")
    names = post_tag_names(new, tags, keep=("CreationDate",))
    return names.groupBy(F.to_date("CreationDate").alias("day"), "TagName").agg(
        F.count(F.lit(1)).alias("questions"))


# --------------------------------------------------------------------------- hourly activity with a watermark

def hourly_activity(parsed_rows: DataFrame, delay: str = "2 hours") -> DataFrame:
    """Row versions per hour of LastActivityDate; an hour closes once the watermark passes it.

    Rows older than the watermark when they arrive are dropped, as are rows
    without a LastActivityDate.
    """
    rows = parsed_rows.where(F.col("LastActivityDate").isNotNull()).withColumn(
        "_event", F.col("LastActivityDate").cast("timestamp"))
    return (rows.withWatermark("_event", delay)
            .dropDuplicatesWithinWatermark(["file", "line_no"])
            .groupBy(F.window("_event", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("activity"))
            .select(F.col("w.start").cast("timestamp_ntz").alias("hour_start"),
                    F.col("w.end").cast("timestamp_ntz").alias("hour_end"), "activity"))


def start_hourly_activity(spark: SparkSession, landing: str, state: str, delay: str = "2 hours",
                          files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Append each closed hour's activity count to ``state/hourly`` (exactly once, via the file sink).

    The state, the lines and open hours within ``delay``, lies in at most ``STATE_PARTITIONS`` partitions.
    """
    root = state.rstrip("/")
    parsed = X.parse_row_lines(arrival_stream(spark, landing, files_per_batch), dedupe=False)
    good = parsed.where(F.col(X.CORRUPT).isNull()).drop(X.CORRUPT)
    writer = (hourly_activity(good, delay).writeStream.outputMode("append").format("parquet")
              .option("path", f"{root}/hourly").option("checkpointLocation", f"{root}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    try:  # a stream takes the session's settings when it starts and keeps them
        spark.conf.set(setting, str(min(int(before), STATE_PARTITIONS)))
        return writer.start()
    finally:
        spark.conf.set(setting, before)


def hourly_counts(spark: SparkSession, state: str) -> DataFrame:
    df = _read_or_none(spark, f"{state.rstrip('/')}/hourly")
    if df is None:
        return spark.createDataFrame([], "hour_start timestamp_ntz, hour_end timestamp_ntz, activity bigint")
    return df

