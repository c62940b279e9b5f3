"""Daily arrival files: parsing, intake verdicts, schema drift, newest versions and the merge.

Arrival files continue the posts dump: each row line is a whole new version of a
post (an edit of a known Id or a new post). The lines come as a table of
``(file, line_no, text)``; lines repeated under the same file and line number
are copies and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry import schemas
from quarry.operators.bridge import tag_bridge
from quarry.operators.sequences import prior_max_in_group
from quarry.operators.versions import latest_versions, reduce_posts
from quarry.sources import xml_lines as X
from quarry.sources.warehouse import Warehouse, read_staged, stage

ARRIVAL_COLUMNS = ["file", "line_no", *schemas.POSTS_NAMES]

#: Lines per chunk when ordering a post's arrival rows.
LINE_BLOCK = 65536

#: The date in an arrival file name such as ``posts-2025-01-03-s001.xml``.
FILE_DAY_PATTERN = r"posts-([0-9]{4}-[0-9]{2}-[0-9]{2})"


def file_day(file: F.Column) -> F.Column:
    return F.to_date(F.regexp_extract(file, FILE_DAY_PATTERN, 1))


# --------------------------------------------------------------------------- scans

def xml_scan_permissive(post_xml: DataFrame) -> DataFrame:
    """Every row line as typed posts columns, malformed lines kept in ``corrupt_record``."""
    return X.parse_row_lines(post_xml)


def xml_scan_dropmalformed(post_xml: DataFrame) -> DataFrame:
    """Every well-formed row line as typed posts columns; malformed lines dropped, nothing else lost."""
    return X.well_formed_rows(post_xml)


def xml_schema_inference(post_xml: DataFrame) -> DataFrame:
    return X.infer_attribute_types(post_xml)


def xml_unknown_attributes(post_xml: DataFrame) -> DataFrame:
    return X.unknown_attributes(post_xml)


# --------------------------------------------------------------------------- intake

def dump_file_intake(post_xml: DataFrame, warehouse: Warehouse, table: str = "arrival_rows") -> DataFrame:
    """Accept or reject each file whole and append accepted files' rows to a typed staging table.

    Files already present in the table (by name) are skipped, so running the
    intake again loads nothing twice. Returns one verdict row per file.
    """
    verdicts = X.file_verdicts(post_xml)
    accepted = verdicts.where(F.col("status") == "accepted").select("file")
    rows = X.well_formed_rows(post_xml).join(accepted, "file", "left_semi")
    if warehouse.exists(table):
        loaded = warehouse.table(table).select("file").distinct()
        rows = rows.join(loaded, "file", "left_anti")
        warehouse.append(table, rows)
    else:
        warehouse.replace(table, rows)
    return verdicts


# --------------------------------------------------------------------------- versions

def newest_arrivals(rows: DataFrame) -> DataFrame:
    """The newest of already parsed, well-formed arrival rows per post (see :func:`arrival_dedup`)."""
    best = latest_versions(rows.select(*ARRIVAL_COLUMNS), "Id", ("LastActivityDate", "file", "line_no"))
    return best.select(*ARRIVAL_COLUMNS)


def arrival_dedup(post_xml: DataFrame) -> DataFrame:
    """The newest well-formed arrival version of each post.

    Latest LastActivityDate wins (an undated row loses to any dated one); ties go
    to the greater file name, then the greater line number.
    """
    return newest_arrivals(X.well_formed_rows(post_xml))


def merge_versions(posts: DataFrame, post_xml: DataFrame) -> DataFrame:
    """Posts merged with the arrivals by Id, with ``source`` 'arrival' or 'snapshot'."""
    return merge_rows(posts, X.well_formed_rows(post_xml))


def merge_rows(posts: DataFrame, rows: DataFrame) -> DataFrame:
    """Posts merged by Id with parsed, well-formed arrival rows.

    The arrival version replaces the snapshot only when its LastActivityDate is
    later; new Ids are inserted; late or repeated arrivals change nothing. Done
    as one reduction of the union, so no wide join of the two sides is needed.
    """
    snapshot = reduce_posts(posts).select(*schemas.POSTS_NAMES, F.lit("snapshot").alias("source"),
                                          F.lit(1).alias("_prefer"))
    arrivals = newest_arrivals(rows).select(*schemas.POSTS_NAMES, F.lit("arrival").alias("source"),
                                            F.lit(0).alias("_prefer"))
    best = latest_versions(snapshot.unionByName(arrivals), "Id", ("LastActivityDate", "_prefer"))
    return best.select(*schemas.POSTS_NAMES, "source")


def daily_posts_upsert(posts: DataFrame, post_xml: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Merge the arrivals into posts and publish the result as the warehouse ``posts`` table.

    The lines are parsed once into staging. Malformed arrival lines are written
    to ``arrival_quarantine`` with file and line number. Both tables are replaced, so merging the same files again gives
    the same tables.
    """
    spark = warehouse.spark
    stage(X.parse_row_lines(post_xml), warehouse.run_dir, "arrivals_parsed")
    parsed = read_staged(spark, warehouse.run_dir, "arrivals_parsed")
    good = parsed.where(F.col(X.CORRUPT).isNull()).drop(X.CORRUPT)
    stage(merge_rows(posts, good), warehouse.run_dir, "posts_merged")
    result = read_staged(spark, warehouse.run_dir, "posts_merged")
    warehouse.replace("posts", result.drop("source"), schemas.POSTS_SCHEMA)
    warehouse.replace("arrival_quarantine", parsed.where(F.col(X.CORRUPT).isNotNull()).select(
        "file", "line_no", F.col(X.CORRUPT).alias("text")))
    return result


def late_arrivals(posts: DataFrame, post_xml: DataFrame) -> DataFrame:
    """Arrival rows not newer than a version already known when they are applied in file order."""
    snap = reduce_posts(posts).select("Id", F.col("LastActivityDate").alias("_snap"))
    rows = X.well_formed_rows(post_xml).select("file", "line_no", "Id", "LastActivityDate")
    # Chunks of (file, block of lines) follow file order, so a post edited very often is
    # spread over many tasks instead of one.
    chunk = F.struct(F.col("file"), F.floor(F.col("line_no") / LINE_BLOCK))
    with_prior = prior_max_in_group(rows, "Id", chunk, ["file", "line_no"], "LastActivityDate")
    joined = with_prior.join(snap, "Id", "left")
    known = F.greatest(F.col("_snap"), F.col("prior"))
    out = joined.select("file", "line_no", "Id", F.col("LastActivityDate").alias("arrival_activity"),
                        known.alias("known_activity"))
    out = out.where(F.col("known_activity") >= F.col("arrival_activity"))
    lag = F.floor(F.timestamp_diff("MICROSECOND", F.col("arrival_activity"), F.col("known_activity")) / 1_000_000)
    return out.select("file", "line_no", "Id", "arrival_activity", "known_activity",
                      lag.cast("bigint").alias("lag_seconds"))


def daily_arrival_stats(posts: DataFrame, post_xml: DataFrame) -> DataFrame:
    """Per arrival day: files, lines, repeats, row and malformed lines, new and edited posts, late rows."""
    day = file_day(F.col("file"))
    raw = post_xml.groupBy(day.alias("day")).agg(
        F.countDistinct("file").alias("files"), F.count(F.lit(1)).alias("lines"))
    distinct_lines = X.unique_lines(post_xml).groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("_distinct"))
    parsed = X.parse_row_lines(post_xml).groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("row_lines"), F.count(X.CORRUPT).alias("malformed_lines"))
    known_ids = posts.select("Id").distinct().withColumn("_known", F.lit(True))
    ids = X.well_formed_rows(post_xml).select(day.alias("day"), "Id").distinct().join(known_ids, "Id", "left")
    posts_per_day = ids.groupBy("day").agg(F.count_if(F.col("_known").isNull()).alias("new_posts"),
                                           F.count_if(F.col("_known").isNotNull()).alias("edited_posts"))
    late = late_arrivals(posts, post_xml).groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("late_rows"))
    out = raw.join(distinct_lines, "day", "left").join(parsed, "day", "left").join(
        posts_per_day, "day", "left").join(late, "day", "left")
    zero = F.lit(0).cast("bigint")
    return out.select("day", "files", "lines", (F.col("lines") - F.col("_distinct")).alias("repeated_lines"),
                      *[F.coalesce(c, zero).alias(c) for c in
                        ("row_lines", "malformed_lines", "new_posts", "edited_posts", "late_rows")])


# --------------------------------------------------------------------------- incremental bridge

def bridge_changes(posts: DataFrame, tags: DataFrame, post_xml: DataFrame) -> DataFrame:
    """Bridge rows to insert and delete after the merge, computed only for posts the merge changed."""
    merged = merge_versions(posts, post_xml)
    changed = merged.where(F.col("source") == "arrival")
    changed_ids = changed.select("Id")
    old = reduce_posts(posts).join(changed_ids, "Id", "left_semi")
    before = tag_bridge(old, tags).select("PostId", "TagId", F.col("TagName").alias("_old_name"),
                                          F.lit(True).alias("_old"))
    after = tag_bridge(changed.drop("source"), tags).select("PostId", "TagId", F.col("TagName").alias("_new_name"),
                                                            F.lit(True).alias("_new"))
    both = before.join(after, ["PostId", "TagId"], "full_outer")
    diff = both.where(F.col("_old").isNull() | F.col("_new").isNull())
    return diff.select("PostId", "TagId", F.coalesce("_new_name", "_old_name").alias("TagName"),
                       F.when(F.col("_new").isNotNull(), "insert").otherwise("delete").alias("change"))


def apply_bridge_changes(base: DataFrame, changes: DataFrame) -> DataFrame:
    """``base`` with deleted pairs removed and inserted pairs added; applying twice changes nothing more."""
    touched = changes.select("PostId", "TagId")
    kept = base.join(touched, ["PostId", "TagId"], "left_anti")
    inserts = changes.where(F.col("change") == "insert").select(*schemas.BRIDGE_NAMES)
    return kept.select(*schemas.BRIDGE_NAMES).unionByName(inserts)


def incremental_bridge_update(posts: DataFrame, tags: DataFrame, post_xml: DataFrame,
                              warehouse: Warehouse) -> DataFrame:
    """Compute the bridge changes and apply them to the published ``posts_tags`` table."""
    changes = bridge_changes(posts, tags, post_xml)
    stage(changes, warehouse.run_dir, "posts_tags_changes")
    changes = read_staged(warehouse.spark, warehouse.run_dir, "posts_tags_changes")
    base = warehouse.table("posts_tags") if warehouse.exists("posts_tags") else \
        tag_bridge(reduce_posts(posts), tags)
    stage(apply_bridge_changes(base, changes), warehouse.run_dir, "posts_tags_next")
    warehouse.replace("posts_tags", read_staged(warehouse.spark, warehouse.run_dir, "posts_tags_next"),
                      schemas.BRIDGE_SCHEMA)
    return changes

