"""Every known version of each post with the time it was current, merged in whatever order versions arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry import schemas
from quarry.sources.warehouse import BucketedTable, Warehouse, read_staged, stage

#: The file and line that an arrival version came from are kept to settle ties with versions that arrive later.
HISTORY_SCHEMA = schemas.struct([*schemas.POSTS_COLUMNS, ("source", T.StringType()), ("version", T.IntegerType()),
                                 ("valid_to", T.TimestampNTZType()), ("file", T.StringType()), ("line_no", T.LongType())])


def preference() -> F.Column:
    """Of versions with equal dates the greatest counts: a snapshot before an arrival; the highest score; the last file and line."""
    snapshot = F.col("source") == "snapshot"
    return F.struct(snapshot.alias("snapshot"), F.when(snapshot, F.col("Score")).alias("score"), F.col("file"), F.col("line_no"))


def post_history_table(warehouse: Warehouse, buckets: int = 64) -> BucketedTable:
    return BucketedTable(warehouse, "post_versions", HISTORY_SCHEMA, "Id", buckets)


def snapshot_versions(posts: DataFrame) -> DataFrame:
    return posts.select(*schemas.POSTS_NAMES, F.lit("snapshot").alias("source"), F.lit(None).cast("string").alias("file"),
                        F.lit(None).cast("bigint").alias("line_no"))


def arrival_versions(rows: DataFrame) -> DataFrame:
    """Parsed, well-formed arrival rows as versions."""
    return rows.select(*schemas.POSTS_NAMES, F.lit("arrival").alias("source"), "file", "line_no")


def distinct_versions(versions: DataFrame) -> DataFrame:
    """One version per post and date; undated ones are left out. Dealt by post, as the order of its versions needs it."""
    at = ["Id", "LastActivityDate"]
    rest = [c for c in versions.columns if c not in at]
    best = (versions.where("Id is not null and LastActivityDate is not null").repartition("Id")
            .groupBy(at).agg(F.max(F.struct(preference().alias("preference"), *rest)).alias("best")))
    return best.select(*[c if c in at else F.col(f"best.{c}").alias(c) for c in versions.columns])


def _in_order(versions: DataFrame) -> DataFrame:
    order = Window.partitionBy("Id").orderBy("LastActivityDate")
    return versions.withColumns({"version": F.row_number().over(order), "valid_to": F.lead("LastActivityDate").over(order)})


def add_versions(table: BucketedTable, versions: DataFrame) -> int:
    """Merge versions into the history and return how many were new or replaced one of the same date.

    Only the buckets of these are read whole and written again. Versions take their place by date, so neither the
    order of merges nor a repeated one makes a difference.
    """
    warehouse = table.warehouse
    offered = distinct_versions(versions)
    if not warehouse.exists(table.name):  # all versions are new: they go straight to the table
        warehouse.commit({table.name: table.rewritten(_in_order(offered), list(range(table.buckets)))})
        return table.rows().count()
    at = ["Id", "LastActivityDate"]
    known = table.rows().select(*at, preference().alias("known"))
    stage(offered.withColumn("rank", preference()).join(known, at, "left").where("known is null or rank > known").drop("rank", "known"),
          warehouse.run_dir, "new_versions")
    new = read_staged(warehouse.spark, warehouse.run_dir, "new_versions")
    touched = table.touched_by(new)
    if touched:
        kept = table.rows(touched).drop("version", "valid_to").join(new.select(at), at, "left_anti")
        warehouse.commit({table.name: table.rewritten(_in_order(kept.unionByName(new)), touched)})
    return new.count()


def posts_as_of(history: DataFrame, moment: F.Column) -> DataFrame:
    """The posts as they stood at ``moment``: one row per post that existed then."""
    return history.where((F.col("LastActivityDate") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))


def post_version_history(posts: DataFrame, arrivals: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Merge all posts and parsed arrival rows into the history table and return its rows."""
    table = post_history_table(warehouse)
    add_versions(table, snapshot_versions(posts).unionByName(arrival_versions(arrivals)))
    return table.rows().drop("file", "line_no").select(*schemas.POSTS_NAMES, "source", "version", "valid_to")
