"""Each day's arrival files loaded into the published posts and their tag bridge as one step."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry import schemas
from quarry.operators.bridge import tag_bridge
from quarry.operators.quality_state import broken_rules
from quarry.operators.versions import reduce_posts
from quarry.plans.arrivals import file_day, newest_arrivals
from quarry.plans.quality import posts_check
from quarry.sources import xml_lines as X
from quarry.sources.warehouse import BucketedTable, Warehouse, read_staged, stage

#: The posts' columns and the day whose files a version came from, NULL for the dump.
POSTS = schemas.struct([*schemas.POSTS_COLUMNS, ("arrived", T.DateType())])
REPORT = schemas.struct([("day", T.DateType()), *((c, T.LongType()) for c in (
    "inserted", "updated", "set_aside", "tags_added", "tags_removed", "posts_rows"))])
QUARANTINE = schemas.struct([("day", T.DateType()), ("file", T.StringType()), ("line_no", T.LongType()),
                             ("broken", T.ArrayType(T.StringType())), ("text", T.StringType())])


class DailyLoad:
    """The warehouse tables ``posts``, ``posts_tags``, ``daily_loads`` and ``load_quarantine``, which change together once a day.

    Posts and bridge lie in buckets by post. A day writes only its changed posts, beside the buckets. ``post_rows``, the
    posts a bucket should hold, matters only for the first load.
    """

    def __init__(self, posts: DataFrame, tags: DataFrame, warehouse: Warehouse, post_rows: int = 500_000):
        self.warehouse, self.tags = warehouse, tags
        new = not warehouse.exists("daily_loads")
        buckets = max(8, posts.count() // post_rows) if new else 0
        self.posts = BucketedTable(warehouse, "posts", POSTS, "Id", buckets)
        self.bridge = BucketedTable(warehouse, "posts_tags", schemas.BRIDGE_SCHEMA, "PostId", buckets)
        if new:
            everything = list(range(buckets))
            sound = reduce_posts(posts.where(F.size(broken_rules(posts_check())) == 0)).where(F.col("Id").isNotNull())
            stored = self.posts.rewritten(sound, everything)
            first = warehouse.read(stored)
            start = warehouse.spark.createDataFrame([(None, 0, 0, 0, 0, 0, first.count())], REPORT)
            warehouse.commit({
                "posts": stored, "posts_tags": self.bridge.rewritten(tag_bridge(first, tags), everything),
                "daily_loads": warehouse.extended("daily_loads", start, REPORT),
                "load_quarantine": warehouse.extended("load_quarantine", warehouse.spark.createDataFrame([], QUARANTINE), QUARANTINE)})

    def load(self, post_xml: DataFrame) -> None:
        """Load all days that have not been loaded, one after the other. A day that was loaded is not looked at again."""
        spark, root = self.warehouse.spark, self.warehouse.run_dir
        done = {r["day"]: r["posts_rows"] for r in self.warehouse.table("daily_loads").collect()}
        days = [d for d in done if d is not None]
        waiting = post_xml.where(~file_day(F.col("file")).isin(days)) if days else post_xml
        judged = X.parse_row_lines(waiting).withColumn("broken", F.when(F.col(X.CORRUPT).isNull(), broken_rules(posts_check())))
        stage(judged.withColumn("day", file_day(F.col("file"))), root, "judged")
        rows = read_staged(spark, root, "judged")
        aside = waiting.select(file_day(F.col("file")).alias("day")).distinct().join(
            rows.where(F.size("broken") > 0).groupBy("day").agg(F.count(F.lit(1)).alias("n")), "day", "left").collect()
        posts_rows = max(done.values())  # posts are never removed
        for day, unsound in sorted((r["day"], r["n"] or 0) for r in aside if r["day"]):
            posts_rows = self._load_day(day, rows.where(F.col("day") == day), unsound, posts_rows)

    def _load_day(self, day: date, rows: DataFrame, unsound: int, posts_rows: int) -> int:
        """Merge one day's parsed rows and publish the result; returns the number of posts."""
        warehouse, root = self.warehouse, f"{self.warehouse.run_dir}/{day}"
        known = self.posts.rows().select("Id", F.col("LastActivityDate").alias("known"), F.col("arrived").isNotNull().alias("again"), F.lit(True).alias("present"))
        newer = F.col("present").isNull() | (F.col("LastActivityDate") > F.col("known")) | F.col("again") & (F.col("LastActivityDate") == F.col("known"))
        sound = newest_arrivals(rows.where(F.size("broken") == 0)).where(F.col("Id").isNotNull())
        stage(sound.join(known, "Id", "left").where(newer).withColumn("arrived", F.lit(day)).select(*POSTS.fieldNames(), "present"), root, "changed")
        changed = read_staged(warehouse.spark, root, "changed")
        total, updated = changed.agg(F.count(F.lit(1)), F.count("present")).first()
        tables, added, removed = {}, 0, 0
        if total:
            ids = changed.select(F.col("Id").alias("PostId"))
            stage(tag_bridge(changed, self.tags), root, "pairs")
            pairs = read_staged(warehouse.spark, root, "pairs")
            of_changed = self.bridge.rows().join(ids, "PostId", "left_semi")
            key = ["PostId", "TagId"]
            both = pairs.select(*key, F.lit(1).alias("new")).join(of_changed.select(*key, F.lit(1).alias("old")), key, "full_outer")
            added, removed = both.agg(F.count_if(F.col("old").isNull()), F.count_if(F.col("new").isNull())).first()
            tables["posts"] = self.posts.merged(changed.drop("present"))
            if added or removed:
                # A post may have lost all its tags.
                tables["posts_tags"] = self.bridge.merged(pairs.unionByName(ids.withColumn("removed", F.lit(True)), allowMissingColumns=True))
        posts_rows += total - updated
        report = warehouse.spark.createDataFrame([(day, total - updated, updated, unsound, added, removed, posts_rows)], REPORT)
        bad = rows.where(F.col(X.CORRUPT).isNotNull() | (F.size("broken") > 0))
        text = F.coalesce(F.col(X.CORRUPT), F.to_json(F.struct(*schemas.POSTS_NAMES)))
        warehouse.commit(tables | {
            "daily_loads": warehouse.extended("daily_loads", report),
            "load_quarantine": warehouse.extended("load_quarantine", bad.select("day", "file", "line_no", "broken", text.alias("text")))})
        return posts_rows


def daily_warehouse_load(posts: DataFrame, tags: DataFrame, post_xml: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Load all days that are waiting and return one row per loaded day: posts inserted and updated, rows set aside,
    bridge pairs added and removed, and the posts there are.

    The first run starts from the posts of the dump that break no rule on single values. A newer version replaces an
    older one; late and repeated rows change nothing. Malformed lines and rows that break a rule are quarantined with
    file and line. Posts, bridge, report and quarantine of a day become visible at the same moment or not at all.
    """
    DailyLoad(posts, tags, warehouse).load(post_xml)
    return warehouse.table("daily_loads").where("day is not null")
