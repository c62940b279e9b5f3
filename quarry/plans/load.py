"""The full load: bridge, stage, validate, record, gate and publish.

Steps of :func:`run_full_load`, each safe to repeat:

1. stage posts and tags as Parquet in a folder of the run's own;
2. derive the post-tag bridge from posts reduced to one version per Id, and stage it too;
3. evaluate the 44 constraints on the staged snapshot (what is validated is
   exactly what will be published);
4. replace the ``check_results`` table with all 44 rows;
5. stop with :class:`LoadRejected` if any constraint did not pass;
6. refuse to publish if a required column holds NULL or a key repeats;
7. publish the three typed warehouse tables, each switched whole;
8. report foreign-key orphans without blocking.

Every write either overwrites or commits a new table version, so a rerun after
a stop at any step ends in the same state as one uninterrupted run, without
cleanup, and never mixes rows of two runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry import schemas
from quarry.operators.bridge import tag_bridge
from quarry.operators.versions import reduce_posts
from quarry.plans import quality as Q
from quarry.plans.common import awaiting_answers
from quarry.sources.warehouse import Warehouse, read_staged, stage
from quarry.sources.xml_files import load_dump

STAGED = ("posts", "tags", "posts_tags")


class LoadRejected(RuntimeError):
    """The load stopped before publishing; ``results`` holds the recorded constraint results."""

    def __init__(self, message: str, results: DataFrame, report: DataFrame | None = None):
        super().__init__(message)
        self.results = results
        self.report = report


# --------------------------------------------------------------------------- staging

def staged_tables(posts: DataFrame, tags: DataFrame, root: str) -> DataFrame:
    """Stage posts and tags as given and their bridge; one row per folder with its counts."""
    spark = posts.sparkSession
    bridge = tag_bridge(reduce_posts(posts), tags)
    rows = []
    for name, df in (("posts", posts), ("tags", tags), ("posts_tags", bridge)):
        stage(df.select(*[F.col(f.name).cast(f.dataType) for f in schemas.TABLE_SCHEMAS[name].fields]), root, name)
        back = read_staged(spark, root, name)
        rows.append(back.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(back.columns)).alias("column_count")))
    return rows[0].unionByName(rows[1]).unionByName(rows[2])


def staged_schema_report(spark: SparkSession, root: str) -> DataFrame:
    """Columns of each staged folder with 1-based position, stored name, SQL type and nullability."""
    out = []
    for name in STAGED:
        for i, f in enumerate(read_staged(spark, root, name).schema.fields, start=1):
            out.append((name, i, f.name, f.dataType.simpleString(), f.nullable))
    return spark.createDataFrame(out, "table_name string, position int, column_name string, data_type string, "
                                      "nullable boolean")


#: The analyst's query over the staged views p, t and pt.
TAG_POST_COUNT_SQL = """
SELECT pt.TagName, COUNT(*) AS PostCount
FROM p JOIN pt ON pt.PostId = p.Id
GROUP BY pt.TagName
"""


def register_staged_views(spark: SparkSession, root: str) -> None:
    """Name the staged folders p (posts), t (tags) and pt (posts_tags) for SQL."""
    for view, name in (("p", "posts"), ("t", "tags"), ("pt", "posts_tags")):
        read_staged(spark, root, name).createOrReplaceTempView(view)


#: DuckDB reference of :func:`sql_over_staged_views` over the input tables.
SQL_OVER_STAGED_VIEWS_REFERENCE_SQL = """
WITH rp AS (
  SELECT * FROM posts
  QUALIFY row_number() OVER (PARTITION BY Id ORDER BY LastActivityDate DESC, Score DESC) = 1
),
pt AS (SELECT rp.Id AS PostId, t.Id AS TagId, t.TagName FROM rp JOIN tags t
       ON t.TagName IS NOT NULL AND contains(rp.Tags, '<' || t.TagName || '>'))
SELECT pt.TagName, count(*) AS PostCount,
       CAST(row_number() OVER (ORDER BY count(*) DESC, pt.TagName) AS INTEGER) AS position
FROM posts p JOIN pt ON pt.PostId = p.Id GROUP BY pt.TagName"""

#: DuckDB reference of :func:`staged_tables` over the input tables.
STAGED_TABLES_REFERENCE_SQL = """
WITH rp AS (
  SELECT * FROM posts
  QUALIFY row_number() OVER (PARTITION BY Id ORDER BY LastActivityDate DESC, Score DESC) = 1
)
SELECT 'posts' AS table_name, (SELECT count(*) FROM posts) AS row_count, 22 AS column_count
UNION ALL SELECT 'tags', (SELECT count(*) FROM tags), 5
UNION ALL SELECT 'posts_tags', (SELECT count(*) FROM rp JOIN tags t ON t.TagName IS NOT NULL
                                AND contains(rp.Tags, '<' || t.TagName || '>')), 3"""


def sql_over_staged_views(spark: SparkSession, root: str) -> DataFrame:
    """Posts per tag name over the staged views, with a position: most used first, ties by name."""
    register_staged_views(spark, root)
    counts = spark.sql(TAG_POST_COUNT_SQL)
    order = Window.orderBy(F.col("PostCount").desc(), F.col("TagName"))
    ranked = counts.select("TagName", "PostCount", F.row_number().over(order).cast("int").alias("position"))
    return ranked.orderBy("position")


# --------------------------------------------------------------------------- gate and publish

def quality_gate(results: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Record all results as ``check_results`` and return those that did not pass."""
    recorded = warehouse.replace("check_results", results)
    return Q.failed_results(recorded)


def publish_report(posts: DataFrame, tags: DataFrame, bridge: DataFrame) -> DataFrame:
    """Per table: rows with NULL in a required or key column, and surplus rows of repeated keys."""
    parts = []
    for name, df in (("posts", posts), ("tags", tags), ("posts_tags", bridge)):
        keys = schemas.KEYS[name]
        must = sorted(set(schemas.REQUIRED_COLUMNS[name]) | {c for k in keys for c in k})
        nulls = df.agg(F.count_if(F.greatest(*[F.col(c).isNull() for c in must])
                                  if len(must) > 1 else F.col(must[0]).isNull()).alias("null_violations"))
        surplus = None
        for key in keys:
            present = df
            for c in key:
                present = present.where(F.col(c).isNotNull())
            extra = present.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).agg(
                F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("key_violations"))
            surplus = extra if surplus is None else surplus.unionByName(extra)
        keysum = surplus.agg(F.sum("key_violations").cast("bigint").alias("key_violations"))
        parts.append(nulls.select(F.lit(name).alias("table_name"), "null_violations").unionByName(
            keysum.select(F.lit(name).alias("table_name"), F.lit(None).cast("bigint").alias("null_violations"),
                          "key_violations"), allowMissingColumns=True))
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return rows.groupBy("table_name").agg(F.max("null_violations").alias("null_violations"),
                                          F.max("key_violations").alias("key_violations"))


def warehouse_publish(posts: DataFrame, tags: DataFrame, bridge: DataFrame, warehouse: Warehouse,
                      all_or_nothing: bool = False) -> DataFrame:
    """Load each table by column name into its typed warehouse table unless it breaks NULL or key rules.

    A blocked table keeps its earlier contents. With ``all_or_nothing`` no table
    is published when any is blocked. Returns one status row per table.
    """
    report = {r["table_name"]: (r["null_violations"], r["key_violations"])
              for r in publish_report(posts, tags, bridge).collect()}
    blocked = {n for n, (nv, kv) in report.items() if nv > 0 or kv > 0}
    out = []
    for name, df in (("posts", posts), ("tags", tags), ("posts_tags", bridge)):
        nv, kv = report[name]
        if name in blocked or (all_or_nothing and blocked):
            out.append((name, "blocked", nv, kv, 0))
        else:
            loaded = warehouse.replace(name, df, schemas.TABLE_SCHEMAS[name])
            out.append((name, "published", nv, kv, loaded.count()))
    return posts.sparkSession.createDataFrame(
        out, "table_name string, status string, null_violations bigint, key_violations bigint, rows_loaded bigint")


def run_full_load(posts: DataFrame, tags: DataFrame, warehouse: Warehouse,
                  on_step: Callable[[str], None] | None = None,
                  min_sizes: tuple[int, int, int] = (20000, 900, 30000)) -> DataFrame:
    """Run the load; returns the recorded results when everything was published.

    ``on_step`` is called with each finished step's name (progress reporting).
    Raises :class:`LoadRejected` when a constraint fails or a table breaks its
    NULL or key rules; the warehouse tables then keep their previous contents.
    """
    notify = on_step or (lambda step: None)
    spark = posts.sparkSession
    root = warehouse.run_dir
    def staged(name: str, df: DataFrame) -> DataFrame:
        stage(df.select(*[F.col(f.name).cast(f.dataType) for f in schemas.TABLE_SCHEMAS[name].fields]), root, name)
        notify(f"staged:{name}")
        return read_staged(spark, root, name)

    # The bridge comes from the staged tables, so the inputs (XML dumps, say) are read and parsed once.
    s_posts, s_tags = staged("posts", posts), staged("tags", tags)
    s_bridge = staged("posts_tags", tag_bridge(reduce_posts(s_posts), s_tags))
    results = (Q.posts_suite(s_posts, min_sizes[0]).unionByName(Q.tags_suite(s_tags, min_sizes[1]))
               .unionByName(Q.bridge_suite(s_bridge, min_sizes[2])))
    failures = quality_gate(results, warehouse)
    notify("recorded")
    recorded = warehouse.table("check_results")
    orphans = Q.foreign_key_orphans(s_posts, s_tags, s_bridge)
    warehouse.replace("foreign_key_orphans", orphans)
    notify("orphans_reported")
    if not failures.isEmpty():
        raise LoadRejected("constraints failed; nothing published", recorded)
    report = publish_report(s_posts, s_tags, s_bridge)
    if report.where((F.col("null_violations") > 0) | (F.col("key_violations") > 0)).count():
        raise LoadRejected("required columns or keys violated; nothing published", recorded, report)
    for name, df in (("posts", s_posts), ("tags", s_tags), ("posts_tags", s_bridge)):
        warehouse.replace(name, df, schemas.TABLE_SCHEMAS[name])
        notify(f"published:{name}")
    return recorded


def load_dumps(posts_path: str, tags_path: str, warehouse: Warehouse) -> DataFrame:
    """Load the XML dumps of posts and tags into the warehouse; returns the published posts.

    Raises :class:`LoadRejected` when a check fails, and an error for malformed XML or a value that does
    not fit its column. The warehouse tables then keep their previous contents.
    """
    posts = load_dump(warehouse.spark, posts_path, schemas.POSTS_SCHEMA)
    tags = load_dump(warehouse.spark, tags_path, schemas.TAGS_SCHEMA)
    run_full_load(posts, tags, warehouse)
    return warehouse.table("posts")


# --------------------------------------------------------------------------- tables from queries

OPEN_QUESTIONS_SQL = """
WITH rp AS (
  SELECT * FROM posts
  QUALIFY row_number() OVER (PARTITION BY Id ORDER BY LastActivityDate DESC, Score DESC) = 1
)
SELECT Id, Title, Tags, CreationDate, Score FROM rp q
WHERE PostTypeId = 1 AND ClosedDate IS NULL
  AND NOT EXISTS (SELECT 1 FROM rp a WHERE a.PostTypeId = 2 AND a.ParentId = q.Id)"""


def open_questions(reduced: DataFrame) -> DataFrame:
    """Open questions (no ClosedDate) that have no answer among the posts."""
    return awaiting_answers(reduced).select("Id", "Title", "Tags", "CreationDate", "Score")


def open_questions_table(reduced: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Create (or replace) the warehouse table ``open_questions`` and return its rows."""
    return warehouse.replace("open_questions", open_questions(reduced))


#: Each tag with its excerpt and use, from the published tables.
TAG_CATALOGUE_SQL = """
SELECT t.Id AS TagId, t.TagName, e.Body AS excerpt, coalesce(u.posts, 0) AS posts, u.first_used, u.last_used
FROM tags t
LEFT JOIN posts e ON e.Id = t.ExcerptPostId
LEFT JOIN (SELECT pt.TagId, count(*) AS posts, min(p.CreationDate) AS first_used, max(p.CreationDate) AS last_used
           FROM posts_tags pt JOIN posts p ON p.Id = pt.PostId GROUP BY pt.TagId) u ON u.TagId = t.Id"""

TAG_CATALOGUE_COLUMNS = ("TagId bigint, TagName string, excerpt string, posts bigint, first_used timestamp_ntz, "
                         "last_used timestamp_ntz")


def tag_catalogue_table(posts: DataFrame, tags: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Load posts and tags, then create (or replace) the table ``tag_catalogue`` from a query over what was published.

    If the load is rejected, no table is made and no row is returned.
    """
    try:
        run_full_load(posts, tags, warehouse)
    except LoadRejected:
        return posts.sparkSession.createDataFrame([], TAG_CATALOGUE_COLUMNS)
    return warehouse.create_from_query("tag_catalogue", TAG_CATALOGUE_SQL)
