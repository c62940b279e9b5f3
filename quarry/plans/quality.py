"""The load's quality suites, column profiles, duplicate analysis and key checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry import schemas
from quarry.plans.common import REDUCED_POSTS_SQL
from quarry.operators.quality import (Check, failed, has_completeness, has_size, is_complete, is_contained_in,
                                      is_non_negative, is_unique, run_check, unique_counts)

WARNING = "Warning"

#: Allowed values of the posts checks, as written in the load's specification.
ALLOWED_POST_TYPES = ("2", "1", "5", "4", "6", "7")
ALLOWED_LICENSES = ("CC BY-SA 4.0", "CC BY-SA 3.0")


def posts_check(min_size: int = 20000) -> Check:
    """The 26 posts constraints, in declaration order."""
    return Check("Posts Check", WARNING, (
        has_size(min_size),
        is_unique("Id"),
        is_complete("Id"),
        is_non_negative("Id"),
        is_non_negative("AcceptedAnswerId"),
        is_non_negative("AnswerCount"),
        has_completeness("AnswerCount", 0.44),
        is_complete("Body"),
        is_complete("LastActivityDate"),
        has_completeness("Title", 0.44),
        is_non_negative("ParentId"),
        has_completeness("ParentId", 0.45),
        has_completeness("LastEditDate", 0.59),
        has_completeness("LastEditorUserId", 0.58),
        is_contained_in("PostTypeId", ALLOWED_POST_TYPES),
        is_complete("PostTypeId"),
        is_non_negative("ViewCount"),
        has_completeness("ViewCount", 0.44),
        is_complete("Score"),
        has_completeness("Tags", 0.44),
        has_completeness("OwnerUserId", 0.98),
        is_complete("CommentCount"),
        is_non_negative("CommentCount"),
        is_non_negative("FavoriteCount"),
        is_contained_in("ContentLicense", ALLOWED_LICENSES),
        is_complete("ContentLicense"),
    ))


def tags_check(min_size: int = 900) -> Check:
    """The 12 tags constraints, in declaration order."""
    return Check("Tags Check", WARNING, (
        has_size(min_size),
        is_complete("Id"),
        is_non_negative("Id"),
        is_unique("Id"),
        is_non_negative("ExcerptPostId"),
        has_completeness("ExcerptPostId", 0.77),
        is_complete("TagName"),
        is_unique("TagName"),
        is_non_negative("WikiPostId"),
        has_completeness("WikiPostId", 0.77),
        is_complete("Count"),
        is_non_negative("Count"),
    ))


def bridge_check(min_size: int = 30000) -> Check:
    """The 6 bridge constraints, in declaration order."""
    return Check("Posts Tags Check", WARNING, (
        has_size(min_size),
        is_complete("PostId"),
        is_non_negative("PostId"),
        is_complete("TagName"),
        is_complete("TagId"),
        is_non_negative("TagId"),
    ))


def posts_suite(posts: DataFrame, min_size: int = 20000) -> DataFrame:
    return run_check(posts, posts_check(min_size))


def tags_suite(tags: DataFrame, min_size: int = 900) -> DataFrame:
    return run_check(tags, tags_check(min_size))


def bridge_suite(bridge: DataFrame, min_size: int = 30000) -> DataFrame:
    return run_check(bridge, bridge_check(min_size))


def all_results(posts: DataFrame, tags: DataFrame, bridge: DataFrame) -> DataFrame:
    """The 44 results of the three suites, posts first."""
    return posts_suite(posts).unionByName(tags_suite(tags)).unionByName(bridge_suite(bridge))


def failed_results(results: DataFrame) -> DataFrame:
    return failed(results)


# --------------------------------------------------------------------------- column profiles

def _tables(posts: DataFrame, tags: DataFrame) -> list[tuple[str, DataFrame]]:
    return [("posts", posts), ("tags", tags)]


COLUMN_COMPLETENESS_SQL = " UNION ALL ".join(
    [f"SELECT 'posts' AS table_name, '{c}' AS column_name, count(*) AS total_rows, count(\"{c}\") AS non_null_rows, "
     f"CASE WHEN count(*) = 0 THEN NULL ELSE count(\"{c}\")::DOUBLE / count(*) END AS completeness FROM posts"
     for c in schemas.POSTS_NAMES]
    + [f"SELECT 'tags', '{c}', count(*), count(\"{c}\"), "
       f"CASE WHEN count(*) = 0 THEN NULL ELSE count(\"{c}\")::DOUBLE / count(*) END FROM tags"
       for c in schemas.TAGS_NAMES])


def column_completeness(posts: DataFrame, tags: DataFrame) -> DataFrame:
    """Non-NULL share of every column of posts and tags, one fused scan per table."""
    parts = []
    for name, df in _tables(posts, tags):
        n = F.count(F.lit(1))
        row = F.array(*[F.struct(F.lit(c).alias("column_name"), n.alias("total_rows"),
                                 F.count(F.col(c)).alias("non_null_rows")) for c in df.columns])
        parts.append(df.agg(row.alias("r")).select(F.lit(name).alias("table_name"), F.inline("r")))
    out = parts[0].unionByName(parts[1])
    return out.select("table_name", "column_name", "total_rows", "non_null_rows",
                      F.try_divide(F.col("non_null_rows").cast("double"), F.col("total_rows").cast("double"))
                      .alias("completeness"))


COLUMN_UNIQUENESS_SQL = " UNION ALL ".join(
    [f"SELECT '{t}' AS table_name, '{c}' AS column_name, coalesce(sum(n), 0)::BIGINT AS non_null_rows, "
     f"count(*) AS distinct_values, count(*) FILTER (WHERE n = 1) AS unique_values, "
     f"CASE WHEN coalesce(sum(n), 0) = 0 THEN NULL ELSE (count(*) FILTER (WHERE n = 1))::DOUBLE / sum(n) END "
     f"AS uniqueness FROM (SELECT \"{c}\", count(*) AS n FROM {t} WHERE \"{c}\" IS NOT NULL GROUP BY 1)"
     for t, cols in (("posts", schemas.POSTS_NAMES), ("tags", schemas.TAGS_NAMES)) for c in cols])


def column_uniqueness(posts: DataFrame, tags: DataFrame) -> DataFrame:
    """Per column: non-NULL rows, distinct values and values held by exactly one row."""
    parts = [unique_counts(df, df.columns).withColumn("table_name", F.lit(name)) for name, df in _tables(posts, tags)]
    out = parts[0].unionByName(parts[1])
    return out.select("table_name", "column_name", "non_null_rows", "distinct_values", "unique_values",
                      F.try_divide(F.col("unique_values").cast("double"), F.col("non_null_rows").cast("double"))
                      .alias("uniqueness"))


NON_NEGATIVE_SHARE_SQL = " UNION ALL ".join(
    [f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS total_rows, "
     f"count(*) FILTER (WHERE \"{c}\" < 0) AS negative_rows, "
     f"CASE WHEN count(*) = 0 THEN NULL ELSE (count(*) - count(*) FILTER (WHERE \"{c}\" < 0))::DOUBLE / count(*) END "
     f"AS share, min(\"{c}\") AS min_value FROM {t}"
     for t, cols in (("posts", schemas.POSTS_BIGINT), ("tags", schemas.TAGS_BIGINT)) for c in cols])


def non_negative_share(posts: DataFrame, tags: DataFrame) -> DataFrame:
    """Share of rows NULL or >= 0 and the minimum, for every integer column."""
    parts = []
    for name, df, cols in (("posts", posts, schemas.POSTS_BIGINT), ("tags", tags, schemas.TAGS_BIGINT)):
        n = F.count(F.lit(1))
        row = F.array(*[F.struct(F.lit(c).alias("column_name"), n.alias("total_rows"),
                                 F.count_if(F.col(c) < 0).alias("negative_rows"),
                                 F.min(c).alias("min_value")) for c in cols])
        parts.append(df.agg(row.alias("r")).select(F.lit(name).alias("table_name"), F.inline("r")))
    out = parts[0].unionByName(parts[1])
    return out.select("table_name", "column_name", "total_rows", "negative_rows",
                      F.try_divide((F.col("total_rows") - F.col("negative_rows")).cast("double"),
                                   F.col("total_rows").cast("double")).alias("share"), "min_value")


ALLOWED_VALUES_SHARE_SQL = """
SELECT 'PostTypeId' AS column_name, CAST(PostTypeId AS VARCHAR) AS value, count(*) AS rows,
       PostTypeId IS NULL OR CAST(PostTypeId AS VARCHAR) IN ('1', '2', '4', '5', '6', '7') AS allowed
FROM posts GROUP BY PostTypeId
UNION ALL
SELECT 'ContentLicense', ContentLicense, count(*),
       ContentLicense IS NULL OR ContentLicense IN ('CC BY-SA 4.0', 'CC BY-SA 3.0')
FROM posts GROUP BY ContentLicense"""


def allowed_values_share(posts: DataFrame) -> DataFrame:
    """Rows per value of PostTypeId and ContentLicense, marking what the posts checks allow."""
    stacked = posts.select(F.explode(F.array(
        F.struct(F.lit("PostTypeId").alias("column_name"), F.col("PostTypeId").cast("string").alias("value")),
        F.struct(F.lit("ContentLicense").alias("column_name"), F.col("ContentLicense").alias("value")))).alias("s"))
    counts = stacked.select("s.*").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    allowed = (F.col("value").isNull()
               | ((F.col("column_name") == "PostTypeId") & F.col("value").isin(*ALLOWED_POST_TYPES))
               | ((F.col("column_name") == "ContentLicense") & F.col("value").isin(*ALLOWED_LICENSES)))
    return counts.select("column_name", "value", "rows", allowed.alias("allowed"))


# --------------------------------------------------------------------------- repeated rows and keys

def _repeated_key_rows(df: DataFrame, key: list[str]) -> DataFrame:
    """Rows whose key occurs on two or more rows (identical repeats share their key)."""
    repeated = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(*key)
    return df.join(repeated, key, "left_semi")


def _full_row_groups(df: DataFrame) -> DataFrame:
    """``(*columns, copies)`` per distinct full row; NULL equals NULL."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))


TABLE_ROW_COUNTS_SQL = """
SELECT 'posts' AS table_name, (SELECT count(*) FROM posts) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM posts)) AS distinct_rows,
       (SELECT count(DISTINCT Id) FROM posts) AS distinct_keys
UNION ALL
SELECT 'tags', (SELECT count(*) FROM tags), (SELECT count(*) FROM (SELECT DISTINCT * FROM tags)),
       (SELECT count(DISTINCT Id) FROM tags)
UNION ALL
SELECT 'post_xml', (SELECT count(*) FROM post_xml), (SELECT count(*) FROM (SELECT DISTINCT * FROM post_xml)),
       (SELECT count(*) FROM (SELECT DISTINCT file, line_no FROM post_xml))"""


def _row_counts(name: str, df: DataFrame, key: list[str]) -> DataFrame:
    """rows, distinct rows and distinct keys; full rows are compared only where a key repeats."""
    base = df.agg(F.count(F.lit(1)).alias("rows"))
    keys = df.select(*key).distinct().agg(F.count(F.lit(1)).alias("distinct_keys"))
    extra = _full_row_groups(_repeated_key_rows(df, key)).agg(
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("extra"))
    stats = base.unionByName(keys, allowMissingColumns=True).unionByName(extra, allowMissingColumns=True)
    one = stats.agg(F.max("rows").alias("rows"), F.max("distinct_keys").alias("distinct_keys"),
                    F.max("extra").alias("extra"))
    return one.select(F.lit(name).alias("table_name"), "rows", (F.col("rows") - F.col("extra")).alias("distinct_rows"),
                      "distinct_keys")


def table_row_counts(posts: DataFrame, tags: DataFrame, post_xml: DataFrame) -> DataFrame:
    """Rows, distinct rows and distinct keys of the three input tables."""
    return _row_counts("posts", posts, ["Id"]).unionByName(_row_counts("tags", tags, ["Id"])).unionByName(
        _row_counts("post_xml", post_xml, ["file", "line_no"]))


EXACT_DUPLICATE_ROWS_SQL = f"""
SELECT Id, LastActivityDate, Score, count(*) AS copies FROM posts
GROUP BY {", ".join(schemas.POSTS_NAMES)} HAVING count(*) >= 2"""


def exact_duplicate_rows(posts: DataFrame) -> DataFrame:
    """Distinct full posts rows occurring two or more times, with their number of copies."""
    groups = _full_row_groups(_repeated_key_rows(posts, ["Id"]))
    return groups.where(F.col("copies") >= 2).select("Id", "LastActivityDate", "Score", "copies")


DUPLICATE_POST_VERSIONS_SQL = """
WITH multi AS (SELECT * FROM posts WHERE Id IN (SELECT Id FROM posts GROUP BY Id HAVING count(*) > 1)),
versions AS (SELECT Id, count(*) AS versions FROM (SELECT DISTINCT * FROM multi) GROUP BY Id),
rows_ AS (SELECT Id, count(*) AS rows FROM multi GROUP BY Id),
cols AS (
  SELECT Id, list_sort(list(c)) AS differing_columns FROM (
    """ + "\n    UNION ALL\n    ".join(
    f"SELECT Id, '{c}' AS c FROM multi GROUP BY Id HAVING count(DISTINCT \"{c}\") > 1 "
    f"OR (count(\"{c}\") > 0 AND count(\"{c}\") < count(*))" for c in schemas.POSTS_NAMES if c != "Id") + """
  ) GROUP BY Id
)
SELECT r.Id, r.rows, v.versions, coalesce(c.differing_columns, []) AS differing_columns
FROM rows_ r JOIN versions v ON v.Id = r.Id LEFT JOIN cols c ON c.Id = r.Id WHERE v.versions >= 2"""


def duplicate_post_versions(posts: DataFrame) -> DataFrame:
    """Ids held by differing rows, with row and version counts and the columns that differ."""
    multi = _repeated_key_rows(posts, ["Id"])
    versions = _full_row_groups(multi).groupBy("Id").agg(F.sum("copies").alias("rows"),
                                                          F.count(F.lit(1)).alias("versions"))
    others = [c for c in posts.columns if c != "Id"]
    aggs = []
    for c in others:
        aggs += [F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}"), F.count(c).alias(f"_nn_{c}")]
    spread = multi.groupBy("Id").agg(F.count(F.lit(1)).alias("_n"), *aggs)
    differs = [F.when((F.col(f"_min_{c}") != F.col(f"_max_{c}"))
                      | ((F.col(f"_nn_{c}") > 0) & (F.col(f"_nn_{c}") < F.col("_n"))), F.lit(c)) for c in others]
    named = spread.select("Id", F.array_sort(F.filter(F.array(*differs), lambda x: x.isNotNull()))
                          .alias("differing_columns"))
    return versions.where(F.col("versions") >= 2).join(named, "Id").select("Id", "rows", "versions",
                                                                            "differing_columns")


NOT_NULL_VIOLATIONS_SQL_TEMPLATE = "SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_rows, count(*) AS total_rows FROM {src}"


NOT_NULL_VIOLATIONS_SQL = (
    "WITH " + REDUCED_POSTS_SQL.strip() + ",\n"
    + "bridge AS (SELECT rp.Id AS PostId, t.Id AS TagId, t.TagName FROM rp JOIN tags t "
      "ON t.TagName IS NOT NULL AND contains(rp.Tags, '<' || t.TagName || '>'))\n"
    + " UNION ALL ".join(
        NOT_NULL_VIOLATIONS_SQL_TEMPLATE.format(t=t, c=c, src="bridge" if t == "posts_tags" else t)
        for t, cols in schemas.REQUIRED_COLUMNS.items() for c in cols))


def not_null_violations(posts: DataFrame, tags: DataFrame, bridge: DataFrame) -> DataFrame:
    """NULL counts of the eleven required columns, one fused scan per table."""
    parts = []
    for name, df in (("posts", posts), ("tags", tags), ("posts_tags", bridge)):
        cols = schemas.REQUIRED_COLUMNS[name]
        row = F.array(*[F.struct(F.lit(c).alias("column_name"), F.count_if(F.col(c).isNull()).alias("null_rows"),
                                 F.count(F.lit(1)).alias("total_rows")) for c in cols])
        parts.append(df.agg(row.alias("r")).select(F.lit(name).alias("table_name"), F.inline("r")))
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("table_name", "column_name", "null_rows", "total_rows")


def _key_text(key: list[str]) -> F.Column:
    return F.concat_ws(",", *[F.col(k).cast("string") for k in key])


def key_violations(posts: DataFrame, tags: DataFrame, bridge: DataFrame) -> DataFrame:
    """Every non-NULL key value on two or more rows, for the four warehouse keys."""
    parts = []
    for name, df in (("posts", posts), ("tags", tags), ("posts_tags", bridge)):
        for key in schemas.KEYS[name]:
            complete = df
            for k in key:
                complete = complete.where(F.col(k).isNotNull())
            groups = _full_row_groups(_repeated_key_rows(complete, key))
            per_key = groups.groupBy(*key).agg(F.sum("copies").alias("occurrences"),
                                               F.count(F.lit(1)).alias("distinct_rows"))
            parts.append(per_key.where(F.col("occurrences") >= 2).select(
                F.lit(name).alias("table_name"), F.lit(",".join(key)).alias("key_name"),
                _key_text(key).alias("key_value"), "occurrences", "distinct_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


KEY_VIOLATIONS_SQL = "WITH " + REDUCED_POSTS_SQL.strip() + """,
bridge AS (SELECT rp.Id AS PostId, t.Id AS TagId, t.TagName FROM rp JOIN tags t
           ON t.TagName IS NOT NULL AND contains(rp.Tags, '<' || t.TagName || '>'))
SELECT 'posts' AS table_name, 'Id' AS key_name, CAST(Id AS VARCHAR) AS key_value, count(*) AS occurrences,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM posts x WHERE x.Id = p.Id)) AS distinct_rows
FROM posts p WHERE Id IS NOT NULL GROUP BY Id HAVING count(*) >= 2
UNION ALL
SELECT 'tags', 'Id', CAST(Id AS VARCHAR), count(*),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM tags x WHERE x.Id = t.Id))
FROM tags t WHERE Id IS NOT NULL GROUP BY Id HAVING count(*) >= 2
UNION ALL
SELECT 'tags', 'TagName', TagName, count(*),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM tags x WHERE x.TagName = t.TagName))
FROM tags t WHERE TagName IS NOT NULL GROUP BY TagName HAVING count(*) >= 2
UNION ALL
SELECT 'posts_tags', 'PostId,TagId', CAST(PostId AS VARCHAR) || ',' || CAST(TagId AS VARCHAR), count(*),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM bridge x WHERE x.PostId = b.PostId AND x.TagId = b.TagId))
FROM bridge b WHERE PostId IS NOT NULL AND TagId IS NOT NULL GROUP BY PostId, TagId HAVING count(*) >= 2"""


FOREIGN_KEY_ORPHANS_SQL = "WITH " + REDUCED_POSTS_SQL.strip() + """,
bridge AS (SELECT rp.Id AS PostId, t.Id AS TagId, t.TagName FROM rp JOIN tags t
           ON t.TagName IS NOT NULL AND contains(rp.Tags, '<' || t.TagName || '>'))
""" + "\nUNION ALL\n".join(
    f"SELECT '{child}.{col}' AS relation, \"{col}\" AS missing_id, count(*) AS child_rows "
    f"FROM {'bridge' if child == 'posts_tags' else child} WHERE \"{col}\" IS NOT NULL "
    f"AND \"{col}\" NOT IN (SELECT \"{pcol}\" FROM {parent} WHERE \"{pcol}\" IS NOT NULL) GROUP BY 2"
    for child, col, parent, pcol in schemas.FOREIGN_KEYS)


def foreign_key_orphans(posts: DataFrame, tags: DataFrame, bridge: DataFrame) -> DataFrame:
    """Non-NULL references to absent posts or tags ids, per declared reference; never enforced."""
    tables = {"posts": posts, "tags": tags, "posts_tags": bridge}
    parts = []
    for child, col, parent, pcol in schemas.FOREIGN_KEYS:
        refs = tables[child].where(F.col(col).isNotNull()).groupBy(F.col(col).alias("missing_id")).agg(
            F.count(F.lit(1)).alias("child_rows"))
        ids = tables[parent].select(F.col(pcol).alias("missing_id")).distinct()
        orphans = refs.join(ids, "missing_id", "left_anti")
        parts.append(orphans.select(F.lit(f"{child}.{col}").alias("relation"), "missing_id", "child_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
