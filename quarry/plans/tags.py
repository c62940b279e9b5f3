"""Tag analytics: the bridge, popularity, co-use, trends and per-tag question statistics.

"Questions and their tag names" means posts reduced to one version per Id, type 1,
with each distinct ``<token>`` of ``Tags`` that equals a known ``TagName``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.tags import WELL_FORMED_PATTERN, has_tag, token_list, token_names
from quarry.operators.bridge import known_names, post_tokens, tag_bridge
from quarry.operators.quantiles import exact_median, lower_quantile
from quarry.plans.common import (answers, awaiting_answers, month_start, question_names, questions, ratio,
                                 seconds_between, with_reduced)

BRIDGE_SQL = """
bridge AS (
  SELECT rp.Id AS PostId, t.Id AS TagId, t.TagName
  FROM rp JOIN tags t ON t.TagName IS NOT NULL AND contains(rp.Tags, '<' || t.TagName || '>')
)"""


def _with_bridge(sql: str) -> str:
    return with_reduced("," + BRIDGE_SQL + "\n" + sql.strip())


# --------------------------------------------------------------------------- bridge

TAG_BRIDGE_SQL = _with_bridge("SELECT PostId, TagId, TagName FROM bridge")


def bridge_of(reduced: DataFrame, tags: DataFrame) -> DataFrame:
    """The post-tag bridge of already reduced posts."""
    return tag_bridge(reduced, tags)


# --------------------------------------------------------------------------- popularity

TAG_POPULARITY_SQL = _with_bridge("""
SELECT TagName, count(*) AS PostCount,
       CAST(row_number() OVER (ORDER BY count(*) DESC, TagName) AS INTEGER) AS position
FROM bridge GROUP BY TagName""")


def tag_popularity(bridge: DataFrame) -> DataFrame:
    """Posts per tag name, most used first, with a gap-free position.

    The global ranking window runs over one row per tag name, a set bounded by the
    tag list rather than by the number of posts.
    """
    counts = bridge.groupBy("TagName").agg(F.count(F.lit(1)).alias("PostCount"))
    order = Window.orderBy(F.col("PostCount").desc(), F.col("TagName"))
    ranked = counts.select("TagName", "PostCount", F.row_number().over(order).cast("int").alias("position"))
    return ranked.orderBy("position")


POSTS_WITH_TAGS_SQL = _with_bridge("""
SELECT b.PostId, b.TagId, b.TagName, p.PostTypeId, p.CreationDate, p.Score, p.Title, p.OwnerUserId,
       t.Count, t.ExcerptPostId, t.WikiPostId
FROM bridge b JOIN rp p ON p.Id = b.PostId JOIN tags t ON t.Id = b.TagId""")


def posts_with_tags(reduced: DataFrame, tags: DataFrame, bridge: DataFrame) -> DataFrame:
    """One row per bridge row with the post's and the tags row's descriptive columns."""
    post_cols = reduced.select(F.col("Id").alias("PostId"), "PostTypeId", "CreationDate", "Score", "Title", "OwnerUserId")
    tag_cols = tags.select(F.col("Id").alias("TagId"), "Count", "ExcerptPostId", "WikiPostId")
    joined = bridge.join(post_cols, "PostId").join(tag_cols, "TagId")
    return joined.select("PostId", "TagId", "TagName", "PostTypeId", "CreationDate", "Score", "Title",
                         "OwnerUserId", "Count", "ExcerptPostId", "WikiPostId")


# --------------------------------------------------------------------------- co-use

TAG_COOCCURRENCE_SQL = with_reduced("""
, per_name AS (SELECT TagName, count(*) AS n FROM qn GROUP BY TagName),
pairs AS (
  SELECT x.TagName AS tag_a, y.TagName AS tag_b, count(*) AS questions
  FROM qn x JOIN qn y ON x.Id = y.Id AND x.TagName < y.TagName
  GROUP BY 1, 2
)
SELECT tag_a, tag_b, questions,
       questions::DOUBLE / (pa.n + pb.n - questions) AS jaccard
FROM pairs JOIN per_name pa ON pa.TagName = tag_a JOIN per_name pb ON pb.TagName = tag_b""")


def name_pairs(names: DataFrame) -> DataFrame:
    """``(tag_a, tag_b)`` for every unordered pair of names on one question.

    Pairs are formed inside each question's own sorted name array, so no join
    of the name table with itself is needed.
    """
    per_q = names.groupBy("Id").agg(F.array_sort(F.collect_set("TagName")).alias("n"))
    idx = F.sequence(F.lit(0), F.size("n") - 1)
    pairs = F.flatten(F.transform(idx, lambda i: F.transform(
        F.slice(F.col("n"), i + 2, F.size("n")), lambda b: F.struct(F.col("n")[i].alias("tag_a"), b.alias("tag_b")))))
    return per_q.where(F.size("n") >= 2).select("Id", F.explode(pairs).alias("p")).select("Id", "p.tag_a", "p.tag_b")


def _shared_use(reduced: DataFrame, tags: DataFrame) -> DataFrame:
    """Questions per unordered pair of names, their Jaccard overlap, and the questions ``na`` and ``nb`` of each."""
    names = question_names(reduced, tags)
    per_name = names.groupBy("TagName").agg(F.count(F.lit(1)).alias("n"))
    pairs = name_pairs(names).groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("questions"))
    pa = per_name.select(F.col("TagName").alias("tag_a"), F.col("n").alias("na"))
    pb = per_name.select(F.col("TagName").alias("tag_b"), F.col("n").alias("nb"))
    return pairs.join(pa, "tag_a").join(pb, "tag_b").withColumn(
        "jaccard", F.col("questions") / (F.col("na") + F.col("nb") - F.col("questions")))


def tag_cooccurrence(reduced: DataFrame, tags: DataFrame) -> DataFrame:
    """Questions per unordered pair of names, with the Jaccard overlap of their question sets."""
    return _shared_use(reduced, tags).select("tag_a", "tag_b", "questions", "jaccard")


TAG_SYNONYM_CANDIDATES_SQL = """
WITH qn AS (
  SELECT DISTINCT q.Id, x.TagName
  FROM clean_posts q, unnest(regexp_extract_all(q.Tags, '<([^<>]*)>', 1)) AS x(TagName)
  WHERE q.PostTypeId = 1 AND x.TagName IN (SELECT TagName FROM clean_tags)
),
per_name AS (SELECT TagName, count(*) AS n FROM qn GROUP BY TagName),
pairs AS (
  SELECT x.TagName AS tag_a, y.TagName AS tag_b, count(*) AS questions
  FROM qn x JOIN qn y ON x.Id = y.Id AND x.TagName < y.TagName GROUP BY 1, 2
)
SELECT tag_a, tag_b, questions, questions::DOUBLE / (a.n + b.n - questions) AS jaccard,
       levenshtein(tag_a, tag_b)::INT AS distance, CASE WHEN b.n > a.n THEN tag_b ELSE tag_a END AS keep
FROM pairs JOIN per_name a ON a.TagName = tag_a JOIN per_name b ON b.TagName = tag_b
WHERE questions::DOUBLE / (a.n + b.n - questions) >= 0.5 AND levenshtein(tag_a, tag_b) <= 2"""


def tag_synonym_candidates(posts: DataFrame, tags: DataFrame, overlap: float = 0.5, distance: int = 2) -> DataFrame:
    """Pairs of names that stand on mostly the same questions and differ in at most ``distance`` characters.

    ``keep`` is the name that more questions carry, or the first in order. ``posts`` has one row per Id.
    """
    alike = _shared_use(posts, tags).where(F.col("jaccard") >= overlap)
    apart = alike.withColumn("distance", F.levenshtein("tag_a", "tag_b")).where(F.col("distance") <= distance)
    return apart.select("tag_a", "tag_b", "questions", "jaccard", "distance",
                        F.when(F.col("nb") > F.col("na"), F.col("tag_b")).otherwise(F.col("tag_a")).alias("keep"))


# --------------------------------------------------------------------------- trends

TAG_MONTHLY_TREND_SQL = with_reduced("""
, monthly AS (SELECT date_trunc('month', CreationDate)::DATE AS month, count(*) AS total FROM q GROUP BY 1)
SELECT qn.TagName, date_trunc('month', q.CreationDate)::DATE AS month, count(*) AS questions,
       count(*)::DOUBLE / any_value(m.total) AS share
FROM qn JOIN q ON q.Id = qn.Id JOIN monthly m ON m.month = date_trunc('month', q.CreationDate)::DATE
GROUP BY 1, 2""")


def tag_monthly_trend(reduced: DataFrame, tags: DataFrame) -> DataFrame:
    """Questions per name and creation month, and their share of the month's questions."""
    qs = questions(reduced).select("Id", month_start(F.col("CreationDate")).alias("month"))
    totals = qs.groupBy("month").agg(F.count(F.lit(1)).alias("total"))
    named = question_names(reduced, tags, keep=("CreationDate",)).withColumn("month", month_start(F.col("CreationDate")))
    counts = named.groupBy("TagName", "month").agg(F.count(F.lit(1)).alias("questions"))
    out = counts.join(totals, "month")
    return out.select("TagName", "month", "questions", (F.col("questions") / F.col("total")).alias("share"))


TAG_RANK_BY_MONTH_SQL = with_reduced("""
, counts AS (
  SELECT qn.TagName, date_trunc('month', q.CreationDate)::DATE AS month, count(*) AS questions
  FROM qn JOIN q ON q.Id = qn.Id GROUP BY 1, 2
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY questions DESC, TagName) AS rank FROM counts
)
SELECT r.month, CAST(r.rank AS INTEGER) AS rank, r.TagName, r.questions, CAST(p.rank AS INTEGER) AS prev_rank
FROM ranked r LEFT JOIN ranked p ON p.TagName = r.TagName AND p.month = (r.month - INTERVAL 1 MONTH)::DATE
WHERE r.rank <= 10""")


def tag_rank_by_month(reduced: DataFrame, tags: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` names of each month by questions, with each name's rank in the month before."""
    named = question_names(reduced, tags, keep=("CreationDate",)).withColumn("month", month_start(F.col("CreationDate")))
    counts = named.groupBy("TagName", "month").agg(F.count(F.lit(1)).alias("questions"))
    w = Window.partitionBy("month").orderBy(F.col("questions").desc(), F.col("TagName"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    prev = ranked.select("TagName", F.add_months(F.col("month"), 1).alias("month"), F.col("rank").alias("prev_rank"))
    top_rows = ranked.where(F.col("rank") <= top)
    return top_rows.join(prev, ["TagName", "month"], "left").select("month", "rank", "TagName", "questions", "prev_rank")


# --------------------------------------------------------------------------- per-tag question facts

def _answered_ids(reduced: DataFrame) -> DataFrame:
    return answers(reduced).where(F.col("ParentId").isNotNull()).select(F.col("ParentId").alias("Id")).distinct()


UNANSWERED_QUESTIONS_BY_TAG_SQL = with_reduced("""
SELECT qn.TagName, count(*) AS questions,
       count(*) FILTER (WHERE q.ClosedDate IS NULL AND NOT EXISTS (SELECT 1 FROM a WHERE a.ParentId = q.Id)) AS unanswered,
       (count(*) FILTER (WHERE q.ClosedDate IS NULL AND NOT EXISTS (SELECT 1 FROM a WHERE a.ParentId = q.Id)))::DOUBLE
         / count(*) AS unanswered_share
FROM qn JOIN q ON q.Id = qn.Id GROUP BY qn.TagName""")


def unanswered_questions_by_tag(reduced: DataFrame, tags: DataFrame) -> DataFrame:
    """Open questions (no ClosedDate) with no answer present, per name."""
    qs = questions(reduced).select("Id", "ClosedDate")
    answered = _answered_ids(reduced).withColumn("_answered", F.lit(True))
    flags = qs.join(answered, "Id", "left").select(
        "Id", (F.col("ClosedDate").isNull() & F.col("_answered").isNull()).alias("open"))
    named = question_names(reduced, tags).join(flags, "Id")
    agg = named.groupBy("TagName").agg(F.count(F.lit(1)).alias("questions"),
                                       F.count_if(F.col("open")).alias("unanswered"))
    return agg.select("TagName", "questions", "unanswered",
                      (F.col("unanswered") / F.col("questions")).alias("unanswered_share"))


ACCEPTED_ANSWER_RATE_BY_TAG_SQL = with_reduced("""
, flags AS (
  SELECT q.Id, q.AcceptedAnswerId IS NOT NULL AS has_acc,
         EXISTS (SELECT 1 FROM a WHERE a.Id = q.AcceptedAnswerId AND a.ParentId = q.Id) AS acc
  FROM q
)
SELECT qn.TagName, count(*) AS questions, count(*) FILTER (WHERE acc) AS accepted,
       count(*) FILTER (WHERE has_acc AND NOT acc) AS dangling,
       (count(*) FILTER (WHERE acc))::DOUBLE / count(*) AS accepted_rate
FROM qn JOIN flags f ON f.Id = qn.Id GROUP BY qn.TagName""")


def accepted_flags(reduced: DataFrame) -> DataFrame:
    """``(Id, has_accepted, accepted)`` per question: the accepted answer is present in its thread."""
    qs = questions(reduced).select("Id", "AcceptedAnswerId")
    ans = answers(reduced).select(F.col("Id").alias("AcceptedAnswerId"), F.col("ParentId").alias("_parent"))
    joined = qs.join(ans, "AcceptedAnswerId", "left")
    return joined.select("Id", F.col("AcceptedAnswerId").isNotNull().alias("has_accepted"),
                         F.coalesce(F.col("_parent") == F.col("Id"), F.lit(False)).alias("accepted"))


def accepted_answer_rate_by_tag(reduced: DataFrame, tags: DataFrame) -> DataFrame:
    """Per name: questions, those whose accepted answer is in their thread, and dangling ones."""
    flags = accepted_flags(reduced)
    named = question_names(reduced, tags).join(flags, "Id")
    agg = named.groupBy("TagName").agg(
        F.count(F.lit(1)).alias("questions"),
        F.count_if(F.col("accepted")).alias("accepted"),
        F.count_if(F.col("has_accepted") & ~F.col("accepted")).alias("dangling"))
    return agg.select("TagName", "questions", "accepted", "dangling",
                      (F.col("accepted") / F.col("questions")).alias("accepted_rate"))


SCORE_SUMMARY_BY_TAG_SQL = with_reduced("""
SELECT qn.TagName, count(*) AS questions, min(q.Score) AS min_score, max(q.Score) AS max_score,
       avg(q.Score) AS avg_score, median(q.Score)::DOUBLE AS median_score,
       coalesce(sum(q.ViewCount), 0)::BIGINT AS total_views
FROM qn JOIN q ON q.Id = qn.Id GROUP BY qn.TagName""")


def score_summary_by_tag(reduced: DataFrame, tags: DataFrame) -> DataFrame:
    """Score range, mean, exact median and total views of each name's questions."""
    named = question_names(reduced, tags, keep=("Score", "ViewCount"))
    stats = named.groupBy("TagName").agg(
        F.count(F.lit(1)).alias("questions"), F.min("Score").alias("min_score"),
        F.max("Score").alias("max_score"), F.avg("Score").alias("avg_score"),
        F.coalesce(F.sum("ViewCount"), F.lit(0)).cast("bigint").alias("total_views"))
    medians = exact_median(named, ["TagName"], "Score", "median_score")
    return stats.join(medians, "TagName").select("TagName", "questions", "min_score", "max_score", "avg_score",
                                                 "median_score", "total_views")


FIRST_ANSWER_LATENCY_BY_TAG_SQL = with_reduced("""
, first_answer AS (SELECT ParentId, min(CreationDate) AS first_at FROM a WHERE ParentId IS NOT NULL GROUP BY 1),
lat AS (
  SELECT qn.TagName, date_diff('microsecond', q.CreationDate, f.first_at) / 1e6 AS s
  FROM qn JOIN q ON q.Id = qn.Id JOIN first_answer f ON f.ParentId = q.Id
),
cd AS (SELECT TagName, s, cume_dist() OVER (PARTITION BY TagName ORDER BY s) AS c FROM lat)
SELECT TagName, count(*) AS answered, median(s) / 3600 AS median_hours,
       min(s) FILTER (WHERE c >= 0.9) / 3600 AS p90_hours,
       (count(*) FILTER (WHERE s <= 86400))::DOUBLE / count(*) AS within_day_share
FROM cd GROUP BY TagName""")


def first_answer_latency_by_tag(reduced: DataFrame, tags: DataFrame) -> DataFrame:
    """Seconds from question to first answer, summarised per name in hours."""
    first = answers(reduced).where(F.col("ParentId").isNotNull()).groupBy(F.col("ParentId").alias("Id")).agg(
        F.min("CreationDate").alias("first_at"))
    qs = questions(reduced).select("Id", "CreationDate").join(first, "Id")
    lat = qs.select("Id", seconds_between(F.col("CreationDate"), F.col("first_at")).alias("s"))
    named = question_names(reduced, tags).join(lat, "Id")
    stats = named.groupBy("TagName").agg(F.count(F.lit(1)).alias("answered"),
                                         F.avg((F.col("s") <= 86400).cast("double")).alias("within_day_share"))
    med = exact_median(named, ["TagName"], "s", "median_s")
    p90 = lower_quantile(named, ["TagName"], "s", 0.9, "p90_s")
    out = stats.join(med, "TagName").join(p90, "TagName")
    return out.select("TagName", "answered", (F.col("median_s") / 3600).alias("median_hours"),
                      (F.col("p90_s") / 3600).alias("p90_hours"), "within_day_share")


CODE_SHARE_BY_TAG_SQL = with_reduced("""
SELECT qn.TagName, count(*) AS questions, count(*) FILTER (WHERE contains(q.Body, '<code>')) AS with_code,
       (count(*) FILTER (WHERE contains(q.Body, '<code>')))::DOUBLE / count(*) AS code_share
FROM qn JOIN q ON q.Id = qn.Id GROUP BY qn.TagName""")


def code_share_by_tag(reduced: DataFrame, tags: DataFrame) -> DataFrame:
    """Share of each name's questions whose body holds ``<code>``."""
    qs = questions(reduced).select("Id", F.coalesce(F.col("Body").contains("<code>"), F.lit(False)).alias("code"))
    named = question_names(reduced, tags).join(qs, "Id")
    agg = named.groupBy("TagName").agg(F.count(F.lit(1)).alias("questions"), F.count_if("code").alias("with_code"))
    return agg.select("TagName", "questions", "with_code", (F.col("with_code") / F.col("questions")).alias("code_share"))


TOP_QUESTIONS_BY_VIEWS_SQL = with_reduced("""
, ranked AS (
  SELECT qn.TagName, q.Id, q.Title, q.ViewCount, q.Score,
         row_number() OVER (PARTITION BY qn.TagName ORDER BY q.ViewCount DESC NULLS LAST, q.Id) AS rank
  FROM qn JOIN q ON q.Id = qn.Id
)
SELECT TagName, CAST(rank AS INTEGER) AS rank, Id, Title, ViewCount, Score FROM ranked WHERE rank <= 5""")


def top_questions_by_views(reduced: DataFrame, tags: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` most viewed questions of each name.

    The rank filter lets Spark keep only ``top`` rows per name in each task
    before the shuffle, so a very popular name never gathers all its questions.
    """
    named = question_names(reduced, tags, keep=("Title", "ViewCount", "Score"))
    w = Window.partitionBy("TagName").orderBy(F.col("ViewCount").desc_nulls_last(), F.col("Id"))
    ranked = named.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)
    return ranked.select("TagName", "rank", "Id", "Title", "ViewCount", "Score")


TOP_ANSWERERS_BY_TAG_SQL = with_reduced("""
, per_user AS (
  SELECT qn.TagName, a.OwnerUserId, count(*) AS answers, sum(a.Score) AS total_score,
         count(*) FILTER (WHERE a.Id = q.AcceptedAnswerId) AS accepted
  FROM a JOIN q ON q.Id = a.ParentId JOIN qn ON qn.Id = q.Id
  WHERE a.OwnerUserId IS NOT NULL GROUP BY 1, 2
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY TagName ORDER BY total_score DESC, answers DESC, OwnerUserId) AS rank
  FROM per_user
)
SELECT TagName, CAST(rank AS INTEGER) AS rank, OwnerUserId, answers, total_score::BIGINT AS total_score, accepted
FROM ranked WHERE rank <= 10""")


def top_answerers_by_tag(reduced: DataFrame, tags: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` answerers of each name by the summed score of their answers there."""
    qs = question_names(reduced, tags, keep=("AcceptedAnswerId",)).withColumnRenamed("Id", "ParentId")
    ans = answers(reduced).where(F.col("OwnerUserId").isNotNull()).select(
        F.col("Id").alias("AnswerId"), "ParentId", "OwnerUserId", "Score")
    joined = ans.join(qs, "ParentId")
    per_user = joined.groupBy("TagName", "OwnerUserId").agg(
        F.count(F.lit(1)).alias("answers"), F.sum("Score").alias("total_score"),
        F.count_if(F.col("AnswerId") == F.col("AcceptedAnswerId")).alias("accepted"))
    w = Window.partitionBy("TagName").orderBy(F.col("total_score").desc(), F.col("answers").desc(), F.col("OwnerUserId"))
    ranked = per_user.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)
    return ranked.select("TagName", "rank", "OwnerUserId", "answers", "total_score", "accepted")


QUESTION_EXPERT_ROUTING_SQL = with_reduced(f"""
, experts AS ({TOP_ANSWERERS_BY_TAG_SQL}),
waiting AS (SELECT Id, OwnerUserId AS author FROM q
            WHERE ClosedDate IS NULL AND Id NOT IN (SELECT ParentId FROM a WHERE ParentId IS NOT NULL)),
candidates AS (
  SELECT w.Id AS question_id, e.OwnerUserId, sum(e.total_score)::BIGINT AS points, count(*) AS matched_tags
  FROM waiting w JOIN qn ON qn.Id = w.Id JOIN experts e ON e.TagName = qn.TagName
  WHERE w.author IS DISTINCT FROM e.OwnerUserId GROUP BY 1, 2
)
SELECT question_id, row_number() OVER (PARTITION BY question_id ORDER BY points DESC, OwnerUserId)::INT AS rank,
       OwnerUserId, points, matched_tags
FROM candidates QUALIFY rank <= 5""")


def question_expert_routing(reduced: DataFrame, tags: DataFrame, top: int = 5) -> DataFrame:
    """For each open question without answers, the ``top`` users with the best record under its tags, its author aside."""
    experts = top_answerers_by_tag(reduced, tags).select("TagName", F.col("OwnerUserId").alias("expert"), "total_score")
    names = question_names(awaiting_answers(reduced), tags, keep=("OwnerUserId",))
    candidates = (names.join(experts, "TagName").where(~F.col("OwnerUserId").eqNullSafe(F.col("expert")))
                  .groupBy(F.col("Id").alias("question_id"), F.col("expert").alias("OwnerUserId"))
                  .agg(F.sum("total_score").alias("points"), F.count(F.lit(1)).alias("matched_tags")))
    best = Window.partitionBy("question_id").orderBy(F.col("points").desc(), "OwnerUserId")
    return candidates.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select(
        "question_id", "rank", "OwnerUserId", "points", "matched_tags")


# --------------------------------------------------------------------------- tag list hygiene

UNKNOWN_TAG_NAMES_SQL = with_reduced("""
, names AS (
  SELECT DISTINCT rp.Id, x.name
  FROM rp, unnest(regexp_extract_all(rp.Tags, '<([^<>]*)>', 1)) AS x(name)
)
SELECT n.name, count(*) AS posts,
       (SELECT min(k.TagName) FROM known k WHERE lower(k.TagName) = lower(n.name)) AS case_match
FROM names n WHERE n.name NOT IN (SELECT TagName FROM known) GROUP BY n.name""")


def unknown_tag_names(reduced: DataFrame, tags: DataFrame) -> DataFrame:
    """Token names no tags row holds, with the posts using them and a case-insensitive match."""
    names = known_names(tags)
    tokens = post_tokens(reduced, "Id").withColumnRenamed("token", "name")
    unknown = tokens.join(names.withColumnRenamed("TagName", "name"), "name", "left_anti")
    counts = unknown.groupBy("name").agg(F.count(F.lit(1)).alias("posts"))
    folded = names.groupBy(F.lower("TagName").alias("_fold")).agg(F.min("TagName").alias("case_match"))
    out = counts.withColumn("_fold", F.lower("name")).join(folded, "_fold", "left")
    return out.select("name", "posts", "case_match")


UNUSED_TAGS_SQL = _with_bridge("""
SELECT t.Id, t.TagName, t.Count FROM tags t WHERE t.Id NOT IN (SELECT TagId FROM bridge)""")


def unused_tags(tags: DataFrame, bridge: DataFrame) -> DataFrame:
    """Tags rows no bridge row refers to."""
    used = bridge.select(F.col("TagId").alias("Id")).distinct()
    return tags.join(used, "Id", "left_anti").select("Id", "TagName", "Count")


TAG_CASE_CONFLICTS_SQL = """
SELECT lower(TagName) AS folded_name, list_sort(list(Id)) AS ids, list_sort(list(DISTINCT TagName)) AS names
FROM tags WHERE TagName IS NOT NULL GROUP BY 1 HAVING count(*) >= 2"""


def tag_case_conflicts(tags: DataFrame) -> DataFrame:
    """Names that collide after lower-casing, or that several tags rows hold."""
    named = tags.where(F.col("TagName").isNotNull()).withColumn("folded_name", F.lower("TagName"))
    groups = named.groupBy("folded_name").agg(
        F.count(F.lit(1)).alias("_rows"), F.array_sort(F.collect_list("Id")).alias("ids"),
        F.array_sort(F.collect_set("TagName")).alias("names"))
    return groups.where(F.col("_rows") >= 2).select("folded_name", "ids", "names")


TAG_COUNT_RECONCILE_SQL = _with_bridge("""
, actual AS (SELECT TagId, count(*) AS n FROM bridge GROUP BY 1)
SELECT t.Id, t.TagName, t.Count AS stated, coalesce(a.n, 0) AS actual, t.Count - coalesce(a.n, 0) AS diff,
       CASE WHEN t.Count = 0 OR t.Count IS NULL THEN NULL ELSE coalesce(a.n, 0)::DOUBLE / t.Count END AS ratio
FROM tags t LEFT JOIN actual a ON a.TagId = t.Id""")


def tag_count_reconcile(tags: DataFrame, bridge: DataFrame) -> DataFrame:
    """Each tags row's stated Count against the bridge rows that carry it."""
    actual = bridge.groupBy(F.col("TagId").alias("Id")).agg(F.count(F.lit(1)).alias("actual"))
    out = tags.join(actual, "Id", "left").withColumn("actual", F.coalesce("actual", F.lit(0).cast("bigint")))
    return out.select("Id", "TagName", F.col("Count").alias("stated"), "actual",
                      (F.col("Count") - F.col("actual")).alias("diff"),
                      F.when(F.col("Count") != 0, ratio(F.col("actual"), F.col("Count"))).alias("ratio"))


WIKI_LINK_CHECK_SQL = with_reduced("""
, links AS (
  SELECT Id, 'excerpt' AS kind, ExcerptPostId AS post_id FROM tags WHERE ExcerptPostId IS NOT NULL
  UNION ALL
  SELECT Id, 'wiki' AS kind, WikiPostId AS post_id FROM tags WHERE WikiPostId IS NOT NULL
)
SELECT l.Id, l.kind, l.post_id,
       CASE WHEN p.Id IS NULL THEN 'missing'
            WHEN p.PostTypeId <> (CASE l.kind WHEN 'excerpt' THEN 4 ELSE 5 END) THEN 'wrong_type'
            ELSE 'ok' END AS status,
       count(*) OVER (PARTITION BY l.post_id) > 1 AS shared
FROM links l LEFT JOIN rp p ON p.Id = l.post_id""")


def wiki_link_check(reduced: DataFrame, tags: DataFrame) -> DataFrame:
    """Each excerpt and wiki link of the tag list: does the post exist with the right type, and is it shared."""
    links = tags.select("Id", F.lit("excerpt").alias("kind"), F.col("ExcerptPostId").alias("post_id"),
                        F.lit(4).cast("bigint").alias("_want")).unionByName(
        tags.select("Id", F.lit("wiki").alias("kind"), F.col("WikiPostId").alias("post_id"),
                    F.lit(5).cast("bigint").alias("_want"))).where(F.col("post_id").isNotNull())
    uses = links.groupBy("post_id").agg(F.count(F.lit(1)).alias("_uses"))
    types = reduced.select(F.col("Id").alias("post_id"), F.col("PostTypeId").alias("_type"))
    out = links.join(uses, "post_id").join(types, "post_id", "left")
    status = (F.when(F.col("_type").isNull(), "missing")
              .when(F.col("_type") != F.col("_want"), "wrong_type").otherwise("ok"))
    return out.select("Id", "kind", "post_id", status.alias("status"), (F.col("_uses") > 1).alias("shared"))


MALFORMED_TAG_LISTS_SQL = with_reduced("""
, toks AS (SELECT Id, Tags, regexp_extract_all(Tags, '<([^<>]*)>', 1) AS t FROM q),
unk AS (
  SELECT DISTINCT toks.Id FROM toks, unnest(toks.t) AS x(name)
  WHERE x.name NOT IN (SELECT TagName FROM known)
),
classified AS (
  SELECT Id, Tags,
    CASE WHEN Tags IS NULL THEN 'null'
         WHEN Tags = '' THEN 'empty'
         WHEN NOT regexp_full_match(Tags, '(<[^<>]+>)+') THEN 'bad_syntax'
         WHEN len(t) <> len(list_distinct(t)) THEN 'repeated'
         WHEN Id IN (SELECT Id FROM unk) THEN 'unknown'
    END AS problem
  FROM toks
)
SELECT Id, Tags, problem FROM classified WHERE problem IS NOT NULL""")


def malformed_tag_lists(reduced: DataFrame, tags: DataFrame) -> DataFrame:
    """Questions whose Tags is missing, empty, badly formed, repeats a name or names an unknown tag."""
    qs = questions(reduced).select("Id", "Tags")
    toks = token_list(F.col("Tags"))
    unknown_ids = post_tokens(qs, "Id").withColumnRenamed("token", "TagName").join(
        known_names(tags), "TagName", "left_anti").select("Id").distinct() \
        .withColumn("_unknown", F.lit(True))
    flagged = qs.join(unknown_ids, "Id", "left")
    problem = (F.when(F.col("Tags").isNull(), "null")
               .when(F.col("Tags") == "", "empty")
               .when(~F.col("Tags").rlike(WELL_FORMED_PATTERN), "bad_syntax")
               .when(F.size(toks) != F.size(F.array_distinct(toks)), "repeated")
               .when(F.col("_unknown"), "unknown"))
    return flagged.select("Id", "Tags", problem.alias("problem")).where(F.col("problem").isNotNull())


TAGS_PER_QUESTION_HISTOGRAM_SQL = with_reduced("""
, k AS (SELECT Id, coalesce(len(list_distinct(regexp_extract_all(Tags, '<([^<>]*)>', 1))), 0) AS k FROM q)
SELECT CAST(k AS INTEGER) AS tag_count, count(*) AS questions, count(*)::DOUBLE / (SELECT count(*) FROM q) AS share
FROM k GROUP BY k""")


def tags_per_question_histogram(reduced: DataFrame) -> DataFrame:
    """How many questions carry 0, 1, 2, ... distinct token names, known or not."""
    qs = questions(reduced).select(F.coalesce(F.size(token_names(F.col("Tags"))), F.lit(0)).cast("int").alias("tag_count"))
    hist = qs.groupBy("tag_count").agg(F.count(F.lit(1)).alias("questions"))
    total = Window.partitionBy()
    return hist.select("tag_count", "questions", (F.col("questions") / F.sum("questions").over(total)).alias("share"))


POSTS_BY_TAG_NAME_SQL = with_reduced("""
, pick AS (SELECT TagName FROM tags WHERE TagName IS NOT NULL ORDER BY Count DESC, Id LIMIT 1)
SELECT Id, PostTypeId, CreationDate, Title, Tags FROM rp
WHERE contains(Tags, '<' || (SELECT TagName FROM pick) || '>')""")


def most_used_name(tags: DataFrame) -> str | None:
    """The TagName of the tags row with the largest Count (ties: smaller Id), NULL names skipped."""
    row = tags.where(F.col("TagName").isNotNull() & F.col("Count").isNotNull()) \
        .orderBy(F.col("Count").desc(), F.col("Id")).select("TagName").first()
    return row[0] if row else None


def bracketed_name(tags: DataFrame) -> str | None:
    """The TagName holding '<' or '>' on the tags row with the smallest Id."""
    row = tags.where(F.col("TagName").rlike("[<>]") & F.col("Id").isNotNull()).orderBy("Id").select("TagName").first()
    return row[0] if row else None


#: DuckDB reference of a lookup by :func:`bracketed_name`.
POSTS_BY_BRACKETED_NAME_SQL = with_reduced("""
, pick AS (SELECT TagName FROM tags WHERE contains(TagName, '<') OR contains(TagName, '>') ORDER BY Id LIMIT 1)
SELECT Id, PostTypeId, CreationDate, Title, Tags FROM rp
WHERE contains(Tags, '<' || (SELECT TagName FROM pick) || '>')""")


def posts_by_tag_name(reduced: DataFrame, name: str | None) -> DataFrame:
    """Posts whose Tags holds ``<name>`` literally (case-sensitive, untrimmed)."""
    cols = ["Id", "PostTypeId", "CreationDate", "Title", "Tags"]
    if name is None:
        return reduced.select(*cols).where(F.lit(False))
    return reduced.where(has_tag(F.col("Tags"), F.lit(name))).select(*cols)
