"""Post, thread and user analytics over posts reduced to one version per Id."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import HREF_PATTERN, link_hosts, plain_text, word_count, word_set
from quarry.functions.tags import token_names
from quarry.operators.quantiles import exact_median, lower_quantile
from quarry.operators.sequences import earlier_totals, running_in_group
from quarry.plans.common import answers, month_start, questions, seconds_between, with_reduced
from quarry.plans.quality import ALLOWED_LICENSES
from quarry.schemas import ANSWER, QUESTION

# --------------------------------------------------------------------------- threads

ANSWER_COUNT_RECONCILE_SQL = with_reduced("""
, actual AS (SELECT ParentId, count(*) AS n FROM a GROUP BY 1)
SELECT q.Id, coalesce(q.AnswerCount, 0) AS stated, coalesce(x.n, 0) AS actual,
       coalesce(q.AnswerCount, 0) - coalesce(x.n, 0) AS diff
FROM q LEFT JOIN actual x ON x.ParentId = q.Id WHERE coalesce(q.AnswerCount, 0) <> coalesce(x.n, 0)""")


def _answer_counts(reduced: DataFrame) -> DataFrame:
    return answers(reduced).where(F.col("ParentId").isNotNull()).groupBy(F.col("ParentId").alias("Id")).agg(
        F.count(F.lit(1)).alias("actual"))


def answer_count_reconcile(reduced: DataFrame) -> DataFrame:
    """Questions whose stated AnswerCount differs from the answers present."""
    qs = questions(reduced).select("Id", F.coalesce("AnswerCount", F.lit(0).cast("bigint")).alias("stated"))
    out = qs.join(_answer_counts(reduced), "Id", "left").withColumn(
        "actual", F.coalesce("actual", F.lit(0).cast("bigint")))
    return out.where(F.col("stated") != F.col("actual")).select(
        "Id", "stated", "actual", (F.col("stated") - F.col("actual")).alias("diff"))


QUESTION_THREAD_SUMMARY_SQL = with_reduced("""
, agg AS (
  SELECT ParentId, count(*) AS n, max(Score) AS best, max(CreationDate) AS last_at, sum(Score) AS total
  FROM a GROUP BY 1
)
SELECT q.Id, coalesce(x.n, 0) AS answers, x.best AS best_answer_score,
       EXISTS (SELECT 1 FROM a WHERE a.ParentId = q.Id AND a.Id = q.AcceptedAnswerId) AS accepted_in_thread,
       x.last_at AS last_answer_at, (q.Score + coalesce(x.total, 0))::BIGINT AS thread_score
FROM q LEFT JOIN agg x ON x.ParentId = q.Id""")


def question_thread_summary(reduced: DataFrame) -> DataFrame:
    """Per question: answers, best answer score, accepted answer in thread, last answer, thread score."""
    ans = answers(reduced).where(F.col("ParentId").isNotNull())
    per_q = ans.groupBy(F.col("ParentId").alias("Id")).agg(
        F.count(F.lit(1)).alias("answers"), F.max("Score").alias("best_answer_score"),
        F.max("CreationDate").alias("last_answer_at"), F.sum("Score").alias("_total"))
    acc = ans.select(F.col("Id").alias("AcceptedAnswerId"), F.col("ParentId").alias("_parent"))
    qs = questions(reduced).select("Id", "Score", "AcceptedAnswerId").join(acc, "AcceptedAnswerId", "left")
    out = qs.join(per_q, "Id", "left")
    return out.select(
        "Id", F.coalesce("answers", F.lit(0).cast("bigint")).alias("answers"), "best_answer_score",
        F.coalesce(F.col("_parent") == F.col("Id"), F.lit(False)).alias("accepted_in_thread"),
        "last_answer_at", (F.col("Score") + F.coalesce("_total", F.lit(0))).cast("bigint").alias("thread_score"))


SELF_ANSWERED_QUESTIONS_SQL = with_reduced("""
SELECT q.Id AS question_id, a.Id AS answer_id, q.OwnerUserId, q.AcceptedAnswerId IS NOT DISTINCT FROM a.Id AS accepted,
       date_diff('microsecond', q.CreationDate, a.CreationDate) / 3.6e9 AS hours_after
FROM q JOIN a ON a.ParentId = q.Id AND a.OwnerUserId = q.OwnerUserId""")


def self_answered_questions(reduced: DataFrame) -> DataFrame:
    """Answers written by their question's own author."""
    qs = questions(reduced).where(F.col("OwnerUserId").isNotNull()).select(
        F.col("Id").alias("question_id"), "OwnerUserId", "AcceptedAnswerId", F.col("CreationDate").alias("_q_at"))
    ans = answers(reduced).where(F.col("OwnerUserId").isNotNull()).select(
        F.col("Id").alias("answer_id"), F.col("ParentId").alias("question_id"), "OwnerUserId",
        F.col("CreationDate").alias("_a_at"))
    out = ans.join(qs, ["question_id", "OwnerUserId"])
    return out.select("question_id", "answer_id", "OwnerUserId",
                      F.coalesce(F.col("AcceptedAnswerId") == F.col("answer_id"), F.lit(False)).alias("accepted"),
                      (seconds_between(F.col("_q_at"), F.col("_a_at")) / 3600).alias("hours_after"))


# --------------------------------------------------------------------------- over time

CLOSED_RATE_BY_MONTH_SQL = with_reduced("""
SELECT date_trunc('month', CreationDate)::DATE AS month, count(*) AS questions, count(ClosedDate) AS closed,
       count(ClosedDate)::DOUBLE / count(*) AS closed_share,
       median(date_diff('microsecond', CreationDate, ClosedDate) / 8.64e10) AS median_days_to_close
FROM q GROUP BY 1""")


def closed_rate_by_month(reduced: DataFrame) -> DataFrame:
    """Per creation month: questions, closed ones, their share and the median days until closure."""
    qs = questions(reduced).select(month_start(F.col("CreationDate")).alias("month"), "ClosedDate",
                                   (seconds_between(F.col("CreationDate"), F.col("ClosedDate")) / 86400).alias("d"))
    stats = qs.groupBy("month").agg(F.count(F.lit(1)).alias("questions"), F.count("ClosedDate").alias("closed"))
    med = exact_median(qs.where(F.col("ClosedDate").isNotNull()), ["month"], "d", "median_days_to_close")
    out = stats.join(med, "month", "left")
    return out.select("month", "questions", "closed", (F.col("closed") / F.col("questions")).alias("closed_share"),
                      "median_days_to_close")


LICENSE_MIX_BY_YEAR_SQL = with_reduced("""
SELECT CAST(year(CreationDate) AS INTEGER) AS year, ContentLicense AS license, count(*) AS posts,
       coalesce(ContentLicense IN ('CC BY-SA 4.0', 'CC BY-SA 3.0'), false) AS allowed
FROM rp GROUP BY 1, 2""")


def license_mix_by_year(reduced: DataFrame) -> DataFrame:
    """Posts per creation year and licence text as stored, marking the allowed licences."""
    counts = reduced.groupBy(F.year("CreationDate").alias("year"), F.col("ContentLicense").alias("license")).agg(
        F.count(F.lit(1)).alias("posts"))
    return counts.select("year", "license", "posts",
                         F.coalesce(F.col("license").isin(*ALLOWED_LICENSES), F.lit(False)).alias("allowed"))


EDIT_LAG_STATS_SQL = with_reduced("""
, lag AS (SELECT PostTypeId, date_diff('microsecond', CreationDate, LastEditDate) / 8.64e10 AS d
          FROM rp WHERE LastEditDate IS NOT NULL)
SELECT PostTypeId, count(*) AS edited_posts, count(*) FILTER (WHERE d < 0) AS negative_lags,
       median(d) AS median_lag_days, max(d) AS max_lag_days
FROM lag GROUP BY 1""")


def edit_lag_stats(reduced: DataFrame) -> DataFrame:
    """Days from creation to last edit, per post type, negative lags kept and counted."""
    lag = reduced.where(F.col("LastEditDate").isNotNull()).select(
        "PostTypeId", (seconds_between(F.col("CreationDate"), F.col("LastEditDate")) / 86400).alias("d"))
    stats = lag.groupBy("PostTypeId").agg(F.count(F.lit(1)).alias("edited_posts"),
                                          F.count_if(F.col("d") < 0).alias("negative_lags"),
                                          F.max("d").alias("max_lag_days"))
    med = exact_median(lag, ["PostTypeId"], "d", "median_lag_days")
    return stats.join(med, "PostTypeId").select("PostTypeId", "edited_posts", "negative_lags", "median_lag_days",
                                                "max_lag_days")


POST_TYPE_MIX_SQL = with_reduced("""
SELECT CAST(year(CreationDate) AS INTEGER) AS year, PostTypeId, count(*) AS posts,
       count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY year(CreationDate)) AS share
FROM rp GROUP BY year(CreationDate), PostTypeId""")


def post_type_mix(reduced: DataFrame) -> DataFrame:
    """Posts per creation year and type, with the type's share of the year."""
    counts = reduced.groupBy(F.year("CreationDate").alias("year"), "PostTypeId").agg(F.count(F.lit(1)).alias("posts"))
    w = Window.partitionBy("year")
    return counts.select("year", "PostTypeId", "posts", (F.col("posts") / F.sum("posts").over(w)).alias("share"))


# --------------------------------------------------------------------------- users

USER_ACTIVITY_SUMMARY_SQL = with_reduced("""
, acc AS (SELECT DISTINCT AcceptedAnswerId AS Id FROM q WHERE AcceptedAnswerId IS NOT NULL)
SELECT OwnerUserId, count(*) FILTER (WHERE PostTypeId = 1) AS questions,
       count(*) FILTER (WHERE PostTypeId = 2) AS answers,
       count(*) FILTER (WHERE PostTypeId NOT IN (1, 2)) AS other_posts,
       count(*) FILTER (WHERE PostTypeId = 2 AND Id IN (SELECT Id FROM acc)) AS accepted_answers,
       sum(Score)::BIGINT AS total_score, min(CreationDate) AS first_post, max(CreationDate) AS last_post
FROM rp WHERE OwnerUserId IS NOT NULL GROUP BY 1""")


def user_activity_summary(reduced: DataFrame) -> DataFrame:
    """One line per author: questions, answers, other posts, accepted answers, score and active span."""
    accepted = questions(reduced).where(F.col("AcceptedAnswerId").isNotNull()).select(
        F.col("AcceptedAnswerId").alias("Id")).distinct().withColumn("_acc", F.lit(True))
    owned = reduced.where(F.col("OwnerUserId").isNotNull()).select(
        "Id", "OwnerUserId", "PostTypeId", "Score", "CreationDate").join(accepted, "Id", "left")
    t = F.col("PostTypeId")
    return owned.groupBy("OwnerUserId").agg(
        F.count_if(t == 1).alias("questions"), F.count_if(t == 2).alias("answers"),
        F.count_if(~t.isin(1, 2)).alias("other_posts"),
        F.count_if((t == 2) & F.col("_acc").isNotNull()).alias("accepted_answers"),
        F.sum("Score").alias("total_score"), F.min("CreationDate").alias("first_post"),
        F.max("CreationDate").alias("last_post"))


MONTHLY_ACTIVE_USERS_SQL = with_reduced("""
, ev AS (
  SELECT OwnerUserId AS u, date_trunc('month', CreationDate)::DATE AS month, true AS posting
  FROM rp WHERE OwnerUserId IS NOT NULL
  UNION ALL
  SELECT LastEditorUserId, date_trunc('month', LastEditDate)::DATE, false
  FROM rp WHERE LastEditorUserId IS NOT NULL AND LastEditDate IS NOT NULL
),
firsts AS (SELECT u, min(month) AS first_month FROM ev GROUP BY 1)
SELECT e.month, count(DISTINCT e.u) AS active_users, count(DISTINCT e.u) FILTER (WHERE e.posting) AS posting_users,
       (SELECT count(*) FROM firsts f WHERE f.first_month = e.month) AS new_users
FROM ev e GROUP BY e.month""")


def monthly_active_users(reduced: DataFrame) -> DataFrame:
    """Distinct users who posted or edited per month, the posting ones and the new ones."""
    owners = reduced.where(F.col("OwnerUserId").isNotNull()).select(
        F.col("OwnerUserId").alias("u"), month_start(F.col("CreationDate")).alias("month"), F.lit(True).alias("posting"))
    editors = reduced.where(F.col("LastEditorUserId").isNotNull() & F.col("LastEditDate").isNotNull()).select(
        F.col("LastEditorUserId").alias("u"), month_start(F.col("LastEditDate")).alias("month"),
        F.lit(False).alias("posting"))
    per_user_month = owners.unionByName(editors).groupBy("u", "month").agg(F.max("posting").alias("posting"))
    firsts = per_user_month.groupBy("u").agg(F.min("month").alias("month")).groupBy("month").agg(
        F.count(F.lit(1)).alias("new_users"))
    active = per_user_month.groupBy("month").agg(F.count(F.lit(1)).alias("active_users"),
                                                 F.count_if("posting").alias("posting_users"))
    out = active.join(firsts, "month", "left")
    return out.select("month", "active_users", "posting_users",
                      F.coalesce("new_users", F.lit(0).cast("bigint")).alias("new_users"))


USER_COHORT_RETENTION_SQL = with_reduced("""
, owned AS (SELECT OwnerUserId AS u, date_trunc('month', CreationDate)::DATE AS m FROM rp WHERE OwnerUserId IS NOT NULL),
cohorts AS (SELECT u, min(m) AS cohort FROM owned GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS users FROM cohorts GROUP BY 1),
last_month AS (SELECT max(date_trunc('month', CreationDate)::DATE) AS lm FROM rp),
grid AS (
  SELECT s.cohort, k.k, s.users FROM sizes s, range(0, 13) k(k), last_month l
  WHERE (s.cohort + to_months(CAST(k.k AS INTEGER)))::DATE <= l.lm
),
act AS (
  SELECT c.cohort, CAST(datediff('month', c.cohort, o.m) AS INTEGER) AS k, count(DISTINCT o.u) AS retained
  FROM owned o JOIN cohorts c ON c.u = o.u GROUP BY 1, 2
)
SELECT g.cohort, CAST(g.k AS INTEGER) AS months_after, g.users, coalesce(a.retained, 0) AS retained,
       coalesce(a.retained, 0)::DOUBLE / g.users AS retention
FROM grid g LEFT JOIN act a ON a.cohort = g.cohort AND a.k = g.k""")


def user_cohort_retention(reduced: DataFrame, horizon: int = 12) -> DataFrame:
    """Share of each first-post cohort that posts again k = 0..horizon months later."""
    owned = reduced.where(F.col("OwnerUserId").isNotNull()).select(
        F.col("OwnerUserId").alias("u"), month_start(F.col("CreationDate")).alias("m")).distinct()
    cohorts = owned.groupBy("u").agg(F.min("m").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("users"))
    last = reduced.select(F.max(month_start(F.col("CreationDate")))).scalar()
    grid = sizes.select("cohort", "users", F.explode(F.sequence(F.lit(0), F.lit(horizon))).alias("months_after"))
    grid = grid.where(F.add_months(F.col("cohort"), F.col("months_after")) <= last)
    act = owned.join(cohorts, "u").select(
        "cohort", F.months_between("m", "cohort").cast("int").alias("months_after"))
    retained = act.where(F.col("months_after").between(0, horizon)).groupBy("cohort", "months_after").agg(
        F.count(F.lit(1)).alias("retained"))
    out = grid.join(retained, ["cohort", "months_after"], "left").withColumn(
        "retained", F.coalesce("retained", F.lit(0).cast("bigint")))
    return out.select("cohort", F.col("months_after").cast("int").alias("months_after"), "users", "retained",
                      (F.col("retained") / F.col("users")).alias("retention"))


USER_POST_SEQUENCE_SQL = with_reduced("""
, o AS (SELECT * FROM rp WHERE OwnerUserId IS NOT NULL)
SELECT Id, OwnerUserId, CreationDate,
       row_number() OVER w AS post_number,
       sum(Score) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS running_score,
       date_diff('microsecond', lag(CreationDate) OVER w, CreationDate) / 3.6e9 AS gap_hours
FROM o WINDOW w AS (PARTITION BY OwnerUserId ORDER BY CreationDate, Id)""")


def user_post_sequence(reduced: DataFrame) -> DataFrame:
    """Each post's running number and score for its author, and the hours since their previous post."""
    owned = reduced.where(F.col("OwnerUserId").isNotNull()).select("Id", "OwnerUserId", "CreationDate", "Score")
    seq = running_in_group(owned, "OwnerUserId", F.to_date("CreationDate"), ["CreationDate", "Id"], "Score",
                           "CreationDate")
    return seq.select("Id", "OwnerUserId", "CreationDate", F.col("seq").cast("bigint").alias("post_number"),
                      F.col("running").cast("bigint").alias("running_score"),
                      (seconds_between(F.col("prev"), F.col("CreationDate")) / 3600).alias("gap_hours"))


# --------------------------------------------------------------------------- content

BODY_LENGTH_BY_TYPE_SQL = with_reduced("""
, l AS (SELECT PostTypeId, Body, length(Body) AS n FROM rp),
cd AS (SELECT PostTypeId, n, cume_dist() OVER (PARTITION BY PostTypeId ORDER BY n) AS c FROM l WHERE n IS NOT NULL)
SELECT l.PostTypeId, count(*) AS posts, count(*) FILTER (WHERE Body IS NULL) AS null_bodies,
       count(*) FILTER (WHERE Body = '') AS empty_bodies, avg(n) AS avg_chars, max(n)::BIGINT AS max_chars,
       (SELECT min(n) FROM cd WHERE cd.PostTypeId = l.PostTypeId AND c >= 0.99)::BIGINT AS p99_chars
FROM l GROUP BY l.PostTypeId""")


def body_length_by_type(reduced: DataFrame) -> DataFrame:
    """Body length in code points per post type: missing, empty, mean, max and 99th percentile."""
    lens = reduced.select("PostTypeId", "Body", F.length("Body").cast("bigint").alias("n"))
    stats = lens.groupBy("PostTypeId").agg(
        F.count(F.lit(1)).alias("posts"), F.count_if(F.col("Body").isNull()).alias("null_bodies"),
        F.count_if(F.col("Body") == "").alias("empty_bodies"), F.avg("n").alias("avg_chars"),
        F.max("n").alias("max_chars"))
    p99 = lower_quantile(lens.where(F.col("n").isNotNull()), ["PostTypeId"], "n", 0.99, "p99_chars")
    return stats.join(p99, "PostTypeId", "left").select(
        "PostTypeId", "posts", "null_bodies", "empty_bodies", "avg_chars", "max_chars",
        F.col("p99_chars").cast("bigint").alias("p99_chars"))


def body_plain_text(reduced: DataFrame) -> DataFrame:
    """Each body as plain text (tags stripped, entities decoded once, white space collapsed) with its word count."""
    plain = reduced.where(F.col("Body").isNotNull()).select("Id", plain_text(F.col("Body")).alias("plain"))
    return plain.select("Id", "plain", word_count(F.col("plain")).alias("words"))


LINK_HOST_COUNTS_SQL = with_reduced("""
, hrefs AS (SELECT rp.Id, x.v FROM rp, unnest(regexp_extract_all(rp.Body, 'href="([^"]*)"', 1)) AS x(v)),
hosts AS (
  SELECT Id, lower(regexp_extract(substr(v, strpos(v, '://') + 3), '^[^/:?#]*', 0)) AS host
  FROM hrefs WHERE strpos(v, '://') > 0
)
SELECT host, count(*) AS links, count(DISTINCT Id) AS posts FROM hosts WHERE host <> '' GROUP BY host""")


def link_host_counts(reduced: DataFrame) -> DataFrame:
    """Links and linking posts per web host of the bodies' ``href`` values."""
    hosts = reduced.select("Id", F.explode(link_hosts(F.col("Body"))).alias("host"))
    per_post = hosts.groupBy("host", "Id").agg(F.count(F.lit(1)).alias("n"))
    return per_post.groupBy("host").agg(F.sum("n").alias("links"), F.count(F.lit(1)).alias("posts"))


TITLE_TERM_FREQUENCY_SQL = with_reduced(r"""
, terms AS (
  SELECT DISTINCT q.Id, year(q.CreationDate) AS year, lower(x.t) AS term
  FROM q, unnest(regexp_extract_all(q.Title, '[\pL\pN]+', 0)) AS x(t) WHERE q.Title IS NOT NULL
),
counts AS (SELECT year, term, count(*) AS titles FROM terms GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT CAST(year AS INTEGER) AS year, term, titles,
       CAST(row_number() OVER (PARTITION BY year ORDER BY titles DESC, term) AS INTEGER) AS rank
FROM counts""")


def title_term_frequency(reduced: DataFrame, min_titles: int = 5) -> DataFrame:
    """Per creation year, the title words found in at least ``min_titles`` titles, ranked."""
    qs = questions(reduced).where(F.col("Title").isNotNull())
    terms = qs.select(F.year("CreationDate").alias("year"), F.explode(word_set(F.col("Title"))).alias("term"))
    counts = terms.groupBy("year", "term").agg(F.count(F.lit(1)).alias("titles")).where(
        F.col("titles") >= min_titles)
    w = Window.partitionBy("year").orderBy(F.col("titles").desc(), F.col("term"))
    return counts.select("year", "term", "titles", F.row_number().over(w).cast("int").alias("rank"))



def thread_documents(reduced: DataFrame) -> DataFrame:
    """One document per question, with its tag names and its answers: the accepted one first, then by score."""
    a = answers(reduced).select(F.col("ParentId").alias("question"), F.struct("Id", "Score", "Body").alias("answer"))
    qs = questions(reduced).select("Id", "Title", "Body", F.coalesce(token_names(F.col("Tags")), F.array()).alias("tags"), "AcceptedAnswerId")
    accepted = F.coalesce(F.col("answer.Id") == F.col("AcceptedAnswerId"), F.lit(False))
    ranked = F.struct((~accepted).alias("later"), F.col("answer.Score").isNull().alias("unscored"), (-F.col("answer.Score")).alias("order"),
                      F.col("answer.Id").alias("Id"), "answer.Score", accepted.alias("accepted"), "answer.Body")
    # Only answers of present questions are gathered; bodies of questions stay out of the grouping.
    lists = a.join(qs.select(F.col("Id").alias("question"), "AcceptedAnswerId"), "question").groupBy(F.col("question").alias("Id")).agg(
        F.transform(F.sort_array(F.collect_list(ranked)), lambda x: F.struct(x["Id"].alias("Id"), x["Score"].alias("Score"), x["accepted"].alias("accepted"), x["Body"].alias("Body"))).alias("answers"))
    return qs.drop("AcceptedAnswerId").join(lists, "Id", "left").withColumn("answers", F.coalesce("answers", F.array()))


# --------------------------------------------------------------------------- features

ANSWER_QUALITY_FEATURES_SQL = with_reduced("""
SELECT a.Id, a.ParentId, length(a.Body) AS chars, coalesce(contains(a.Body, '<code>'), false) AS has_code,
       coalesce(len(regexp_extract_all(a.Body, 'href="([^"]*)"', 1)), 0) AS links,
       CASE WHEN a.OwnerUserId IS NOT NULL THEN (SELECT count(*) FROM rp e WHERE e.PostTypeId = 2
         AND e.OwnerUserId = a.OwnerUserId AND e.CreationDate < a.CreationDate) END AS earlier_answers,
       CASE WHEN a.OwnerUserId IS NOT NULL THEN (SELECT count(*) FROM rp e WHERE e.PostTypeId = 1
         AND e.OwnerUserId = a.OwnerUserId AND e.CreationDate < a.CreationDate) END AS earlier_questions,
       (SELECT date_diff('microsecond', min(e.CreationDate), a.CreationDate) FROM rp e
        WHERE e.OwnerUserId = a.OwnerUserId) / 86400e6 AS author_days, a.Score AS score
FROM a""")


def answer_quality_features(reduced: DataFrame) -> DataFrame:
    """What is known of each answer when it is posted, with the score it came to have.

    Its length, code and links, and its author's earlier questions and answers and days since their first post. Posts of
    the same moment are not earlier. An author's posts are counted day by day, so that no task holds all of them.
    """
    owned = reduced.where(F.col("OwnerUserId").isNotNull())
    kinds = owned.select("OwnerUserId", "CreationDate", (F.col("PostTypeId") == ANSWER).cast("bigint").alias("earlier_answers"),
                         (F.col("PostTypeId") == QUESTION).cast("bigint").alias("earlier_questions"))
    earlier = earlier_totals(kinds, "OwnerUserId", F.to_date("CreationDate"), "CreationDate", ["earlier_answers", "earlier_questions"])
    began = owned.groupBy("OwnerUserId").agg(F.min("CreationDate").alias("began"))
    body = F.col("Body")
    features = answers(reduced).select(
        "Id", "ParentId", "OwnerUserId", "CreationDate", F.length(body).cast("bigint").alias("chars"),
        F.coalesce(F.contains(body, F.lit("<code>")), F.lit(False)).alias("has_code"),
        F.coalesce(F.size(F.regexp_extract_all(body, F.lit(HREF_PATTERN), 1)), F.lit(0)).cast("bigint").alias("links"), F.col("Score").alias("score"))
    days = seconds_between(F.col("began"), F.col("CreationDate")) / 86400
    return features.join(earlier, ["OwnerUserId", "CreationDate"], "left").join(began, "OwnerUserId", "left").select(
        "Id", "ParentId", "chars", "has_code", "links", "earlier_answers", "earlier_questions", days.alias("author_days"), "score")
