"""Clickstream and article-catalogue jobs: likes, retention, activity and load checks.

The standard report day is 2017-04-01 (UTC); retention looks at the seven following days and the
retention curve at the 28 following days. Identifiers are text compared exactly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import clickstream as cs
from eventlens.operators import loads
from eventlens.operators import quality as q
from eventlens.operators.loads import ARTICLE_LIMITS, ARTICLE_REQUIRED, CLICK_LIMITS, CLICK_REQUIRED, ID_LIMIT
from eventlens.operators.returns import return_prediction as returns
from eventlens.operators.suggestions import article_likes
from eventlens.operators.suggestions import related_articles as related
from eventlens.operators.suggestions import user_suggestions as suggestions
from eventlens.session import run_folder, use_utc
from eventlens.sources.lasting import LastingTables
from eventlens.sources.schemas import ARTICLES, CLICKSTREAM
from eventlens.sources.tables import read_table

REPORT_DAY = dt.date(2017, 4, 1)
RETENTION_DAYS = 7
CURVE_DAYS = 28
TOP_K = 10


def _clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "clickstream")


def _articles(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "articles")


def like_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likes per article id (NULL being one group) on the report day; exact copies count once."""
    return cs.like_counts(_clicks(spark, data_dir), REPORT_DAY)


def top_liked_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most-liked like groups of the report day, then matched to distinct (id, title) pairs."""
    return cs.top_liked_articles(_clicks(spark, data_dir), _articles(spark, data_dir), REPORT_DAY, TOP_K)


def retention_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined (install row, activity row) pairs for installers of the report day over the next seven days."""
    return cs.retention_pairs(_clicks(spark, data_dir), REPORT_DAY, RETENTION_DAYS)


def retained_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct installers of the report day active at least once in the next seven days."""
    return cs.retained_users(_clicks(spark, data_dir), REPORT_DAY, RETENTION_DAYS)


def cohort_activity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (install, later event) pair of the report day's installers over the next seven days."""
    return cs.cohort_activity_pairs(_clicks(spark, data_dir), REPORT_DAY, RETENTION_DAYS)


def daily_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Installers, retained users and joined pairs for every install day."""
    return cs.daily_retention(_clicks(spark, data_dir), RETENTION_DAYS)


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort members of the report day active on each of the next 28 days, and their share."""
    return cs.retention_curve(_clicks(spark, data_dir), REPORT_DAY, CURVE_DAYS).orderBy("day_offset")


def daily_top_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most-liked known articles of every day."""
    return cs.daily_top_articles(_clicks(spark, data_dir), _articles(spark, data_dir), TOP_K).orderBy("day", "rank")


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null users and distinct rows per UTC day."""
    return cs.daily_active_users(_clicks(spark, data_dir))


def hourly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active users and events per UTC hour."""
    return cs.hourly_active_users(_clicks(spark, data_dir))


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct users per UTC day."""
    return cs.approx_daily_active_users(_clicks(spark, data_dir))


def approx_retained_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retained installers of the report day estimated from per-day user sketches."""
    return cs.approx_retained_users(_clicks(spark, data_dir), REPORT_DAY, RETENTION_DAYS)


def install_to_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's new users, how many like an article within seven days, and the median time until they do."""
    return cs.install_to_like(_clicks(spark, data_dir), RETENTION_DAYS)


def user_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, kept, regained and lost users of every week."""
    return cs.user_growth(_clicks(spark, data_dir))


def return_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely the new users of the third week after the report day are to return within a week, judged by their first day."""
    first, last = REPORT_DAY + dt.timedelta(days=15), REPORT_DAY + dt.timedelta(days=21)
    return returns(_clicks(spark, data_dir), first, last, RETENTION_DAYS)


def related_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every article, the ten others that share most of its readers."""
    return related(article_likes(_clicks(spark, data_dir), _articles(spark, data_dir)), TOP_K)


def user_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten articles for every user, from what readers of their liked articles also liked."""
    likes = article_likes(_clicks(spark, data_dir), _articles(spark, data_dir))
    return suggestions(likes, related(likes, TOP_K), TOP_K)


# ---------------------------------------------------------------- constraint checks

def clickstream_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows missing user_id, ts or action."""
    return q.null_violations(_clicks(spark, data_dir), CLICK_REQUIRED)


def clickstream_length_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose user_id or object_id exceeds 32 characters once trailing spaces are cut."""
    return q.length_violations(_clicks(spark, data_dir), CLICK_LIMITS)


def clickstream_action_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per action value outside FIRST_INSTALL, LIKE_ARTICLE and LOG_IN."""
    return q.enum_violations(_clicks(spark, data_dir), "action", cs.ACTIONS)


def clickstream_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user_id, ts) keys held by several rows, with row and distinct-version counts."""
    return q.key_conflicts(_clicks(spark, data_dir), ["user_id", "ts"]).select("user_id", "ts", "rows", "versions")


def clickstream_article_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referenced article ids missing from the catalogue, with row counts."""
    return q.reference_violations(_clicks(spark, data_dir), "object_id", _articles(spark, data_dir), "id")


def articles_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article ids exported more than once, with row and distinct-version counts."""
    return q.key_conflicts(_articles(spark, data_dir), ["id"]).select("id", "rows", "versions")


def clickstream_rules(clicks: DataFrame, articles: DataFrame) -> DataFrame:
    """Violation counts of the five clickstream rules."""
    rows = q.row_rule_counts(clicks, {
        "not_null": q.any_null(CLICK_REQUIRED),
        "max_length": q.too_long(CLICK_LIMITS),
        "enum": q.not_in_enum("action", cs.ACTIONS),
    })
    return q.rule_counts(rows, {
        "unique": q.sum_of(q.key_conflicts(clicks, ["user_id", "ts"]), "rows"),
        "foreign_key": q.sum_of(q.reference_violations(clicks, "object_id", articles, "id"), "rows"),
    })


def article_rules(articles: DataFrame) -> DataFrame:
    """Violation counts of the three article rules."""
    rows = q.row_rule_counts(articles, {"not_null": q.any_null(ARTICLE_REQUIRED), "max_length": q.too_long(ARTICLE_LIMITS)})
    return q.rule_counts(rows, {"unique": q.sum_of(q.key_conflicts(articles, ["id"]), "rows")})


def clickstream_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the batch against all five rules; append it by event date only if all pass."""
    clicks, articles = _clicks(spark, data_dir), _articles(spark, data_dir)
    rules = clickstream_rules(clicks, articles).cache()
    # Rebalanced on the partition column so each event date gets a few well-sized files.
    batch = clicks.withColumn("event_date", cs.utc_day(F.col("ts"))).hint("rebalance", "event_date")
    q.load_if_clean(batch, rules, run_folder(spark, "clickstream"), ["event_date"])
    return rules


def _fit(col: str, n: int):
    # Excess characters are only trailing spaces once the checks pass; cut them to the limit.
    return F.when(F.char_length(F.col(col)) > n, F.substring(F.col(col), 1, n)).otherwise(F.col(col)).alias(col)


def articles_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the export against its rules; write it (trailing spaces cut to 32) only if all pass."""
    articles = _articles(spark, data_dir)
    rules = article_rules(articles).cache()
    fitted = articles.select(_fit("id", ID_LIMIT), _fit("title", ID_LIMIT), "created_at", "updated_at")
    q.load_if_clean(fitted, rules, run_folder(spark, "articles"))
    return rules


def clickstream_append(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Add the valid events to the lasting table in ``target`` (a fresh folder without it); return the table."""
    tables = LastingTables(spark, target or run_folder(spark, "clickstream"))
    loads.append_events(_clicks(spark, data_dir), _articles(spark, data_dir), tables)
    return tables.read("events", CLICKSTREAM)


def articles_merge(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merge the export into the lasting catalogue in ``target`` (a fresh folder without it); return the catalogue."""
    tables = LastingTables(spark, target or run_folder(spark, "articles"))
    loads.merge_articles(_articles(spark, data_dir), tables)
    return tables.read("articles", ARTICLES)


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)
# Each statement computes the same result as the job of the same name, over views named after the
# tables. Tests run them with DuckDB and compare.

_DISTINCT_EVENTS = "SELECT DISTINCT user_id, ts, action, object_id FROM clickstream"
_UTC_DAY = "CAST(timezone('UTC', ts) AS DATE)"

LIKE_COUNTS_SQL = f"""
SELECT object_id, count(*)::BIGINT AS like_received
FROM ({_DISTINCT_EVENTS}
      WHERE action = 'LIKE_ARTICLE'
        AND ts >= TIMESTAMPTZ '2017-04-01 00:00:00+00' AND ts < TIMESTAMPTZ '2017-04-02 00:00:00+00')
GROUP BY object_id
"""

TOP_LIKED_ARTICLES_SQL = f"""
WITH likes AS ({LIKE_COUNTS_SQL}),
top AS (SELECT * FROM likes ORDER BY like_received DESC, object_id ASC NULLS LAST LIMIT 10)
SELECT DISTINCT a.title, a.id, t.like_received
FROM top t JOIN articles a ON a.id = t.object_id
"""

_INSTALLS = f"""{_DISTINCT_EVENTS}
WHERE action = 'FIRST_INSTALL' AND user_id IS NOT NULL
  AND ts >= TIMESTAMPTZ '2017-04-01 00:00:00+00' AND ts < TIMESTAMPTZ '2017-04-02 00:00:00+00'"""
_ACTIVITY = f"""{_DISTINCT_EVENTS}
WHERE user_id IS NOT NULL
  AND ts >= TIMESTAMPTZ '2017-04-02 00:00:00+00' AND ts < TIMESTAMPTZ '2017-04-09 00:00:00+00'"""

RETENTION_PAIRS_SQL = f"""
SELECT count(*)::BIGINT AS retention_pairs
FROM ({_INSTALLS}) i JOIN ({_ACTIVITY}) a ON a.user_id = i.user_id
"""

RETAINED_USERS_SQL = f"""
SELECT count(DISTINCT i.user_id)::BIGINT AS retained_users
FROM ({_INSTALLS}) i JOIN ({_ACTIVITY}) a ON a.user_id = i.user_id
"""

COHORT_ACTIVITY_PAIRS_SQL = f"""
SELECT i.user_id, i.ts AS install_ts, a.ts AS activity_ts, a.action AS activity_action
FROM ({_INSTALLS}) i JOIN ({_ACTIVITY}) a ON a.user_id = i.user_id
"""

DAILY_RETENTION_SQL = f"""
WITH e AS (SELECT *, {_UTC_DAY} AS day FROM ({_DISTINCT_EVENTS} WHERE user_id IS NOT NULL)),
i AS (SELECT * FROM e WHERE action = 'FIRST_INSTALL'),
n AS (SELECT day AS install_day, count(DISTINCT user_id) AS installers FROM i GROUP BY day),
p AS (SELECT i.day AS install_day, i.user_id
      FROM i JOIN e a ON a.user_id = i.user_id AND a.day BETWEEN i.day + 1 AND i.day + 7)
SELECT n.install_day, n.installers::BIGINT AS installers,
       count(DISTINCT p.user_id)::BIGINT AS retained_users, count(p.user_id)::BIGINT AS retention_pairs
FROM n LEFT JOIN p ON p.install_day = n.install_day
GROUP BY n.install_day, n.installers
"""

RETENTION_CURVE_SQL = f"""
WITH c AS (SELECT DISTINCT user_id FROM ({_INSTALLS})),
v AS (SELECT DISTINCT user_id, date_diff('day', DATE '2017-04-01', {_UTC_DAY}) AS d
      FROM clickstream WHERE user_id IN (SELECT user_id FROM c)),
o AS (SELECT CAST(range AS INTEGER) AS day_offset FROM range(1, 29))
SELECT o.day_offset, count(v.user_id)::BIGINT AS users,
       CASE WHEN (SELECT count(*) FROM c) > 0 THEN count(v.user_id) / (SELECT count(*) FROM c) END AS share
FROM o LEFT JOIN v ON v.d = o.day_offset
GROUP BY o.day_offset
"""

DAILY_TOP_ARTICLES_SQL = f"""
WITH l AS ({_DISTINCT_EVENTS} WHERE action = 'LIKE_ARTICLE'),
k AS (SELECT {_UTC_DAY} AS day, object_id AS id, count(*) AS like_received FROM l
      WHERE object_id IN (SELECT id FROM articles) GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY like_received DESC, id ASC) AS rank FROM k)
SELECT day, CAST(rank AS INTEGER) AS rank, id, like_received::BIGINT AS like_received FROM r WHERE rank <= 10
"""

DAILY_ACTIVE_USERS_SQL = f"""
SELECT {_UTC_DAY} AS day, count(DISTINCT user_id)::BIGINT AS users, count(*)::BIGINT AS events
FROM ({_DISTINCT_EVENTS}) GROUP BY 1
"""

CLICKSTREAM_NULL_CHECK_SQL = """
SELECT user_id, ts, action, object_id FROM clickstream
WHERE user_id IS NULL OR ts IS NULL OR action IS NULL
"""

CLICKSTREAM_LENGTH_CHECK_SQL = """
SELECT user_id, ts, action, object_id FROM clickstream
WHERE coalesce(length(rtrim(user_id, ' ')) > 32, false) OR coalesce(length(rtrim(object_id, ' ')) > 32, false)
"""

CLICKSTREAM_ACTION_CHECK_SQL = """
SELECT action, count(*)::BIGINT AS rows FROM clickstream
WHERE action IS NOT NULL AND action NOT IN ('FIRST_INSTALL', 'LIKE_ARTICLE', 'LOG_IN')
GROUP BY action
"""

CLICKSTREAM_KEY_CHECK_SQL = """
WITH r AS (SELECT user_id, ts, count(*) AS rows FROM clickstream
           WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY user_id, ts HAVING count(*) > 1),
v AS (SELECT user_id, ts, count(*) AS versions
      FROM (SELECT DISTINCT user_id, ts, action, object_id FROM clickstream
            WHERE user_id IS NOT NULL AND ts IS NOT NULL)
      GROUP BY user_id, ts)
SELECT r.user_id, r.ts, r.rows::BIGINT AS rows, v.versions::BIGINT AS versions
FROM r JOIN v ON v.user_id = r.user_id AND v.ts = r.ts
"""

CLICKSTREAM_ARTICLE_CHECK_SQL = """
SELECT object_id, count(*)::BIGINT AS rows FROM clickstream
WHERE object_id IS NOT NULL AND object_id NOT IN (SELECT id FROM articles WHERE id IS NOT NULL)
GROUP BY object_id
"""

ARTICLES_KEY_CHECK_SQL = """
WITH r AS (SELECT id, count(*) AS rows FROM articles WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1),
v AS (SELECT id, count(*) AS versions
      FROM (SELECT DISTINCT id, title, created_at, updated_at FROM articles WHERE id IS NOT NULL) GROUP BY id)
SELECT r.id, r.rows::BIGINT AS rows, v.versions::BIGINT AS versions FROM r JOIN v ON v.id = r.id
"""

CLICKSTREAM_LOAD_SQL = f"""
SELECT 'not_null' AS rule, count(*)::BIGINT AS violations FROM ({CLICKSTREAM_NULL_CHECK_SQL})
UNION ALL SELECT 'max_length', count(*)::BIGINT FROM ({CLICKSTREAM_LENGTH_CHECK_SQL})
UNION ALL SELECT 'enum', coalesce(sum(rows), 0)::BIGINT FROM ({CLICKSTREAM_ACTION_CHECK_SQL})
UNION ALL SELECT 'unique', coalesce(sum(rows), 0)::BIGINT FROM ({CLICKSTREAM_KEY_CHECK_SQL})
UNION ALL SELECT 'foreign_key', coalesce(sum(rows), 0)::BIGINT FROM ({CLICKSTREAM_ARTICLE_CHECK_SQL})
"""

ARTICLES_LOAD_SQL = f"""
SELECT 'not_null' AS rule, count(*)::BIGINT AS violations FROM articles
  WHERE id IS NULL OR title IS NULL OR created_at IS NULL
UNION ALL SELECT 'max_length', count(*)::BIGINT FROM articles
  WHERE coalesce(length(rtrim(id, ' ')) > 32, false) OR coalesce(length(rtrim(title, ' ')) > 32, false)
UNION ALL SELECT 'unique', coalesce(sum(rows), 0)::BIGINT FROM ({ARTICLES_KEY_CHECK_SQL})
"""

HOURLY_ACTIVE_USERS_SQL = f"""
SELECT to_timestamp(CAST((epoch_us(ts) // 3600000000) * 3600 AS DOUBLE)) AS hour,
       count(DISTINCT user_id)::BIGINT AS users, count(*)::BIGINT AS events
FROM ({_DISTINCT_EVENTS}) GROUP BY 1
"""

INSTALL_TO_LIKE_SQL = f"""
WITH e AS (SELECT * FROM clickstream WHERE user_id IS NOT NULL),
i AS (SELECT user_id, min(ts) AS installed FROM e WHERE action = 'FIRST_INSTALL' GROUP BY user_id),
f AS (SELECT i.user_id, i.installed, min(ts) AS liked
      FROM i LEFT JOIN e ON e.user_id = i.user_id AND action = 'LIKE_ARTICLE' AND ts >= installed
        AND {_UTC_DAY} <= CAST(timezone('UTC', installed) AS DATE) + 7
      GROUP BY i.user_id, i.installed)
SELECT CAST(timezone('UTC', installed) AS DATE) AS install_day, count(*)::BIGINT AS installers, count(liked)::BIGINT AS liked,
       median(epoch_us(liked) - epoch_us(installed)) / 1000000 AS median_seconds
FROM f GROUP BY 1
"""

USER_GROWTH_SQL = """
WITH w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', timezone('UTC', ts)) AS DATE) AS week FROM clickstream WHERE user_id IS NOT NULL),
k AS (SELECT CAST(unnest(generate_series((SELECT min(week) FROM w), (SELECT max(week) FROM w), INTERVAL 7 DAY)) AS DATE) AS week),
s AS (SELECT user_id, week, week - lag(week) OVER u AS gap, lead(week) OVER u - week AS next FROM w WINDOW u AS (PARTITION BY user_id ORDER BY week))
SELECT k.week AS week_start, count(user_id)::BIGINT AS active_users, count(user_id) FILTER (gap IS NULL)::BIGINT AS new_users,
       count(*) FILTER (gap = 7)::BIGINT AS kept_users, count(*) FILTER (gap > 7)::BIGINT AS regained_users,
       (SELECT count(*) FROM s l WHERE l.week = k.week - 7 AND coalesce(l.next, 0) <> 7)::BIGINT AS lost_users
FROM k LEFT JOIN s ON s.week = k.week GROUP BY k.week
"""

_LIKES = """SELECT DISTINCT user_id, object_id AS id FROM clickstream
WHERE action = 'LIKE_ARTICLE' AND user_id IS NOT NULL AND object_id IN (SELECT id FROM articles)"""

RELATED_ARTICLES_SQL = f"""
WITH l AS ({_LIKES}), n AS (SELECT id, count(*) AS readers FROM l GROUP BY id),
p AS (SELECT a.id, b.id AS related_id, count(*)::BIGINT AS common_users FROM l a JOIN l b ON a.user_id = b.user_id AND a.id <> b.id GROUP BY 1, 2),
s AS (SELECT p.*, common_users / (x.readers + y.readers - common_users) AS similarity
      FROM p JOIN n x ON x.id = p.id JOIN n y ON y.id = p.related_id),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY similarity DESC, common_users DESC, related_id) AS rank FROM s)
SELECT id, CAST(rank AS INTEGER) AS rank, related_id, common_users, similarity FROM r WHERE rank <= 10
"""

USER_SUGGESTIONS_SQL = f"""
WITH l AS ({_LIKES}), related AS ({RELATED_ARTICLES_SQL}),
c AS (SELECT user_id, related_id AS id, count(*)::BIGINT AS support, max(similarity) AS similarity FROM l JOIN related USING (id) GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY support DESC, similarity DESC, id) AS rank
      FROM c WHERE (user_id, id) NOT IN (SELECT (user_id, id) FROM l))
SELECT user_id, CAST(rank AS INTEGER) AS rank, id, support, similarity FROM r WHERE rank <= 10
"""


def _cut_sql(name: str) -> str:
    return f"CASE WHEN length({name}) > 32 THEN substring({name}, 1, 32) || rtrim(substring({name}, 33), ' ') ELSE {name} END AS {name}"


CLICKSTREAM_APPEND_SQL = f"""
WITH r AS (SELECT DISTINCT {_cut_sql("user_id")}, ts, action, {_cut_sql("object_id")} FROM clickstream)
SELECT user_id, ts, action, object_id FROM r
WHERE user_id IS NOT NULL AND ts IS NOT NULL AND action IN ('FIRST_INSTALL', 'LIKE_ARTICLE', 'LOG_IN')
  AND length(user_id) <= 32 AND coalesce(length(object_id), 0) <= 32
  AND (object_id IS NULL OR object_id IN (SELECT id FROM articles WHERE id IS NOT NULL))
QUALIFY count(*) OVER (PARTITION BY user_id, ts) = 1
"""

ARTICLES_MERGE_SQL = f"""
WITH r AS (SELECT DISTINCT {_cut_sql("id")}, {_cut_sql("title")}, created_at, updated_at FROM articles)
SELECT id, title, created_at, updated_at FROM r
WHERE created_at IS NOT NULL AND length(id) <= 32 AND length(title) <= 32
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, created_at DESC, title) = 1
"""
