"""Clickstream operators: likes, top articles, retention and activity.

Client retries produce rows identical in all four columns; such copies count once, so each job
filters first and then removes exact copies of the (few) rows it keeps. Days are UTC calendar days.
Every per-user or per-article join runs on pre-aggregated rows (one per user or per article and day),
so a hot account or a viral article never concentrates raw events in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.timecols import bucket_start, day_at_offset, day_start, ts_literal
from eventlens.operators.ranking import cumulative_rank, top_k, top_k_per_group

FIRST_INSTALL = "FIRST_INSTALL"
LIKE_ARTICLE = "LIKE_ARTICLE"
LOG_IN = "LOG_IN"
ACTIONS = (FIRST_INSTALL, LIKE_ARTICLE, LOG_IN)
EVENT_COLUMNS = ["user_id", "ts", "action", "object_id"]

# Large enough HyperLogLog sketches that set arithmetic on cohorts stays within a few percent.
SKETCH_LG_K = 21


def utc_day(ts: Column) -> Column:
    return day_at_offset(ts, 0)


def on_days(ts: Column, first: dt.date, last: dt.date) -> Column:
    """``ts`` falls on a UTC day from ``first`` to ``last``, both in full (pushed down as a range)."""
    return (ts >= ts_literal(day_start(first))) & (ts < ts_literal(day_start(last + dt.timedelta(days=1))))


def distinct_events(df: DataFrame) -> DataFrame:
    """Exact copies count once."""
    return df.select(*EVENT_COLUMNS).distinct()


def likes_on(clicks: DataFrame, day: dt.date) -> DataFrame:
    return distinct_events(clicks.where((F.col("action") == LIKE_ARTICLE) & on_days(F.col("ts"), day, day)))


def like_counts(clicks: DataFrame, day: dt.date) -> DataFrame:
    """``(object_id, like_received)`` for likes on ``day``; NULL ids form one group."""
    return likes_on(clicks, day).groupBy("object_id").agg(F.count(F.lit(1)).alias("like_received"))


def top_liked_articles(clicks: DataFrame, articles: DataFrame, day: dt.date, k: int = 10) -> DataFrame:
    """Top ``k`` like groups of ``day`` (limit first), then matched to distinct ``(id, title)`` pairs.

    The k groups are joined to the catalogue before pairs are de-duplicated, so only matched rows are
    de-duplicated, not the catalogue.
    """
    order = [F.col("like_received").desc(), F.col("object_id").asc_nulls_last()]
    top = top_k(like_counts(clicks, day), order, k, rank_col=None)
    matched = top.join(articles.select("id", "title"), top["object_id"] == articles["id"], "inner")
    return matched.select("title", "id", "like_received").dropDuplicates(["id", "title"])


def installs_on(clicks: DataFrame, day: dt.date) -> DataFrame:
    return distinct_events(
        clicks.where(
            (F.col("action") == FIRST_INSTALL) & F.col("user_id").isNotNull() & on_days(F.col("ts"), day, day)
        )
    )


def activity_between(clicks: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    return distinct_events(clicks.where(F.col("user_id").isNotNull() & on_days(F.col("ts"), first, last)))


def _per_user(df: DataFrame, alias: str) -> DataFrame:
    return df.groupBy("user_id").agg(F.count(F.lit(1)).alias(alias))


def retention_join(clicks: DataFrame, day: dt.date, days: int = 7) -> DataFrame:
    """``(user_id, installs, events)`` for installers of ``day`` active on the ``days`` days after."""
    first, last = day + dt.timedelta(days=1), day + dt.timedelta(days=days)
    installs = _per_user(installs_on(clicks, day), "installs")
    events = _per_user(activity_between(clicks, first, last), "events")
    return installs.join(events, "user_id", "inner")


def retention_pairs(clicks: DataFrame, day: dt.date, days: int = 7) -> DataFrame:
    """Number of (install row, activity row) pairs with the same user: sum of products per user."""
    joined = retention_join(clicks, day, days)
    return joined.agg(
        F.coalesce(F.sum(F.col("installs") * F.col("events")), F.lit(0)).cast("bigint").alias("retention_pairs")
    )


def retained_users(clicks: DataFrame, day: dt.date, days: int = 7) -> DataFrame:
    """Distinct installers of ``day`` with at least one row on the ``days`` days after."""
    return retention_join(clicks, day, days).agg(F.count(F.lit(1)).alias("retained_users"))


def cohort_activity_pairs(clicks: DataFrame, day: dt.date, days: int = 7) -> DataFrame:
    """Every (install row, activity row) pair with the same user; adaptive skew-join splits hot users."""
    first, last = day + dt.timedelta(days=1), day + dt.timedelta(days=days)
    installs = installs_on(clicks, day).select("user_id", F.col("ts").alias("install_ts"))
    events = activity_between(clicks, first, last).select(
        "user_id", F.col("ts").alias("activity_ts"), F.col("action").alias("activity_action")
    )
    return installs.join(events, "user_id", "inner").select(
        "user_id", "install_ts", "activity_ts", "activity_action"
    )


def daily_retention(clicks: DataFrame, days: int = 7) -> DataFrame:
    """Installers, retained users and pairs for every install day.

    Rows are reduced to counts per user and day; a user's days are then put in order, and each install day sums up the events of the
    ``days`` days after it. The table is read once, and the rows of a user that meet in one task are at most the days of the table.
    """
    events = distinct_events(clicks.where(F.col("user_id").isNotNull())).withColumn("install_day", utc_day(F.col("ts")))
    per_day = events.groupBy("user_id", "install_day").agg(
        F.count_if(F.col("action") == FIRST_INSTALL).alias("installs"), F.count(F.lit(1)).alias("events")
    )
    after = Window.partitionBy("user_id").orderBy(F.unix_date("install_day")).rangeBetween(1, days)
    pairs = F.col("installs") * F.coalesce(F.sum("events").over(after), F.lit(0))
    installs = per_day.withColumn("pairs", pairs).where(F.col("installs") > 0)
    return installs.groupBy("install_day").agg(
        F.count(F.lit(1)).alias("installers"), F.count_if(F.col("pairs") > 0).alias("retained_users"), F.sum("pairs").alias("retention_pairs")
    )


def retention_curve(clicks: DataFrame, day: dt.date, horizon: int = 28) -> DataFrame:
    """Cohort members of ``day`` active on each of the next ``horizon`` days, and their share.

    Offset 0 counts the cohort itself (every installer has a row on the install day), which gives the
    denominator without a separate scalar join.
    """
    spark = clicks.sparkSession
    cohort = clicks.where(
        (F.col("action") == FIRST_INSTALL) & F.col("user_id").isNotNull() & on_days(F.col("ts"), day, day)
    ).select("user_id").distinct()
    last = day + dt.timedelta(days=horizon)
    visits = (
        clicks.where(F.col("user_id").isNotNull() & on_days(F.col("ts"), day, last))
        .select("user_id", F.datediff(utc_day(F.col("ts")), F.lit(day)).alias("day_offset"))
        .distinct()
        .join(cohort, "user_id", "left_semi")
    )
    counts = visits.groupBy("day_offset").agg(F.count(F.lit(1)).alias("users"))
    offsets = spark.range(0, horizon + 1).select(F.col("id").cast("int").alias("day_offset"))
    filled = offsets.join(counts, "day_offset", "left").select(
        "day_offset", F.coalesce("users", F.lit(0)).cast("bigint").alias("users")
    )
    size = F.max(F.when(F.col("day_offset") == 0, F.col("users"))).over(Window.partitionBy())
    return (
        filled.withColumn("_cohort", size)
        .where(F.col("day_offset") >= 1)
        .select(
            "day_offset",
            "users",
            F.when(F.col("_cohort") > 0, F.col("users") / F.col("_cohort")).alias("share"),
        )
    )


def daily_top_articles(clicks: DataFrame, articles: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` known articles by likes for every UTC day; counts are made before the catalogue join."""
    likes = distinct_events(clicks.where(F.col("action") == LIKE_ARTICLE)).withColumn("day", utc_day(F.col("ts")))
    counts = likes.groupBy("day", F.col("object_id").alias("id")).agg(F.count(F.lit(1)).alias("like_received"))
    known = counts.join(articles.select("id").distinct(), "id", "left_semi")
    ranked = top_k_per_group(known, ["day"], [F.col("like_received").desc(), F.col("id").asc()], k)
    return ranked.select("day", "rank", "id", "like_received")


def daily_active_users(clicks: DataFrame) -> DataFrame:
    """Distinct non-null users and distinct rows per UTC day."""
    events = distinct_events(clicks).withColumn("day", utc_day(F.col("ts")))
    per_user = events.groupBy("day", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("day").agg(
        F.count("user_id").alias("users"), F.sum("n").cast("bigint").alias("events")
    )


def approx_daily_active_users(clicks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct users per UTC day (one sketch per day and task)."""
    return clicks.groupBy(utc_day(F.col("ts")).alias("day")).agg(
        F.approx_count_distinct("user_id", rsd).alias("users")
    )


def daily_user_sketches(clicks: DataFrame, action: str | None = None) -> DataFrame:
    """``(day, sketch)``: a mergeable HyperLogLog sketch of the users active each UTC day.

    With ``action`` only rows of that action count. These per-day summaries can be stored and merged
    for any range of days without rescanning events.
    """
    rows = clicks.where(F.col("user_id").isNotNull())
    if action is not None:
        rows = rows.where(F.col("action") == action)
    return rows.groupBy(utc_day(F.col("ts")).alias("day")).agg(
        F.hll_sketch_agg("user_id", SKETCH_LG_K).alias("sketch")
    )


def approx_retained_users(clicks: DataFrame, day: dt.date, days: int = 7) -> DataFrame:
    """Estimate of retained installers from per-day sketches: |I| + |A| - |I union A|, floored at 0."""
    first, last = day + dt.timedelta(days=1), day + dt.timedelta(days=days)
    window = clicks.where(on_days(F.col("ts"), day, last))
    installs = daily_user_sketches(window, FIRST_INSTALL).where(F.col("day") == F.lit(day))
    active = daily_user_sketches(window).where(F.col("day").between(F.lit(first), F.lit(last)))
    merged = installs.select(F.col("sketch").alias("_i"), F.lit(None).cast("binary").alias("_a")).unionByName(
        active.select(F.lit(None).cast("binary").alias("_i"), F.col("sketch").alias("_a"))
    )
    both = merged.agg(
        F.hll_union_agg("_i", True).alias("_i"),
        F.hll_union_agg("_a", True).alias("_a"),
    )
    i_est = F.coalesce(F.hll_sketch_estimate("_i"), F.lit(0))
    a_est = F.coalesce(F.hll_sketch_estimate("_a"), F.lit(0))
    u_est = F.coalesce(
        F.hll_sketch_estimate(F.hll_union("_i", "_a", True)), F.greatest(i_est, a_est)
    )
    estimate = F.least(F.greatest(i_est + a_est - u_est, F.lit(0)), i_est)
    return both.select(estimate.cast("bigint").alias("retained_users"))


def hourly_active_users(clicks: DataFrame) -> DataFrame:
    """Distinct non-null users and distinct rows per UTC hour (hour start as a timestamp)."""
    events = distinct_events(clicks).withColumn("hour", bucket_start(F.col("ts"), 60))
    per_user = events.groupBy("hour", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("hour").agg(F.count("user_id").alias("users"), F.sum("n").cast("bigint").alias("events"))


def install_to_like(clicks: DataFrame, days: int = 7) -> DataFrame:
    """``(install_day, installers, liked, median_seconds)``: each day's new users, those who like an article by the end of the
    ``days``-th day after, and the median time to the first like.

    A user's first install counts. The exact median comes from the users' places in one order over all days, so a day with very many
    installs is sorted by many tasks.
    """
    known = clicks.where(F.col("user_id").isNotNull())
    installs = known.where(F.col("action") == FIRST_INSTALL).groupBy("user_id").agg(F.min("ts").alias("installed"))
    likes = known.where(F.col("action") == LIKE_ARTICLE).select("user_id", "ts")
    in_time = (F.col("ts") >= F.col("installed")) & (utc_day(F.col("ts")) <= F.date_add(utc_day(F.col("installed")), days))
    first = likes.join(installs, "user_id").where(in_time).groupBy("user_id").agg((F.unix_micros(F.min("ts")) - F.unix_micros(F.min("installed"))).alias("micros"))
    users = installs.join(first, "user_id", "left").select("user_id", utc_day(F.col("installed")).alias("install_day"), "micros")
    per_day = users.groupBy("install_day").agg(F.count(F.lit(1)).alias("installers"), F.count("micros").alias("liked"))

    order = [F.col(name).asc() for name in ("install_day", "micros", "user_id")]
    placed = cumulative_rank(users.where("micros is not null"), order, "micros").select("install_day", "micros", "rank")
    starts = placed.groupBy("install_day").agg(F.min("rank").alias("start"), F.count(F.lit(1)).alias("many"))
    twice = 2 * (F.col("rank") - F.col("start")) - F.col("many") + 1  # -1 and 1 for the two middle ones, 0 for a single one
    middle = placed.join(starts, "install_day").where(F.abs(twice) <= 1).groupBy("install_day").agg((F.avg("micros") / 1_000_000).alias("median_seconds"))
    return per_day.join(middle, "install_day", "left").select("install_day", "installers", "liked", "median_seconds")


def user_growth(clicks: DataFrame) -> DataFrame:
    """``(week_start, active_users, new_users, kept_users, regained_users, lost_users)`` for every week from the first to the last with users.

    Users are reduced to one row per week first; a user active last in some week is lost in the next one, if that week is listed.
    """
    week = F.date_sub(utc_day(F.col("ts")), F.weekday(utc_day(F.col("ts")))).alias("week_start")
    weeks = clicks.where(F.col("user_id").isNotNull()).select("user_id", week).distinct()
    own = Window.partitionBy("user_id").orderBy("week_start")
    gap = F.datediff("week_start", F.lag("week_start").over(own))
    stays = F.datediff(F.lead("week_start").over(own), "week_start") == 7
    seen = weeks.select("week_start", gap.alias("gap"), F.coalesce(stays, F.lit(False)).alias("stays"))
    counts = seen.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.count_if(F.col("gap").isNull()).alias("new_users"),
        F.count_if(F.col("gap") == 7).alias("kept_users"),
        F.count_if(F.col("gap") > 7).alias("regained_users"),
        F.count_if(~F.col("stays")).alias("left"),
    )
    last = counts.agg(F.min("week_start").alias("a"), F.max("week_start").alias("b")).where("a is not null")
    calendar = last.select(F.explode(F.sequence("a", "b", F.expr("interval 7 days"))).alias("week_start"))
    lost = counts.select(F.date_add("week_start", 7).alias("week_start"), F.col("left").alias("lost_users"))
    return calendar.join(counts.drop("left"), "week_start", "left").join(lost, "week_start", "left").na.fill(0)
