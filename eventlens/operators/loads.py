"""Loads into lasting tables, row by row: valid rows go in, the others to a quarantine with the rules they break.

Loading the same rows again changes nothing. What is stored already is compared on the dates of the new rows only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.functions.timecols import utc_day_expr
from eventlens.operators import quality as q
from eventlens.operators.clickstream import ACTIONS, EVENT_COLUMNS
from eventlens.session import shared_root
from eventlens.sources.lasting import LastingTables, Listing
from eventlens.sources.schemas import ARTICLES, CLICKSTREAM

ID_LIMIT = 32
CLICK_REQUIRED = ["user_id", "ts", "action"]
CLICK_LIMITS = {"user_id": ID_LIMIT, "object_id": ID_LIMIT}
ARTICLE_REQUIRED = ["id", "title", "created_at"]
ARTICLE_LIMITS = {"id": ID_LIMIT, "title": ID_LIMIT}
ROWS_PER_FILE = 10_000_000

RULES = T.StructField("rules", T.ArrayType(T.StringType()))


def fitted(rows: DataFrame, limits: dict[str, int]) -> DataFrame:
    """``rows`` without the trailing spaces that stand beyond each column's limit, as a database stores such text."""
    cut = lambda name, most: F.concat(F.substring(name, 1, most), F.rtrim(F.substring(F.col(name), F.lit(most + 1), F.char_length(name))))
    return rows.withColumns({name: F.when(F.char_length(name) > most, cut(name, most)).otherwise(F.col(name)) for name, most in limits.items()})


def broken_rules(rules: dict[str, Column]) -> Column:
    """The names of the rules whose condition holds."""
    return F.filter(F.array(*(F.when(broken, F.lit(name)) for name, broken in rules.items())), lambda rule: rule.isNotNull()).alias("rules")


def _set_aside(rows: DataFrame, schema: T.StructType, tables: LastingTables, listing: Listing) -> Listing:
    """Enter ``rows`` (with ``rules``) in the quarantine, but for those that lie there already."""
    schema = T.StructType([*schema.fields, RULES])
    key = F.sha2(F.to_json(F.struct(*schema.fieldNames())), 256)
    known = tables.read("quarantine", schema, listing=listing).select(key.alias("_key"))
    new = rows.select(*schema.fieldNames()).withColumn("_key", key).join(known, "_key", "left_anti").drop("_key")
    return tables.add(listing, "quarantine", new)


def _folders(listing: Listing) -> int:
    return sum(len(entries) for parts in listing.tables.values() for entries in parts.values())


def append_events(clicks: DataFrame, articles: DataFrame, tables: LastingTables) -> None:
    """Add valid events to the table ``events``, which holds one row per ``(user_id, ts)``.

    Copies count once. Rules: required values, lengths, known actions and known articles. Of different valid rows with one key none is
    right for sure, so all are set aside (``unique``); so is a row whose key is stored with other content (``stored``).
    """
    shared_root(clicks.sparkSession)
    # Rows without an article get keys of their own that match none: nulls would all meet in one task.
    wanted = F.coalesce("object_id", F.concat(F.lit("\0"), F.xxhash64("user_id", "ts").cast("string")))
    known = articles.select(F.col("id").alias("_wanted"), F.lit(True).alias("_known")).where("_wanted is not null").distinct()
    rows = fitted(clicks.select(*EVENT_COLUMNS), CLICK_LIMITS).distinct().withColumn("_wanted", wanted).join(known, "_wanted", "left")
    rules = {
        "not_null": q.any_null(CLICK_REQUIRED),
        "max_length": q.too_long(CLICK_LIMITS),
        "enum": q.not_in_enum("action", ACTIONS),
        "foreign_key": F.col("object_id").isNotNull() & F.col("_known").isNull(),
    }
    checked = rows.select(*EVENT_COLUMNS, broken_rules(rules)).checkpoint()
    valid = checked.where(F.size("rules") == 0).drop("rules")

    listing = tables.newest()
    before = _folders(listing)
    days = [row[0] for row in valid.select(utc_day_expr(F.col("ts")).cast("string")).distinct().collect()]  # one row a day
    stored = tables.read("events", CLICKSTREAM, days, listing)
    stored = stored.select("user_id", "ts", F.struct("action", "object_id").alias("_stored"))
    versions = F.count(F.lit(1)).over(Window.partitionBy("user_id", "ts"))
    compared = valid.withColumn("_versions", versions).join(stored, ["user_id", "ts"], "left")
    same = F.col("_stored").eqNullSafe(F.struct("action", "object_id"))
    late = {"stored": F.col("_stored").isNotNull(), "unique": F.col("_stored").isNull() & (F.col("_versions") > 1)}
    compared = compared.where(~same).select(*EVENT_COLUMNS, broken_rules(late)).checkpoint()

    listing = _set_aside(checked.where(F.size("rules") > 0).union(compared.where(F.size("rules") > 0)), CLICKSTREAM, tables, listing)
    listing = tables.add(listing, "events", compared.where(F.size("rules") == 0).drop("rules"), utc_day_expr(F.col("ts")), ["user_id", "ts"])
    if _folders(listing) > before:
        tables.publish(listing)
        tables.fold("events", CLICKSTREAM, ["user_id", "ts"], ROWS_PER_FILE)


def merge_articles(articles: DataFrame, tables: LastingTables) -> None:
    """Bring the catalogue ``articles`` up to date: one row per id, its newest valid version.

    The newest has the latest ``updated_at`` (null is oldest), then the latest ``created_at``, then the first title by code point. So the order
    in which exports arrive does not matter. The catalogue is rewritten only if a version in it changes.
    """
    shared_root(articles.sparkSession)
    rules = {"not_null": q.any_null(ARTICLE_REQUIRED), "max_length": q.too_long(ARTICLE_LIMITS)}
    checked = fitted(articles.select(*ARTICLES.fieldNames()), ARTICLE_LIMITS).distinct().withColumn("rules", broken_rules(rules)).checkpoint()
    listing = tables.newest()
    before = _folders(listing)
    listing = _set_aside(checked.where(F.size("rules") > 0), ARTICLES, tables, listing)

    stored = tables.read("articles", ARTICLES, listing=listing)
    late_first = lambda name: (-F.unix_micros(name)).alias(f"_{name}")
    version = F.struct(F.col("updated_at").isNull().alias("_never"), late_first("updated_at"), late_first("created_at"), "title", "created_at", "updated_at")
    both = stored.withColumn("_new", F.lit(0)).union(checked.where(F.size("rules") == 0).drop("rules").withColumn("_new", F.lit(1)))
    newest = both.groupBy("id").agg(F.min(version).alias("v"), F.min(F.when(F.col("_new") == 0, version)).alias("old")).checkpoint()
    changed = not newest.where(~F.col("v").eqNullSafe(F.col("old"))).isEmpty()
    if changed:
        listing = tables.add(listing, "articles", newest.select("id", "v.title", "v.created_at", "v.updated_at"), order=["id"], replace=True)
    if changed or _folders(listing) > before:
        tables.publish(listing)
