"""Articles that share readers, and what to suggest to each user."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.clickstream import LIKE_ARTICLE
from eventlens.operators.ranking import cumulative_rank, top_k_per_group
from eventlens.session import shared_root

#: Articles are dealt into so many sets; a task compares one of them with the others.
ARTICLE_SETS = 64


def article_likes(clicks: DataFrame, articles: DataFrame) -> DataFrame:
    """``(user_id, id)``: every user with every known article they liked, once."""
    likes = clicks.where((F.col("action") == LIKE_ARTICLE) & F.col("user_id").isNotNull()).select("user_id", F.col("object_id").alias("id"))
    return likes.distinct().join(articles.select("id").distinct(), "id", "left_semi").select("user_id", "id")


def related_articles(likes: DataFrame, k: int = 10, block: int = 20_000_000) -> DataFrame:
    """For every article, the ``k`` others whose readers overlap most with its own.

    ``likes`` holds distinct ``(user_id, id)``. Returns ``(id, rank, related_id, common_users, similarity)``, similarity being the shared part
    of all readers of both. Ties go to more common readers, then to the smaller id.

    Pairs of articles are far more than likes, so they never leave the task that counts them. Articles are numbered by readers, then id, and
    dealt into sets. A task gets one set with all that its readers liked, and passes on the best ``k`` of each article. Beyond
    ``block`` likes in all, what readers liked is cut into parts of about that size at most, each for a task of its own.
    """
    shared_root(likes.sparkSession)
    readers = likes.groupBy("id").agg(F.count(F.lit(1)).alias("readers"))
    ranked = cumulative_rank(readers, [F.col("readers").asc(), F.col("id").asc()], "readers")
    numbered = ranked.select("id", F.col("rank").cast("int").alias("n"), "readers").checkpoint()
    steps = sorted(numbered.groupBy("readers").agg(F.max("n"), F.count(F.lit(1))).collect())  # different counts of readers are few
    parts = max(1, -(-sum(count * articles for count, _, articles in steps) // block))

    own = likes.join(numbered.select("id", "n"), "id").select("user_id", "n").repartition("user_id")
    sets = own.groupBy("user_id", F.pmod("n", F.lit(ARTICLE_SETS)).alias("set")).agg(F.collect_list("n").alias("own"))
    liked = own.groupBy("user_id", F.pmod("n", F.lit(parts)).alias("part")).agg(F.collect_list("n").alias("liked"))
    units = sets.join(liked, "user_id").where(F.size(F.array_union("own", "liked")) > 1).select("set", "part", "own", "liked")
    count = _overlap_counter(np.array([last for _, last, _ in steps]), np.array([count for count, _, _ in steps]), k)
    found = units.groupBy("set", "part").applyInArrow(count, "of int, to int, common_users bigint, similarity double")
    best = top_k_per_group(found, ["of"], [F.col("similarity").desc(), F.col("common_users").desc(), F.col("to").asc()], k)
    named = lambda number, name: numbered.select(F.col("n").alias(number), F.col("id").alias(name))
    return best.join(named("of", "id"), "of").join(named("to", "related_id"), "to").select("id", "rank", "related_id", "common_users", "similarity")


def _overlap_counter(last: np.ndarray, readers: np.ndarray, k: int) -> Callable[[pa.Table], pa.Table]:
    """Finds the best ``k`` of every article in ``own`` among those ``liked`` by its readers (a row each).

    Articles up to number ``last[i]``, and after ``last[i - 1]``, have ``readers[i]`` readers.
    """

    def count(units: pa.Table) -> pa.Table:
        own, liked = (units[name].combine_chunks() for name in ("own", "liked"))
        articles, lists = own.flatten().to_numpy(), liked.flatten().to_numpy()
        ends = np.cumsum(liked.value_lengths().to_numpy())
        starts = ends - liked.value_lengths().to_numpy()
        by_article = np.argsort(articles, kind="stable")
        rows = np.repeat(np.arange(len(own)), own.value_lengths().to_numpy())[by_article]
        found = []
        numbers, firsts = np.unique(articles[by_article], return_index=True)
        for number, its_rows in zip(numbers, np.split(rows, firsts[1:])):
            others, common = np.unique(np.concatenate([lists[starts[row] : ends[row]] for row in its_rows]), return_counts=True)
            others, common = others[others != number], common[others != number]
            of_both = readers[np.searchsorted(last, number)] + readers[np.searchsorted(last, others)] - common
            similarity = common / of_both
            if len(others) > k:
                near = similarity >= np.partition(similarity, -k)[-k]
                others, common, similarity = others[near], common[near], similarity[near]
            best = np.lexsort((others, -common, -similarity))[:k]
            found.append((np.full(len(best), number), others[best], common[best], similarity[best]))
        return pa.table(dict(zip(("of", "to", "common_users", "similarity"), map(np.concatenate, zip(*found)))))

    return count


def user_suggestions(likes: DataFrame, related: DataFrame, k: int = 10) -> DataFrame:
    """For every user, the ``k`` articles most named by ``related`` for those they liked, without the latter.

    Returns ``(user_id, rank, id, support, similarity)``: how many of the user's articles name it, and the largest similarity among them.

    Every like travels to its user once, together with the articles related to the liked one.
    """
    lists = related.groupBy("id").agg(F.collect_list(F.struct(F.col("related_id").alias("id"), "similarity")).alias("related"))
    own = F.array(F.struct("id", F.lit(None).cast("double").alias("similarity")))
    named = likes.join(lists, "id").select("user_id", F.concat(own, "related").alias("named")).repartition("user_id")
    found = named.select("user_id", F.inline("named")).groupBy("user_id", "id")
    counted = found.agg(F.count("similarity").alias("support"), F.max("similarity").alias("similarity"), F.count(F.lit(1)).alias("rows"))
    new = counted.where(F.col("rows") == F.col("support"))
    best = top_k_per_group(new, ["user_id"], [F.col("support").desc(), F.col("similarity").desc(), F.col("id").asc()], k)
    return best.select("user_id", "rank", "id", "support", "similarity")
