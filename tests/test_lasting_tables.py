"""Lasting tables: loads in any order and again, foldings, and runs that stop halfway. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.functions.timecols import UTC
from eventlens.operators import loads, suggestions
from eventlens.operators import votes as v
from eventlens.sources.lasting import LastingTables
from eventlens.sources.schemas import ARTICLES, CLICKSTREAM, VOTE_MESSAGES, VOTES
from eventlens.sources.tables import read_table
from eventlens.streaming import vote_stream
from tests.conftest import rows_of


def at(day, second=0):
    return dt.datetime(2020, 3, day, 12, 0, second, tzinfo=UTC)


def fresh(spark) -> LastingTables:
    return LastingTables(spark, tempfile.mkdtemp(prefix="lasting-"))


def set_aside(tables: LastingTables) -> list[tuple]:
    """The quarantine of events."""
    return rows_of(tables.read("quarantine", T.StructType([*CLICKSTREAM.fields, loads.RULES])))


def test_events_are_added_once(spark):
    catalogue = spark.createDataFrame([("a", "A", at(1), None)], ARTICLES)
    events = [
        ("u1", at(1), "LOG_IN", None), ("u1", at(1), "LOG_IN", None), ("u2" + " " * 40, at(1), "LIKE_ARTICLE", "a"),
        ("u3", at(2), "LOG_IN", None), ("u3", at(2), "FIRST_INSTALL", None), ("u3", at(2), "SHARE", None),
        ("u4", at(2), "LOG_IN", None), ("u4", at(2), "login", None),
        (None, at(3), "LOG_IN", None), ("u" * 33, at(3), "LOG_IN", "b"), ("u5", at(3), "LIKE_ARTICLE", "b"),
    ]
    stored = [("u1", at(1), "LOG_IN", None), ("u2" + " " * 30, at(1), "LIKE_ARTICLE", "a"), ("u4", at(2), "LOG_IN", None)]
    expected = rows_of(spark.createDataFrame(stored, CLICKSTREAM))
    read = lambda tables: rows_of(tables.read("events", CLICKSTREAM))

    whole, by_day = fresh(spark), fresh(spark)
    for _ in range(2):
        loads.append_events(spark.createDataFrame(events, CLICKSTREAM), catalogue, whole)
        assert read(whole) == expected
    for day in (3, 1, 2, 1):
        loads.append_events(spark.createDataFrame([e for e in events if e[1].day == day], CLICKSTREAM), catalogue, by_day)
    assert read(by_day) == expected
    aside = set_aside(whole)
    assert aside == set_aside(by_day)
    assert sorted(rules for *_, rules in aside) == sorted(
        [("unique",), ("unique",), ("enum",), ("enum",), ("not_null",), ("max_length", "foreign_key"), ("foreign_key",)]
    )

    number = whole.newest().number
    loads.append_events(spark.createDataFrame([("u4", at(2), "FIRST_INSTALL", None)], CLICKSTREAM), catalogue, whole)
    assert read(whole) == expected and ("stored",) in [rules for *_, rules in set_aside(whole)]
    loads.append_events(spark.createDataFrame(events, CLICKSTREAM), catalogue, whole)
    assert whole.newest().number == number + 1


def test_the_newest_version_stays_in_any_order(spark):
    versions = [
        ("1", "old", at(1), None), ("1", "newer", at(1), at(2)), ("1", "newest", at(1), at(3)), ("1", "also newest", at(1), at(3)),
        ("01", "other", at(1), None), ("2", "x" * 33, at(1), at(9)), ("2", "fits" + " " * 40, at(1), None), ("3", None, at(1), None), ("4", "no date", None, None),
    ]
    expected = rows_of(spark.createDataFrame([("1", "also newest", at(1), at(3)), ("01", "other", at(1), None), ("2", "fits" + " " * 28, at(1), None)], ARTICLES))
    for pieces in ([versions], [[row] for row in versions], [versions[5:], versions[:5], versions]):
        tables = fresh(spark)
        for piece in pieces:
            loads.merge_articles(spark.createDataFrame(piece, ARTICLES), tables)
        assert rows_of(tables.read("articles", ARTICLES)) == expected
        number = tables.newest().number
        loads.merge_articles(spark.createDataFrame(versions, ARTICLES), tables)
        assert tables.newest().number == number


def messages(spark, votes, first=0):
    body = '{{"candidate": "{}", "vote_time": "2020-02-{:02d} 12:00:{:02d}", "kiosk_id": 3}}'
    rows = [(first + k, f"m{k}", body.format(*vote), at(1), 1) for k, vote in enumerate(votes)]
    return spark.createDataFrame(rows, VOTE_MESSAGES)


def test_foldings_keep_every_vote(spark):
    """Small batches on two dates, one of them late, with votes sent again after a folding and a folding that stops halfway."""
    tables = vote_stream.VoteTables(tempfile.mkdtemp(prefix="folding-"))
    vote_stream.stage_votes(spark.createDataFrame([(7, "1", dt.datetime(2020, 2, 1, 12, 0, 59, tzinfo=UTC), 3)], VOTES), tables)
    writer = vote_stream.FirstArrivalWriter(tables)
    batches = [[("2", 1 + k % 2, k), ("3", 1, 59)] for k in range(7)]
    for k, votes in enumerate(batches):
        writer(messages(spark, votes, 10 * k), k)
        assert vote_stream.kept_votes(spark, tables).count() == k + 2
    store = tables.open(spark)
    assert max(len(entries) for entries in store.newest().tables["votes"].values()) < 5

    before = rows_of(vote_stream.kept_votes(spark, tables))
    stopped = vote_stream.FirstArrivalWriter(tables)
    stopped._store = tables.open(spark)
    stopped._store.publish = lambda listing: (_ for _ in ()).throw(RuntimeError("stopped"))
    with pytest.raises(RuntimeError, match="stopped"):
        stopped.fold(everything=True)
    assert rows_of(vote_stream.kept_votes(spark, tables)) == before

    writer.fold(everything=True)
    writer(messages(spark, [vote for votes in batches for vote in votes]), 7)
    writer(messages(spark, [("1", 1, 40)]), 6)  # a batch delivered again adds nothing
    assert rows_of(vote_stream.kept_votes(spark, tables)) == before
    assert sorted(row[0] for row in before) == list(range(7, 15))
    assert {part: len(entries) for part, entries in store.newest().tables["votes"].items()} == {"2020-02-01": 1, "2020-02-02": 1}
    totals = {row.candidate: row.votes for row in vote_stream.running_totals(spark, tables, with_stored=True).collect()}
    assert totals == {"1": 1, "2": 7}


def test_files_depend_on_rows_not_on_batches(spark, sf0001):
    few, many = (rows_of(vote_stream.vote_compaction(spark, sf0001, batches)) for batches in (2, 5))
    assert few == many
    assert sum(votes for _, votes, _ in few) == vote_stream.vote_ingest(spark, sf0001).count()


def test_a_stop_while_staging_does_not_block_the_next_run(spark, sf0001, monkeypatch):
    target = tempfile.mkdtemp(prefix="staging-")
    with monkeypatch.context() as patch:
        patch.setattr(LastingTables, "publish", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            vote_stream.vote_ingest(spark, sf0001, target)
    assert vote_stream.vote_ingest(spark, sf0001, target).count() > read_table(spark, sf0001, "votes").count()


def test_bodies_with_odd_tails_and_zeros(spark):
    good = '{"candidate": 0, "vote_time": "2020-02-01 12:00:00", "kiosk_id": 3}'
    bodies = [good, good + ',"end of body"] junk', good.replace("0,", "-0,", 1), good.replace("0,", '1, "more": {"candidate": -0},', 1), good + "]", f"[{good}]"]
    rows = spark.createDataFrame([(k, f"m{k}", body, at(1), 1) for k, body in enumerate(bodies)], VOTE_MESSAGES)
    assert [(row.seq, row.candidate) for row in v.decoded_votes(rows).orderBy("seq").collect()] == [(0, "0"), (3, "1")]


def test_related_articles_with_a_reader_of_everything(spark):
    """One user likes every article, so all pairs have a common reader; small blocks deal that user's pairs to many tasks."""
    likes = [("bot", f"a{k:02d}") for k in range(40)] + [(f"u{u}", f"a{(u * k) % 40:02d}") for u in range(1, 12) for k in range(5)]
    likes = sorted(set(likes))
    readers: dict[str, set] = {}
    for user, article in likes:
        readers.setdefault(article, set()).add(user)
    expected = []
    for own, mine in readers.items():
        scored = [(-len(mine & its) / len(mine | its), -len(mine & its), other) for other, its in readers.items() if other != own and mine & its]
        expected += [(own, rank, other, -common, round(-alike, 9)) for rank, (alike, common, other) in enumerate(sorted(scored)[:10], 1)]
    frame = spark.createDataFrame(likes, "user_id string, id string")
    assert rows_of(suggestions.related_articles(frame, 10, block=4)) == sorted(expected, key=repr)


def test_a_split_like_the_whole_is_no_bias(spark):
    votes = [(c, k) for k in (1, 2) for c in "1122233"] + [("1", 3)] * 4 + [("9", 4)]
    names = spark.createDataFrame([("1", "a"), ("2", "b"), ("3", "c")], "candidate string, name string")
    frame = lambda rows: spark.createDataFrame(rows, "candidate string, kiosk_id int")
    found = {row.kiosk_id: (row.votes, row.deviation) for row in v.kiosk_bias(frame(votes), names).collect()}
    assert {k: n for k, (n, _) in found.items()} == {1: 7, 2: 7, 3: 4}
    swapped = {row.kiosk_id: row.deviation for row in v.kiosk_bias(frame([({"1": "3", "3": "1"}.get(c, c), k) for c, k in votes]), names).collect()}
    assert swapped == pytest.approx({k: off for k, (_, off) in found.items()})
    alike = v.kiosk_bias(frame([vote for vote in votes if vote[1] < 3]), names)
    assert alike.agg(F.max("deviation")).first()[0] == pytest.approx(0, abs=1e-12)
