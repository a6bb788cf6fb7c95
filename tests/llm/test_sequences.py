"""Runs of repeated words, exact copies and the tree of beginnings against brute force, on small made-up rows."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from eventlens.llm import copies, jobs, prefixes, runs, shared
from tests.llm import models

SCHEMA = "doc_id long, text string, id string, row string, digest string, print string"


def table(spark, texts, ids=None):
    """Documents with further columns whose names the operators use inside."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(k, text, "i", "r", "d", "p") for k, text in zip(ids, texts)], SCHEMA)


def test_runs_of_any_sequence():
    pick = random.Random(3)
    for _ in range(400):
        word = [pick.randint(1, pick.choice((1, 2, 3, 50))) for _ in range(pick.choice((0, 1, 2, 13, 40, 150, 400)))]
        if len(word) > 2 and pick.random() < 0.6:  # a stretch that repeats, perhaps with one flaw
            first = pick.randrange(len(word))
            period = pick.randint(1, max(1, (len(word) - first) // 2))
            word[first:] = [word[first + k % period] for k in range(len(word) - first)]
            word[pick.randrange(len(word))] = 1
        shortest = pick.choice((2, 12))
        assert [tuple(run) for run in runs.find_runs(np.array(word, dtype=np.int32), shortest).tolist()] == models.runs(word, shortest)


def test_repeated_words_are_taken_out(spark):
    menu = "home news about us "
    texts = [menu * 5 + "the end", "so " * 11, "so " * 12, None, "", " \n\t", "one", menu * 20_000, "a b c\x1cd e" * 9, "Ü é " * 8 + "x " * 13]
    found = {row.doc_id: row for row in runs.repeated_runs(table(spark, texts)).collect()}
    for k, text in enumerate(texts):
        if k != 7:
            assert [tuple(run) for run in found[k].runs] == models.runs([w for w in models.re.split("[\x20\x09-\x0d]+", text or "") if w])
    assert [found[k].collapsed for k in (0, 1, 2, 3, 4, 5, 6, 7)] == [menu + "the end", " ".join(["so"] * 11), "so", "", "", "", "one", menu.strip()]
    assert [tuple(run) for run in found[7].runs] == [(0, 80_000, 4)]
    assert runs.repeated_runs(table(spark, [])).count() == 0
    assert runs.repeated_runs(table(spark, ["a", None], [None, None])).count() == 2


def test_digests_of_runs(spark):
    row = jobs.periodic_documents(table(spark, ["x " + "a b " * 7 + "c " * 14])).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (2, 1, 14, 2, 7000)
    assert row.runs_sha256 == models.sha256("1,14,2\n15,14,1\n") and row.collapsed_sha256 == models.sha256("x a b c")


def test_filters_merge_without_loss():
    pick = np.random.default_rng(1)
    every = pick.integers(0, 1 << 64, 5000, dtype=np.uint64)
    parts = [pick.choice(every, size) for size in (1, 2, 700, 9000)] + [np.array([0, (1 << 64) - 1, 0], dtype=np.uint64)]
    packed = [copies.pack_filter(*np.unique(part, return_counts=True)) for part in parts]
    prints, counts = copies.merge_filters(packed)
    expected = np.unique(np.concatenate(parts), return_counts=True)
    assert np.array_equal(prints, expected[0]) and np.array_equal(counts, expected[1])


def test_exact_copies(spark):
    texts = ["Ab c", "aB C", "ab c ", "É", "é", None, "", "x" * 70_000, "X" * 70_000, "alone", "same", "same", "none", "none"]
    ids = [5, 3, 1, 7, 8, 9, 2, 10, 11, 12, 20, 20, None, None]
    found = copies.exact_groups(table(spark, texts, ids)).collect()
    groups: dict[str, list] = {}
    for own, text in zip(ids, texts):
        groups.setdefault(models.lowered(text), []).append(own)
    expected = [(own, max(g, key=lambda k: k or -1), len(g), hashlib.sha256(models.lowered(text).encode()).digest()) for own, text in zip(ids, texts) for g in [groups[models.lowered(text)]]]
    assert sorted(((r.doc_id, r.keep_id, r.group_size, bytes(r.digest)) for r in found), key=repr) == sorted(expected, key=repr)
    kept = [row for row in found if row.kept]
    assert len(kept) == len(groups) and all(row.doc_id == row.keep_id for row in kept)
    assert copies.exact_groups(table(spark, [])).count() == 0


def test_prefix_tree(spark):
    """Conversations that branch off others, some beyond their ends, with repeated turns and one that is long."""
    pick = random.Random(4)
    said = [("user", "hi"), ("assistant", "hello"), ("user", ""), ("", "why?")]
    stored = {c: [pick.choice(said[:2] if pick.random() < 0.8 else said) for _ in range(pick.choice((1, 2, 3, 6)))] for c in range(-1, 30)}
    stored[30] = [("user", "more")] * 300
    rows = [(c, k, *turn, 1, "n") for c, turns in stored.items() for k, turn in enumerate(turns)]
    rows = [tuple(v or None if name == "text" else v for name, v in zip(("", "", "", "text", "", ""), row)) for row in rows] + [(None, 1, "user", "lost", 1, "n")]
    pick.shuffle(rows)
    branches = {c: (pick.choice((c - c % 10, 99, None)), pick.randint(0, 5)) for c in range(0, 31, 2)} | {29: (30, 250)}
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int, node string").repartition(5)
    tree, ends = prefixes.prefix_tree(turns, spark.createDataFrame([(c, *b) for c, b in branches.items()] * 2, "conv long, base long, at long"))

    rebuilt = dict(stored)
    for c, (base, at) in branches.items():
        if base is not None:
            rebuilt[c] = stored.get(base, [])[:at] + stored[c][at:]
    listed = {}
    for row in ends.collect():
        listed.setdefault((row.depth, row.node), []).append(row.conv_id)
    found = [(r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_chars, sorted(listed.get((r.depth, r.node), []))) for r in tree.collect()]
    assert sorted(found, key=repr) == models.prefix_tree(rebuilt)
    empty = prefixes.prefix_tree(turns.limit(0), spark.createDataFrame([], "conv long, base long, at long"))
    assert [part.count() for part in empty] == [0, 0]


def test_digests_of_long_lists(spark):
    rows = [(1, k) for k in range(5000)] + [(2, 7), (3, 9), (3, 10), (-1, -5)]
    found = {row.key: row.sha256 for row in shared.listed_digests(spark.createDataFrame(rows, "key long, number long"), ["key"], "number").collect()}
    lists = {key: [n for k, n in rows if k == key] for key, _ in rows}
    assert found == {key: models.sha256(",".join(map(str, sorted(numbers)))) for key, numbers in lists.items()}
