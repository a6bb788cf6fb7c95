"""Brute-force versions of the corpus operators, in plain Python over small lists of rows.

They state what a result must be, one row or pair at a time, and share no code with the library.
"""

from __future__ import annotations

import hashlib
import math
import re

import xxhash

MASK = (1 << 64) - 1


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def fingerprint(text: str | None, width: int = 3) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
    if not words:
        return 0
    shingles = [" ".join(words[k : k + width]) for k in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(ids: list[int], linked) -> dict[int, int]:
    """The smallest id reachable from each id; ``linked`` decides on every pair of positions."""
    group = list(range(len(ids)))

    def root(k: int) -> int:
        while group[k] != k:
            k = group[k]
        return k

    for a in range(len(ids)):
        for b in range(a):
            if linked(a, b):
                group[root(a)] = root(b)
    least: dict[int, int] = {}
    for k, own in enumerate(ids):
        least[root(k)] = min(own, least.get(root(k), own))
    return {own: least[root(k)] for k, own in enumerate(ids)}


def secret_spans(text: str | None) -> list[tuple[int, int, int, str]]:
    """(start, rank of the kind, end, kind) of every secret, sorted."""
    text, found = text or "", []
    rules = (
        ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8),
        ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
        ("hex", re.compile(r"[0-9a-f]+"), 0, 32),
    )
    for rank, (kind, pattern, group, least) in enumerate(rules):
        found += [(m.start(), rank, m.end(), kind) for m in pattern.finditer(text) if len(m[group]) >= least]
    return sorted(found)


def overlap(text: str | None, items: list[tuple[str, str]], window: int = 10) -> tuple[int, int, list[str]]:
    """Number of words, words inside a window of any item, and the items found, sorted."""
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(t))
    words, hit, found = split(text), set(), set()
    for item_id, item in items:
        own = split(item)
        size = min(window, len(own))
        wanted = {tuple(own[k : k + size]) for k in range(len(own) - size + 1)} if own else set()
        for k in range(len(words) - size + 1 if wanted else 0):
            if tuple(words[k : k + size]) in wanted:
                hit.update(range(k, k + size))
                found.add(str(item_id))
    return len(words), len(hit), sorted(found)


def cosine(a: list[float] | None, b: list[float] | None) -> float:
    """Cosine in double precision; -1 where either vector is missing, zero or not finite, or the lengths differ."""
    if not a or not b or len(a) != len(b) or any(x is None or not math.isfinite(x) for x in (*a, *b)):
        return -1.0
    sizes = math.sqrt(math.fsum(x * x for x in a)) * math.sqrt(math.fsum(x * x for x in b))
    return math.fsum(x * y for x, y in zip(a, b)) / sizes if sizes else -1.0


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def runs(words: list[str], shortest: int = 12) -> list[tuple[int, int, int]]:
    """(start, length, smallest period) of every run, by start and period."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end - start + period >= max(shortest, 2 * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda run: (run[0], run[2]))


def prefix_tree(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """(smallest conversation, depth, its parent's, conversations, children, leaves, characters saved, conversations that end here) of every beginning."""
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    found = []
    for begin, convs in members.items():
        under = [other for other in members if other[: len(begin)] == begin]
        found.append(
            (
                *(min(convs), len(begin), min(members[begin[:-1]]) if begin else None, len(convs)),
                sum(len(other) == len(begin) + 1 for other in under),
                sum(not any(longer[:-1] == other for longer in members if longer) for other in under),
                sum((len(members[other]) - 1) * len(other[-1][1]) for other in under if other),
                sorted(conv for conv in convs if len(conversations[conv]) == len(begin)),
            )
        )
    return sorted(found, key=repr)
