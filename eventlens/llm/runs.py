"""Stretches of words that repeat with a period: loops of a generator, pasted lists, menus printed over and over."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A difference cover: every number from 0 to 30 is the difference of two of these, modulo 31.
COVER, SPAN = np.array([1, 5, 11, 24, 25, 27]), 31
#: For each difference d, the member of the cover from which d more leads to another member.
MEET = np.array([next(m for m in COVER if (m + d) % SPAN in COVER) for d in range(SPAN)])
PLACE = np.full(SPAN, -1)
PLACE[COVER] = np.arange(COVER.size)
#: Pairs of positions compared at a time, which bounds memory for very long texts.
CHUNK = 1 << 17
FOUND = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


class Extensions:
    """How far the suffixes at any two positions of ``word`` (positive numbers) agree, in constant time each.

    Only suffixes at positions of the difference cover are sorted. Any two positions reach such positions together within ``SPAN``
    words; up to there words are compared, and from there the smallest common prefix between the two in the sorted order is
    the answer. It is looked up in a table of minima over stretches of 1, 2, 4 and so on. The samples are
    sorted when two positions first agree that far, which they never do in most texts.
    """

    def __init__(self, word: np.ndarray):
        self.size = word.size
        self.blocks = word.size // SPAN + 2
        self.word = np.zeros((self.blocks + 2) * SPAN, dtype=np.int32)
        self.word[: word.size] = word
        self.ahead = np.lib.stride_tricks.sliding_window_view(self.word, SPAN)

    @cached_property
    def _samples(self) -> tuple[np.ndarray, list[np.ndarray]]:
        """Each sample's rank among the sorted suffixes, and the minima of the neighbours' common prefixes."""
        at = COVER[:, None] + SPAN * np.arange(self.blocks)
        content = self.ahead[at].astype(">u4")
        _, rank = np.unique(content.reshape(-1, SPAN).view(f"V{4 * SPAN}").ravel(), return_inverse=True)
        ranks = [rank.reshape(at.shape)]
        while 1 << len(ranks) - 1 < self.blocks:  # ranks by 1, 2, 4, ... blocks
            later = np.zeros_like(ranks[-1])
            step = 1 << len(ranks) - 1
            later[:, :-step] = ranks[-1][:, step:]
            _, rank = np.unique(ranks[-1] * (later.max() + 1) + later, return_inverse=True)
            ranks.append(rank.reshape(at.shape))
            if rank.max() + 1 >= (at < self.size).sum() + 1:
                break
        real = np.flatnonzero(at.ravel() < self.size)
        order = real[np.argsort(ranks[-1].ravel()[real], kind="stable")]
        place = np.zeros(at.size, dtype=np.int64)
        place[order] = np.arange(order.size)

        row, a, b = order // self.blocks, order[:-1] % self.blocks, order[1:] % self.blocks
        common = np.zeros(max(order.size - 1, 0), dtype=np.int64)
        for k in reversed(range(len(ranks))):
            inside = (a < self.blocks) & (b < self.blocks)
            same = inside & (ranks[k][row[:-1], np.minimum(a, self.blocks - 1)] == ranks[k][row[1:], np.minimum(b, self.blocks - 1)])
            common += same * (SPAN << k)
            a, b = a + (same << k), b + (same << k)
        common += self._compared(at.ravel()[order[:-1]] + common, at.ravel()[order[1:]] + common)
        minima = [common]
        while 2 << len(minima) - 1 <= common.size:
            half = 1 << len(minima) - 1
            minima.append(np.minimum(minima[-1][:-half], minima[-1][half:]))
        return place.reshape(at.shape), minima

    def _compared(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many of the next ``SPAN`` words agree."""
        found = np.empty(a.size, dtype=np.int64)
        for k in range(0, a.size, CHUNK):
            differ = self.ahead[a[k : k + CHUNK]] != self.ahead[b[k : k + CHUNK]]
            found[k : k + CHUNK] = np.where(differ.any(axis=1), differ.argmax(axis=1), SPAN)
        return found

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The number of words from ``a`` on that equal those from ``b`` on, for each pair of positions with ``a`` < ``b``."""
        found = self._compared(a, b)
        (far,) = np.nonzero(found == SPAN)
        if far.size:
            place, minima = self._samples
            a, b = a[far], b[far]
            ahead = (MEET[(b - a) % SPAN] - a) % SPAN
            a, b = a + ahead, b + ahead
            i, j = place[PLACE[a % SPAN], a // SPAN], place[PLACE[b % SPAN], b // SPAN]
            i, j = np.minimum(i, j), np.maximum(i, j)
            level = np.frexp((j - i).astype(np.float64))[1] - 1
            common = np.empty(far.size, dtype=np.int64)
            for k in np.unique(level):
                mine = level == k
                common[mine] = np.minimum(minima[k][i[mine]], minima[k][j[mine] - (1 << k)])
            found[far] = ahead + common
        return found


def find_runs(word: np.ndarray, shortest: int) -> np.ndarray:
    """All runs of ``word`` (positive numbers) as rows of start, length and period, by start and period.

    A run of period p and at least twice that length holds two neighbouring multiples of p. So for every period only its multiples
    are looked at: where the words there agree, the two positions are extended in both directions.
    """
    n = word.size
    ahead, back = Extensions(word), Extensions(word[::-1])
    periods = np.arange(1, n // 2 + 1)
    pairs = (n - 1) // periods  # multiples of the period that have another one after them
    ends, first = np.concatenate(([0], np.cumsum(pairs))), 0
    stretches, smallest = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    while first < periods.size:
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + 8 * CHUNK, "right")) - 1)
        many = pairs[first:last]
        period = np.repeat(periods[first:last], many)
        a = (np.arange(period.size) - np.repeat(ends[first:last] - ends[first], many)) * period
        same = np.flatnonzero(word[a] == word[a + period])
        a, period = a[same], period[same]
        after, before = ahead(a, a + period), back(n - a - period, n - a)
        run = np.flatnonzero((after + before >= period) & (after + before + period >= shortest))
        stretch = (a[run] - before[run]) * (n + 1) + after[run] + before[run] + period[run]
        # Multiples of a run's smallest period fit the same stretch. Periods ascend, so the first one is kept.
        stretches, kept = np.unique(np.concatenate((stretches, stretch)), return_index=True)
        smallest = np.concatenate((smallest, period[run]))[kept]
        first = last
    runs = np.stack([stretches // (n + 1), stretches % (n + 1), smallest], axis=1)
    return runs[np.lexsort((smallest, runs[:, 0]))]


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by spaces, without those that any run repeats from its first period."""
    depth = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
    if not len(runs):
        return b" ".join(words)
    return b" ".join([words[k] for k in np.flatnonzero(np.cumsum(depth[:-1]) == 0)])


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shortest: int = 12) -> DataFrame:
    """Find every run of repeated words in every text, and take the repeats out.

    A run is a stretch of words in which words one period apart are equal. It lasts two of its smallest periods and ``shortest`` words at
    least, and can't be extended. Returns, per row of ``docs``: the id, ``runs`` (start and length in words, period; by start, then
    period) and ``collapsed``, the words that stay when each run keeps its first period only, joined by spaces. Words are runs without
    ASCII white space. A null text counts as empty; texts without words have no runs and collapse to nothing. Other columns are not
    used; an empty table gives an empty result. A text is read whole by one task, in memory proportional to its length.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, sizes, texts = [np.empty((0, 3), dtype=np.int64)], [0], []
            for text in batch.column(1):
                words = (text.as_py() or b"").split()
                numbers: dict[bytes, int] = {}
                word = np.fromiter((numbers.setdefault(w, len(numbers) + 1) for w in words), dtype=np.int32, count=len(words))
                rows.append(find_runs(word, shortest) if len(numbers) < len(words) else rows[0])
                sizes.append(len(rows[-1]))
                texts.append(collapse(words, rows[-1]))
            parts = [pa.array(column) for column in np.concatenate(rows).T]
            runs = pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), pa.StructArray.from_arrays(parts, ["start", "length", "period"]))
            yield pa.RecordBatch.from_arrays([batch.column(0), runs, pa.array(texts, pa.binary()).cast(pa.string())], ["id", "runs", "collapsed"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(found, f"id {rows.schema['id'].dataType.simpleString()}, {FOUND}").withColumnRenamed("id", id_col)
