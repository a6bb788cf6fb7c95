"""Benchmark passages in training documents, found by searching suffix arrays of the documents."""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.llm.shared import create, opened, saved
from eventlens.session import run_folder

#: Maps the bytes of a UTF-8 text to lower-case words: digits, letters and all non-ASCII characters stay, the
#: rest become spaces.
WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
#: Bytes of document text in one suffix array, and of item text in one block.
SHARD, BLOCK = 16_000_000, 4_000_000

FOUND = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("n_hit", T.LongType()),
        T.StructField("longest", T.LongType()),
        T.StructField("spans", T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))),
        T.StructField("items", T.ArrayType(T.StringType())),
    ]
)


class Items:
    """The words of a block of benchmark items, numbered from 1, and every suffix that starts a window."""

    def __init__(self, names: list[str], texts: list[bytes], window: int):
        self.names, self.vocabulary = names, {}
        words, starts, needed, ends, owners = [], [], [], [], []
        for item, text in enumerate(texts):
            found = text.translate(WORDS).split()
            width = min(window, len(found))
            for start in range(len(found) - width + 1 if found else 0):
                starts.append(len(words) + start)
                needed.append(width)
                ends.append(len(words) + len(found))
                owners.append(item)
            words += [self.vocabulary.setdefault(word, len(self.vocabulary) + 1) for word in found]
        self.words = np.array([*words, 0], dtype=np.int64)
        self.starts, self.needed, self.ends, self.owners = (np.array(x, dtype=np.int64) for x in (starts, needed, ends, owners))
        self.shortest = int(self.needed.min()) if starts else 0
        self.longest = int((self.ends - self.starts).max()) if starts else 0


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Positions of all words but 0, ordered by the ``depth`` words or more that start there.

    Ranks by one word are doubled into ranks by two, four and so on. ``words`` must end with a 0.
    """
    at = np.flatnonzero(words)
    rank, reach = words, 1
    while at.size:
        after = np.zeros(at.size, dtype=np.int64)
        inside = at + reach < words.size
        after[inside] = rank[at[inside] + reach]
        values, order = np.unique(rank[at] * (int(rank.max()) + 1) + after, return_inverse=True)
        rank, reach = np.zeros(words.size, dtype=np.int64), 2 * reach
        rank[at] = order + 1
        if values.size == at.size or reach >= depth:
            break
    return at[np.argsort(rank[at], kind="stable")]


def search(documents: list[list[int]], items: Items) -> tuple[np.ndarray, np.ndarray, list[set[int]]]:
    """Find the items' windows in one shard of documents, given as lists of word numbers (0: in no item).

    Returns, over the documents' words laid end to end with a 0 behind each document, which are part of a
    window; the longest passage of an item found in each document; and the items found in each.
    """
    lengths = np.array([len(words) + 1 for words in documents], dtype=np.int64)
    words = np.zeros(int(lengths.sum()), dtype=np.int64)
    firsts = np.cumsum(lengths) - lengths
    for first, found in zip(firsts.tolist(), documents):
        words[first : first + len(found)] = found
    borders, longest = np.zeros(words.size + 1, dtype=np.int64), np.zeros(len(documents), dtype=np.int64)
    owners: list[set[int]] = [set() for _ in documents]
    gaps = np.flatnonzero(np.concatenate(([0], words, [0])) == 0)
    runs = np.diff(gaps) - 1  # a window holds known words only, so shorter runs of them can't hold one
    kept = np.where(np.repeat(runs, runs + 1)[: words.size] >= max(items.shortest, 1), words, 0)
    order = suffix_array(kept, items.longest)
    if not order.size or not items.starts.size:
        return borders[:-1] > 0, longest, owners

    padded = np.concatenate([kept, np.zeros(items.longest + 1, dtype=np.int64)])
    suffix, low, high = np.arange(items.starts.size), np.zeros(items.starts.size, dtype=np.int64), np.full(items.starts.size, order.size)
    depth = 0
    while suffix.size:
        target = items.words[items.starts[suffix] + depth]
        low, high = _bound(padded, order, low, high, depth, target), _bound(padded, order, low, high, depth, target + 1)
        depth += 1
        matched = low < high
        suffix, low, high = suffix[matched], low[matched], high[matched]
        whole = items.needed[suffix] <= depth
        if whole.any():
            places, _ = _expand(low[whole], high[whole])
            longest[np.searchsorted(firsts, order[places], side="right") - 1] = depth
        exact = items.needed[suffix] == depth
        if exact.any():
            places, ranges = _expand(low[exact], high[exact])
            at = order[places]
            borders[at] += 1
            borders[at + depth] -= 1
            found = np.unique(np.stack([np.searchsorted(firsts, at, side="right") - 1, ranges]), axis=1)
            sharing = {}
            for start, owner in zip(low[exact].tolist(), items.owners[suffix[exact]].tolist()):
                sharing.setdefault(start, set()).add(owner)
            for document, start in found.T.tolist():
                owners[document] |= sharing[start]
        more = items.starts[suffix] + depth < items.ends[suffix]
        suffix, low, high = suffix[more], low[more], high[more]
    return np.cumsum(borders)[:-1] > 0, longest, owners


def _bound(words, order, low, high, depth, target) -> np.ndarray:
    """Binary search, for all suffixes at once: the first place in [low, high) whose word at ``depth`` is >= ``target``."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) // 2
        less = open_ & (words[order[np.minimum(middle, order.size - 1)] + depth] < target)
        low, high = np.where(less, middle + 1, low), np.where(open_ & ~less, middle, high)
    return low


def _expand(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places in the distinct ranges [low, high), and the start of the range that each is in."""
    low, first = np.unique(low, return_index=True)
    sizes = high[first] - low
    starts = np.repeat(low, sizes)
    return starts + np.arange(starts.size) - np.repeat(np.cumsum(sizes) - sizes, sizes), starts


def _write_blocks(items: DataFrame, id_col: str, text_col: str) -> list[str]:
    """Write the items to files of at most about ``BLOCK`` bytes in the shared folder; returns their paths."""
    folder = run_folder(items.sparkSession, "benchmark_items")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths, held, size = [], [], 0

        def flush() -> None:
            path = posixpath.join(folder, f"{TaskContext.get().taskAttemptId()}-{len(paths)}.arrow")
            table = pa.table({"id": [row[0] for row in held], "text": pa.array([row[1] for row in held], pa.binary())})
            with create(path) as out, pa.ipc.new_file(out, table.schema) as file:
                file.write_table(table)
            paths.append(path)

        for batch in batches:
            for row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                held.append(row)
                size += len(row[1])
                if size >= BLOCK:
                    flush()
                    held, size = [], 0
        if held:
            flush()
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string())], ["path"])

    rows = items.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull())
    rows = rows.select(F.col(id_col).cast("string"), F.col(text_col).cast("binary")).hint("rebalance")
    return [row.path for row in saved(rows.mapInArrow(write, "path string")).orderBy("path").collect()]


@lru_cache(maxsize=1)
def _block(path: str, window: int) -> Items:
    with opened(path) as file:
        table = pa.ipc.open_file(file).read_all()
    return Items(table.column("id").to_pylist(), table.column("text").to_pylist(), window)


def _searched(rows: DataFrame, items: DataFrame, window: int, item_id: str, item_text: str) -> DataFrame:
    """``rows`` (columns ``row`` and ``text``) with ``text`` replaced by ``found``."""
    blocks = _write_blocks(items, item_id, item_text)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            ends = np.cumsum(np.array([len(t or b"") for t in texts.to_pylist()], dtype=np.int64))
            start = 0
            while start < batch.num_rows:  # a shard holds one text at least
                before = ends[start - 1] if start else 0
                end = max(start + 1, int(np.searchsorted(ends, before + SHARD)))
                found = _shard(texts.slice(start, end - start).to_pylist())
                rows = batch.column(0).slice(start, end - start)
                yield pa.RecordBatch.from_arrays([rows, pa.array(found, kind)], ["row", "found"])
                start = end

    def _shard(texts: list[bytes | None]) -> list[dict]:
        split = [(text or b"").translate(WORDS).split() for text in texts]
        hit, longest, names = None, np.zeros(len(split), dtype=np.int64), [set() for _ in split]
        for path in blocks:
            items = _block(path, window)
            number = items.vocabulary.get
            marked, length, owners = search([[number(word, 0) for word in words] for words in split], items)
            hit = marked if hit is None else hit | marked
            longest = np.maximum(longest, length)
            for own, found in zip(names, owners):
                own.update(items.names[k] for k in found)
        rows, at = [], 0
        for words, length, own in zip(split, longest.tolist(), names):
            spans = []
            if own:
                edges = np.flatnonzero(np.diff(np.concatenate(([0], hit[at : at + len(words)].astype(np.int8), [0]))))
                spans = [{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()]
            n_hit = sum(span["end"] - span["start"] for span in spans)
            rows.append({"n_words": len(words), "n_hit": n_hit, "longest": length, "spans": spans, "items": sorted(own)})
            at += len(words) + 1
        return rows

    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    kind = pa.struct(
        [("n_words", pa.int64()), ("n_hit", pa.int64()), ("longest", pa.int64()), ("spans", pa.list_(span)), ("items", pa.list_(pa.string()))]
    )
    schema = T.StructType([rows.schema["row"], T.StructField("found", FOUND)])
    return rows.mapInArrow(searched, schema)


def benchmark_overlaps(
    docs: DataFrame, items: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Where documents repeat ``window`` consecutive words of a benchmark item, or all words of a shorter one.

    Returns, per row of ``docs``: the id, ``n_words``, ``n_hit`` (words inside any such passage), ``longest`` (words
    of the longest passage of an item found), ``spans`` (merged passages, in words, end exclusive) and
    ``items`` (sorted item ids, as text). Words are runs of digits, letters and non-ASCII characters, A-Z in lower
    case. Null texts and texts without words match nothing, nor do items with a null id. Other columns are not used.

    Every task sorts the suffixes of its documents, shard by shard, and looks every suffix of every item up by
    binary search. The documents are not shuffled. The items are read from files in blocks of bounded size.
    """
    rows = docs.select(F.struct(F.col(id_col).alias("id")).alias("row"), F.col(text_col).cast("binary").alias("text"))
    found = _searched(rows, items, window, item_id, item_text)
    return found.select(F.col("row.id").alias(id_col), "found.*")


def remove_contaminated(
    docs: DataFrame, items: DataFrame, window: int = 10, text_col: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """``docs`` without the documents that hold a passage of a benchmark item; see ``benchmark_overlaps``."""
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).cast("binary").alias("text"))
    return _searched(rows, items, window, item_id, item_text).where("found.n_hit = 0").select("row.*")
