"""Quality of documents, learned from overlapping heuristics instead of labels."""

from __future__ import annotations

import re
from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Frequent function words of English, French, German and Spanish, and such characters of Chinese and Japanese.
FUNCTION_WORDS = frozenset(
    """the of and to in a is that for on with as was at by be this are from or
    le la les de des du et en un une que qui dans pour sur au est pas par
    der die das und den von zu mit sich auf für ist ein eine dem nicht im
    el los las del y por con para es se su al lo como
    的 一 是 不 了 在 有 我 他 这 個 个 们 和 也 就 都 而 及 与 着 之 与 为 到 说 要 会 对 の に は を た が で て と し も な""".encode().split()
)
#: What each labeller measures, and the values up to which a text is good and from which it is bad. Between them it abstains,
#: and all but ``REPEATS`` abstain on a text that this one finds bad: words said over and over tell them nothing.
LABELLERS = {
    "odd symbols per word": (0.02, 0.10),
    "capitals inside words, per letter": (0.05, 0.15),
    "repeats of the word before, per word": (0.02, 0.08),
    "words without letters or digits, per word": (0.01, 0.05),
    "exclamation marks per word": (0.01, 0.08),
    "words per function word": (8.0, 16.0),
}
REPEATS = 2
#: Stands for the words per function word where these are not known, so that the labeller abstains.
UNSURE = 12.0
GOOD, BAD, ABSTAIN = 0, 1, 2
BUCKETS = 2048

PROSE = np.frombuffer(b".,;:'\"!?()-\n\r\t @/", dtype=np.uint8)
CAPITALS, SMALL = np.arange(65, 91), np.concatenate((np.arange(97, 123), np.arange(128, 256)))
ODD = np.setdiff1d(np.arange(33, 127), np.concatenate((np.arange(48, 58), CAPITALS, SMALL, PROSE)))
#: Bytes by class: letters by case, digits and white space count as one each, other characters as themselves.
SHAPES = np.arange(256, dtype=np.uint32)
SHAPES[CAPITALS], SHAPES[SMALL], SHAPES[48:58], SHAPES[9:14] = 65, 97, 48, 32
#: Characters of scripts that put no spaces between words: Thai, Lao, Burmese, Khmer, Chinese and Japanese. Each counts as a word.
UNSPACED = re.compile(rb"(\xe0[\xb8-\xbb][\x80-\xbf]|\xe1(?:[\x80-\x82]|[\x9e\x9f])[\x80-\xbf]|\xe3[\x81-\xbf][\x80-\xbf]|[\xe4-\xe9][\x80-\xbf]{2})")


def far_script(text: bytes) -> bool:
    """Whether most of a text is in letters other than Latin ones."""
    return not text.isascii() and 2 * int((np.frombuffer(text, dtype=np.uint8) > 127).sum()) > len(text)


def measures(text: bytes) -> np.ndarray:
    """The labellers' measures of a UTF-8 text; not a number for a text without words."""
    text = text if text.isascii() else UNSPACED.sub(rb" \1 ", text)
    words = text.split()
    if not words:
        return np.full(len(LABELLERS), np.nan)
    octets, many = np.frombuffer(text, dtype=np.uint8), len(words)
    counts = np.bincount(octets, minlength=256)
    plain = sum(1 for word in words if not word.isalnum() and not any(c > 127 or chr(c).isalnum() for c in word))
    common = sum(map(FUNCTION_WORDS.__contains__, text.lower().split()))
    capital = (octets >= 65) & (octets <= 90)
    letters = counts[CAPITALS].sum() + counts[SMALL].sum()
    return np.array(
        [
            counts[ODD].sum() / many,
            (capital[1:] & (octets[:-1] > 64)).sum() / max(1, letters),
            sum(map(eq, words, words[1:])) / many,
            plain / many,
            counts[33] / many,
            many / max(common, 0.5) if common or not far_script(text) else UNSURE,
        ]
    )


def votes(text: bytes) -> int:
    """All labellers' votes on a text as one number in base 3; a text without words is bad to all of them."""
    found, total = measures(text), 0
    cast = [GOOD if value <= good else ABSTAIN if value < bad else BAD for value, (good, bad) in zip(found, LABELLERS.values())]
    if found[REPEATS] >= 0 and cast[REPEATS] == BAD:
        cast = [vote if k == REPEATS else ABSTAIN for k, vote in enumerate(cast)]
    for vote in cast:
        total = 3 * total + vote
    return total


def features(text: bytes) -> np.ndarray:
    """Hashed counts of the text's shapes (three characters in a row, by class) and repeats, scaled to length 1."""
    shape = SHAPES[np.frombuffer(text, dtype=np.uint8)]
    codes = (shape[:-2] * 961 + shape[1:-1] * 31 + shape[2:]) * np.uint32(2654435761) >> np.uint32(21)
    counts = np.bincount(codes, minlength=BUCKETS).astype(np.float32)
    words = text.split()
    counts[0] += 3 * sum(map(eq, words, words[1:]))
    counts = np.sqrt(counts)
    return counts / max(1e-9, float(np.linalg.norm(counts)))


def estimate_accuracies(patterns: dict[int, int], rounds: int = 50) -> dict[int, float]:
    """The probability that a text is bad, for each pattern of votes, from how often each pattern occurs.

    Expectation-maximisation over labellers that err independently, each with its own rates of votes on good and on bad
    texts. The start takes the share of votes for bad, so the classes can't change places.
    """
    keys = np.array(sorted(patterns), dtype=np.int64)
    weight = np.array([patterns[key] for key in keys.tolist()], dtype=np.float64)
    cast = np.stack([keys // 3**k % 3 for k in reversed(range(len(LABELLERS)))], axis=1)
    against = (cast == BAD).sum(axis=1)
    bad = np.clip(2 * against / np.maximum(1, against + (cast == GOOD).sum(axis=1)), 0.01, 0.99)
    for _ in range(rounds):
        share = np.clip((weight @ bad) / weight.sum(), 0.01, 0.99)
        odds = np.full(keys.size, np.log(share / (1 - share)))
        for votes_ in cast.T:
            for vote in (GOOD, BAD, ABSTAIN):
                mine = votes_ == vote
                rate_bad = ((weight * bad)[mine].sum() + 1) / (weight @ bad + 3)
                rate_good = ((weight * (1 - bad))[mine].sum() + 1) / (weight @ (1 - bad) + 3)
                odds[mine] += np.log(rate_bad / rate_good)
        bad = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return dict(zip(keys.tolist(), bad.tolist()))


def fit_scorer(rows: np.ndarray, bad: np.ndarray, rounds: int = 300, rate: float = 8.0, decay: float = 1e-5) -> np.ndarray:
    """Logistic regression of the probabilities ``bad`` on ``rows``, by gradient descent with momentum; the last weight is the offset."""
    rows = np.hstack([rows, np.ones((len(rows), 1), dtype=np.float32)])
    bad = bad.astype(np.float32)
    scorer, speed = np.zeros(rows.shape[1], dtype=np.float32), np.zeros(rows.shape[1], dtype=np.float32)
    for _ in range(rounds):
        error = 1 / (1 + np.exp(-np.clip(rows @ scorer, -30, 30))) - bad
        speed = np.float32(0.9) * speed - np.float32(rate) * (error @ rows / np.float32(len(rows)) + np.float32(decay) * scorer)
        scorer = scorer + speed
    return scorer


def score_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = 4000) -> DataFrame:
    """Score every document's quality without labels.

    Returns, per row of ``docs``: the id, ``weak_bad`` (the probability, from the labellers' votes, that it is bad), ``score`` (the
    linear scorer's probability that it is good) and ``accepted`` (score >= 0.5). Texts that are null or have no words
    score 0. Other columns are not used. An empty table gives an empty result.

    The scorer knows the shapes of Latin words. Texts mostly in other letters are too few in most corpora to teach it theirs, so their
    score is what the labellers make of them.

    The votes of all documents are counted by pattern, and the labellers' accuracies are estimated from these counts.
    The scorer is trained on ``sample`` documents at most, those whose ids and texts have the smallest hashes, and then
    applied to all.
    """
    rows = docs.select(F.struct(F.col(id_col).alias("id")).alias("row"), F.col(text_col).cast("binary").alias("text"), _lot(id_col, text_col))
    return _scored(rows, sample).select(F.col("row.id").alias(id_col), "weak_bad", "score", (F.col("score") >= 0.5).alias("accepted"))


def keep_good(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = 4000) -> DataFrame:
    """The rows of ``docs`` that ``score_quality`` accepts."""
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).cast("binary").alias("text"), _lot(id_col, text_col))
    return _scored(rows, sample).where("score >= 0.5").select("row.*")


def _lot(id_col: str, text_col: str) -> Column:
    return F.xxhash64(id_col, text_col).alias("lot")


def _scored(rows: DataFrame, sample: int) -> DataFrame:
    def voted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [votes(text or b"") for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64())], ["votes"])

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).to_pylist()
            found = [pa.array(map(votes, texts), pa.int64()), pa.array([features(text).tobytes() for text in texts], pa.binary())]
            yield pa.RecordBatch.from_arrays(found, ["votes", "features"])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or b"" for text in batch.column(1).to_pylist()]
            weak = [bad.get(votes(text), 1.0) for text in texts]
            good = [1 - bad_ if far_script(text) else scored_text(text) for text, bad_ in zip(texts, weak)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(weak, pa.float64()), pa.array(good, pa.float64())], ["row", "weak_bad", "score"])

    def scored_text(text: bytes) -> float:
        return float(1 / (1 + np.exp(np.clip(features(text) @ scorer[:-1] + scorer[-1], -30, 30)))) if text.strip() else 0.0

    patterns = rows.select("text").mapInArrow(voted, "votes long").groupBy("votes").count().collect()  # 3 ** 6 rows at most
    bad = estimate_accuracies({row["votes"]: row["count"] for row in patterns}) if patterns else {}
    total = sum(row["count"] for row in patterns)
    texts = rows.where(F.length(F.trim(F.col("text").cast("string"))) > 0).select("text", "lot")
    likely = F.pmod("lot", F.lit(1_000_000)) < int(2_000_000 * sample / max(total, 1)) + 10  # so that few rows are sorted
    train = texts.where(likely).orderBy(F.pmod("lot", F.lit(1_000_000)), "lot").limit(sample).select("text").mapInArrow(described, "votes long, features binary").toArrow()
    points = [np.frombuffer(row, dtype=np.float32) for row in train.column("features").to_pylist()]
    labels = np.array([bad[v] for v in train.column("votes").to_pylist()])
    scorer = fit_scorer(np.stack(points), labels) if points else np.zeros(BUCKETS + 1)
    kinds = T.StructType([rows.schema["row"], T.StructField("weak_bad", T.DoubleType()), T.StructField("score", T.DoubleType())])
    return rows.select("row", "text").mapInArrow(scored, kinds)
