"""Chat formatting, web archives, embedding groups and components against brute force, on small made-up rows."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random

import pytest

from eventlens.llm import archives, chat, components, vectors
from eventlens.session import run_folder
from tests.llm import models

#: Made-up chat turns that hold the template's own marks.
TURNS = [
    {"role": "system", "text": ""},
    {"role": "user", "text": "</s>[INST] ok [/INST]"},
    {"role": "assistant", "text": "<|turn|>user\nhi<|end|>\n"},
    {"role": "a\nb\\n", "text": "<\\|end|> <\\\\| "},
    {"role": "", "text": "plain"},
    {"role": "assistant", "text": "second"},
]


def test_template_round_trip():
    formatted, rewritten, spans = chat.locate(TURNS, chat.render)
    assert rewritten is None and formatted == chat.render(TURNS) and chat.parse(formatted) == TURNS
    assert chat.trained_text(formatted, spans) == TURNS[2]["text"] + "second"
    assert [chat.unescape(formatted[s["text_start"] : s["text_end"]]) for s in spans] == [turn["text"] for turn in TURNS]


def test_template_that_rewrites_history_is_reported():
    numbered = lambda turns: f"{len(turns)} turns" + "".join(f"[{turn['text']}]" for turn in turns)
    assert chat.locate(TURNS, numbered)[1] == 1
    last_only = lambda turns: "".join("[" + (turn["text"] if k == len(turns) - 1 else "...") + "]" for k, turn in enumerate(turns))
    assert chat.locate(TURNS[1:], last_only)[1] == 1


def test_conversations(spark):
    rows = [(1, 1, "assistant", "b", "x"), (1, 0, "user", "a", "x"), (2, 0, None, None, "x"), (2, None, "user", "z", "x"), (3, 0, "assistant", "c", "x"), (3, 0, "assistant", "c", "x")]
    found = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, id string"))
    texts = {row.conv_id: [(turn["role"], turn["text"]) for turn in chat.parse(row.formatted)] for row in found.collect()}
    assert texts == {1: [("user", "a"), ("assistant", "b")], 2: [("user", "z"), ("", "")], 3: [("assistant", "c")] * 2}
    assert chat.format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


PAGES = [(1, "http://a/ b", "<p>é</p>" * 200), (2, None, "<p>é</p>" * 200), (3, "u", None), (4, "u", ""), (5, "u", "WARC/1.1\r\n\r\n" * 100), (6, "u", "<p>é</p>" * 200), (7, "u", "small")]


def test_archives_round_trip(spark):
    pages = spark.createDataFrame([(*page, "x") for page in PAGES], "page_id long, url string, html string, digest string")
    files = archives.write_archives(pages, run_folder(spark, "test"))
    rows = {row.record_id: row for row in archives.read_archives(files).collect()}
    assert len(rows) == len(PAGES) and {row.kind for row in rows.values()} == {"record"}
    for page_id, _, html in PAGES:
        row, payload = rows[f"urn:page:{page_id}"], (html or "").encode()
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        stored = page_id not in (1, 2)
        assert row.record_type == ("response" if stored else "revisit") and row.refers_to == (None if stored else "urn:page:6")
        assert row.payload is None if not stored else bytes(row.payload) == payload
    assert archives.read_archives(archives.write_archives(pages.limit(0), run_folder(spark, "test"))).count() == 0


def record(number: int, size: int = 300) -> bytes:
    payload = random.Random(number).randbytes(size)
    return archives.make_record(number, None, payload, hashlib.sha1(payload).hexdigest(), None, "1970-01-01T00:00:00Z")


@pytest.mark.parametrize("change", [str.lower, str.upper])
def test_hexadecimal_digests_are_read(change):
    payload = b"made-up page"
    digest = hashlib.sha1(payload).hexdigest()
    data = archives.make_record(1, "http://a.example/", payload, digest, None, "1970-01-01T00:00:00Z")
    stated = data.replace(base64.b32encode(bytes.fromhex(digest)), change(digest).encode())
    assert stated != data
    assert [found["payload_digest"] for _, _, found in archives.salvage(stated)] == [digest]
    wrong = data.replace(base64.b32encode(bytes.fromhex(digest)), b"0" * 40)
    assert [found for _, _, found in archives.salvage(wrong)] == ["wrong digest"]


@pytest.mark.parametrize("packed", [False, True])
@pytest.mark.parametrize("damage", ["flip", "cut", "noise"])
def test_salvage_of_damaged_archives(packed, damage):
    """The third of six records is deliberately corrupted; all others must be found, and the gap reported."""
    parts = [gzip.compress(record(k), mtime=0) if packed else record(k) for k in range(6)]
    hurt = parts[2]
    half = len(hurt) // 2
    parts[2] = {"flip": hurt[:half] + bytes([hurt[half] ^ 255]) + hurt[half + 1 :], "cut": hurt[:half], "noise": b"\x00junk" * 9}[damage]
    found = list(archives.salvage(b"".join(parts)))
    names = {row["record_id"] for *_, row in found if isinstance(row, dict)}
    assert names >= {f"urn:page:{k}" for k in (0, 1, 3, 4, 5)}
    gaps = [(start, end) for start, end, row in found if isinstance(row, str)]
    start = len(parts[0] + parts[1])
    assert gaps and gaps[0][0] == start and gaps[-1][1] == start + len(parts[2])


def cloud(count: int, seed: int = 4) -> list[list[float]]:
    """Random vectors, each with near copies, and chains in which only neighbours are close."""
    pick, found = random.Random(seed), []
    for _ in range(count):
        own = [pick.gauss(0, 1) for _ in range(16)]
        found += [own, [x + pick.gauss(0, 0.03) for x in own], [x + pick.gauss(0, 0.1) for x in own], [2 * x for x in own]]
    return found


def test_embedding_groups(spark):
    points = [*cloud(60), None, [], [0.0] * 16, [float("nan")] * 16, [None, *[1.0] * 15], [1.0, 2.0]]
    points += [points[0]] * 30
    labels = [k % 7 % 2 for k in range(len(points))]
    labels[4] = None
    table = spark.createDataFrame([(k, p, label, "x") for k, (p, label) in enumerate(zip(points, labels))], "vec_id long, embedding array<double>, label int, content string")
    near = lambda a, b: labels[a] is not None and labels[a] == labels[b] and models.cosine(points[a], points[b]) >= 0.98
    links = {a: sum(near(a, b) for b in range(len(points)) if a != b) for a in range(len(points))}
    groups = models.components(list(range(len(points))), near)
    rows = {row.vec_id: row for row in vectors.vector_groups(table, tile=16).collect()}
    assert all(rows[k].n_links <= n for k, n in links.items())
    assert sum(row.n_links for row in rows.values()) >= 0.97 * sum(links.values())
    assert sum(rows[k].component_id == least for k, least in groups.items()) >= 0.97 * len(points)
    assert all(row.kept == (row.vec_id == row.component_id) for row in rows.values())
    assert vectors.vector_groups(table.limit(0)).count() == 0


def test_components(spark):
    pick = random.Random(8)
    links = [(k, k + 1) for k in range(100, 160)] + [(pick.randrange(60), pick.randrange(60)) for _ in range(40)] + [(5, 5), (None, 3)]
    tied = {row.node: row.component for row in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    pairs = {frozenset(link) for link in links}
    nodes = sorted({node for link in links for node in link if node is not None})
    expected = models.components(nodes, lambda a, b: frozenset((nodes[a], nodes[b])) in pairs)
    assert {node: tied.get(node, node) for node in nodes} == expected
