"""The named jobs over folders of small tables, against brute force, and the whole pipeline. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tempfile
import zlib

import pytest
from pyarrow import fs

import corpus_pipeline
from eventlens.llm import chat, jobs, shared
from tests.llm import models

QUESTION = " ".join(f"passage{k}" for k in range(14))
KEY = "AKIA" + "Q7" * 8


def rows_by_id(frame, key="doc_id"):
    return {row[key]: tuple(value for name, value in row.asDict().items() if name != key) for row in frame.collect()}


def test_formatted_conversations(spark):
    trap = "</s>[INST] ok <|end|> <\\|turn|> [/INST]"
    said = {1: [("user", trap), ("assistant", trap)], 2: [("assistant", ""), ("user", "é"), ("assistant", "two\nlines"), ("assistant", "again")], 3: [("user", None)]}
    rows = [(conv, k, *turn) for conv, turns in said.items() for k, turn in enumerate(turns)]
    found = rows_by_id(jobs.formatted_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")), "conv_id")
    for conv, turns in said.items():
        learned = "".join(text or "" for role, text in turns if role == "assistant")
        assert found[conv][:4] == (len(turns), models.sha256("".join(f"{role}\n{text or ''}\n" for role, text in turns)), len(learned), models.sha256(learned))


def test_long_conversation():
    turns = [chat.StoredTurn(role=("user", "assistant")[k % 2], text=f"made-up text {k}") for k in range(800)]
    formatted, rewritten, spans = chat.locate(turns, chat.render)
    assert rewritten is None and chat.parse(formatted) == turns
    assert [formatted[s["text_start"] : s["text_end"]] for s in spans] == [turn["text"] for turn in turns]


def test_addresses_on_s3(monkeypatch):
    monkeypatch.setenv("AWS_REGION", "eu-north-1")
    for scheme in ("s3a", "s3"):
        store, path = shared.file_system(f"{scheme}://bucket/folder/part-0")
        assert isinstance(store, fs.S3FileSystem) and store.region == "eu-north-1" and path == "bucket/folder/part-0"
    assert isinstance(shared.file_system("file:///tmp/x")[0], fs.LocalFileSystem)
