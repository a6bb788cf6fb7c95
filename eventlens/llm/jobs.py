"""Named jobs over a folder of Parquet tables: documents, conversations, benchmark, pages and embeddings.

Each job applies one operator to a whole table and returns a digest of its result that is easy to store and compare.
"""

from __future__ import annotations

import hashlib
import os
import posixpath
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import archives, chat, contamination, copies, fingerprints, licences, packing, prefixes, quality, runs, secrets, tokenfiles, vectors
from eventlens.llm.shared import listed_digests
from eventlens.session import run_folder

VOCABULARY = "byte_bpe_50k.json"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's 64-bit fingerprint (hexadecimal) and the smallest id of its near-duplicate group."""
    found = fingerprints.simhash_groups(_table(spark, data_dir, "documents"), width=3, radius=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices in all documents, by paragraph and family."""
    return licences.licence_notices(_table(spark, data_dir, "documents"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format all conversations, read them back from the formatted text, and return digests of what was read.

    ``turns_sha256`` covers role and text of every turn, each followed by a line feed; ``loss_chars`` and ``loss_sha256`` cover what the assistant
    says, which is all that training learns from.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                turns = chat.parse(row["formatted"])
                said = "".join(f"{turn['role']}\n{turn['text']}\n" for turn in turns)
                learned = chat.trained_text(row["formatted"], row["turns"])
                rows.append((row["conv_id"], len(turns), _sha256(said), len(learned), _sha256(learned), len(row["formatted"])))
            columns = [list(c) for c in zip(*rows)] or [[]] * 6
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns, kinds)), names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return chat.format_conversations(conversations).mapInArrow(digests, kinds)


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, and whether it is good enough to train on."""
    return quality.score_quality(_table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in every document: counts by kind, and their places as kind:start:end in code points."""
    found = secrets.find_secrets(_table(spark, data_dir, "documents"), run_folder(spark, "secret_ledger"))
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    places = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *(number(rule.kind) for rule in secrets.RULES), F.sha2(places, 256).alias("base_sha256"), places.alias("spans"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as files of token ids, read the files back, and return each document's place and checksum."""
    folder = run_folder(spark, "token_files")
    files = tokenfiles.write_token_files(_table(spark, data_dir, "documents"), folder, _tokenizer())
    tokens = (F.octet_length("ids") / 4).cast("long")
    return tokenfiles.read_token_files(files).select("doc_id", "start", tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences of 1024 tokens."""
    return _pieces(_table(spark, data_dir, "documents"))


def _pieces(docs: DataFrame) -> DataFrame:
    length = (F.octet_length("ids") / 4).cast("long").alias("length")
    return packing.pack(docs, _tokenizer(), 1024).select(
        "doc_id", "start", length, F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in passages of the benchmark, and the items they are from."""
    found = contamination.benchmark_overlaps(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, storing equal payloads once, and return what reading the archives gives."""
    files = archives.write_archives(_table(spark, data_dir, "pages"), run_folder(spark, "web_archives"))
    page = lambda name: F.substring_index(name, ":", -1).cast("long")
    records = archives.read_archives(files, payloads=False).where("kind = 'record'")
    return records.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's number of near duplicates with its label, and the smallest id of its group."""
    return vectors.vector_groups(_table(spark, data_dir, "embeddings"))


def periodic_documents(docs: DataFrame) -> DataFrame:
    """How many runs of repeated words each document has, the longest one, and digests of all runs and of the text without repeats."""
    run = lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    found = runs.repeated_runs(docs).withColumn("longest", longest)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.floor(F.col("longest.length") * 1000 / -F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", lambda r: F.concat(run(r), F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def conversation_tree(conversations: DataFrame, branches: DataFrame) -> DataFrame:
    """Every different beginning of the conversations, with what it shares and a digest of the conversations that end there."""
    tree, ends = prefixes.prefix_tree(conversations, branches)
    tree = tree.join(listed_digests(ends, ["depth", "node"], "conv_id"), ["depth", "node"], "left")
    return tree.select(
        *("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_chars").alias("saved_tokens")),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def copied_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of exact copies: the one that stays, the group's size, and a digest of the text."""
    found = copies.exact_groups(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Stage: the documents that the quality classifier accepts."""
    return quality.keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Stage: one document of each near-duplicate group."""
    return fingerprints.keep_one_per_group(docs, width=3, radius=3)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Stage: the documents without passages of the benchmark."""
    return contamination.remove_contaminated(docs, _table(spark, data_dir, "benchmark"))


def redacted_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Stage: all documents, with secrets replaced and ``n_chars``, if there is such a column, as long as the new text."""
    clean = secrets.redact_secrets(docs, run_folder(spark, "secret_ledger"))
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def training_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Stage: the documents' tokens, packed into sequences."""
    return packing.pack(docs, _tokenizer(), 1024)
