"""Secrets in texts, with a ledger that remembers what has been scanned."""

from __future__ import annotations

import hashlib
import posixpath
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int
    least: int


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"()(AKIA[A-Z0-9]+)", 2, 16),
    Rule("hex", r"()([0-9a-f]{32,})", 2, 32),
)
MARK = "[SECRET]"

LEDGER = T.StructType(
    [
        T.StructField("blob", T.BinaryType()),
        T.StructField("spans", T.ArrayType(T.StructType([T.StructField(n, t) for n, t in (("start", T.LongType()), ("rank", T.IntegerType()), ("end", T.LongType()), ("kind", T.StringType()))]))),
        T.StructField("version", T.StringType()),
    ]
)


def version_of(rules: tuple[Rule, ...]) -> str:
    """A name that changes whenever a rule does; blobs scanned under other versions are scanned again."""
    return "rules-" + hashlib.sha256(repr([(rule.kind, rule.pattern, rule.group, rule.least) for rule in rules]).encode()).hexdigest()[:32]


def _content(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def find_spans(texts: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Findings in ``texts`` (columns ``blob``, unique, and ``text``): one row per blob.

    ``spans`` (empty if there are none) holds start, rank (the rule's place), end and kind, sorted; positions are in code points. A text cut at the
    matches gives the lengths between them, and running sums give the positions.
    """
    text, tried = F.col("text"), []
    for rank, rule in enumerate(rules):
        found = F.struct(
            F.lit(rank).alias("rank"),
            F.lit(rule.kind).alias("kind"),
            F.lit(rule.least).alias("least"),
            F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
            F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)), F.length).alias("size"),
            F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)), F.length).alias("value"),
        )
        tried.append(F.when(text.rlike(rule.pattern), found))
    matches = texts.select("blob", F.explode_outer(F.array_compact(F.array(*tried))).alias("m"))
    matches = matches.select("blob", "m.rank", "m.kind", "m.least", F.posexplode_outer(F.arrays_zip("m.gap", "m.size", "m.value")).alias("n", "at"))
    before = Window.partitionBy("blob", "rank").orderBy("n")
    matches = matches.withColumn("end", F.sum(F.col("at.gap") + F.col("at.size")).over(before))
    span = F.struct((F.col("end") - F.col("at.size")).alias("start"), "rank", "end", "kind")
    return matches.groupBy("blob").agg(F.sort_array(F.collect_list(F.when(F.col("at.value") >= F.col("least"), span))).alias("spans"))


def read_ledger(spark, folder: str) -> DataFrame:
    """All findings in the ledger at ``folder``: ``blob`` (SHA-256 of a text), ``spans`` and the rules' ``version``."""
    try:
        return spark.read.schema(LEDGER).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.range(0).select(*(F.lit(None).cast(field.dataType).alias(field.name) for field in LEDGER))


def scan_new(docs: DataFrame, folder: str, text_col: str = "text", rules: tuple[Rule, ...] = RULES, version: str | None = None) -> DataFrame:
    """Scan the texts that the ledger at ``folder`` hasn't seen under these rules, add them, and return the ledger.

    Texts are addressed by content, so copies and earlier versions of a document are scanned once, whatever their
    paths. Texts without findings are entered too. A run that fails adds nothing; two runs at a time may add the same
    blobs twice, which changes no finding. The result holds this version's entries, each blob once. Without ``version``,
    it follows from the rules.
    """
    version = version or version_of(rules)
    spark = docs.sparkSession
    seen = read_ledger(spark, folder).where(F.col("version") == version)
    text = F.coalesce(F.col(text_col), F.lit(""))
    blobs = docs.select(_content(text).alias("blob"), text.alias("text"))
    fresh = blobs.join(seen.select("blob"), "blob", "left_anti").dropDuplicates(["blob"])
    target = posixpath.join(folder, f"version={version}", f"run={uuid.uuid4().hex}")
    find_spans(fresh, rules).write.parquet(target)
    return read_ledger(spark, folder).where(F.col("version") == version).dropDuplicates(["blob"]).select("blob", "spans")


def _findings(ledger: DataFrame) -> DataFrame:
    """The ledger's blobs that hold secrets. They are dealt anew, so that Spark can split a join in which many rows share a text."""
    return ledger.where(F.size("spans") > 0).hint("rebalance")


def find_secrets(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Secrets in every row of ``docs``: the id and ``spans`` (start, rank, end, kind; empty if none), by start.

    Null texts are empty. Rows with equal texts share their findings. Other columns are not used. See ``scan_new`` for the
    ledger and the options.
    """
    found = _findings(scan_new(docs, folder, text_col, **options))
    paths = docs.select(F.col(id_col), _content(F.coalesce(F.col(text_col), F.lit(""))).alias("blob"))
    none = F.array().cast(LEDGER["spans"].dataType)
    return paths.join(found, "blob", "left").select(id_col, F.coalesce("spans", none).alias("spans"))


def _redacted(text: Column, rule: Rule) -> Column:
    """``text`` with a mark in place of each value that ``rule`` finds; what leads to the value stays."""
    parts = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(1)).alias("lead"),
        F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)).alias("value"),
    )
    value = lambda p: F.when(F.length(p["value"]) >= rule.least, F.lit(MARK)).otherwise(F.coalesce(p["value"], F.lit("")))
    joined = F.array_join(F.transform(parts, lambda p: F.concat(p["gap"], F.coalesce(p["lead"], F.lit("")), value(p))), "")
    return F.when(text.rlike(rule.pattern), joined).otherwise(text)


def redact_secrets(docs: DataFrame, folder: str, text_col: str = "text", rules: tuple[Rule, ...] = RULES, **options) -> DataFrame:
    """``docs`` with every secret's value replaced by ``MARK``; documents without findings stay as they are.

    Columns and their order stay the same; null texts stay null. See ``scan_new`` for the ledger and the options.
    """
    found = _findings(scan_new(docs, folder, text_col, rules, **options)).select("blob", F.lit(True).alias("found"))
    rows = docs.select(F.struct(*map(_named, docs.columns)).alias("row"), _content(_named(text_col)).alias("blob")).join(found, "blob", "left")
    text = F.col("row").getField(text_col)
    text = F.when(F.col("found"), reduce(_redacted, rules, text)).otherwise(text)
    return rows.select(*(text.alias(name) if name == text_col else F.col("row").getField(name).alias(name) for name in docs.columns))


def _named(column: str) -> Column:
    return F.col(f"`{column.replace('`', '``')}`")
