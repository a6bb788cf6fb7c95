"""The tree of beginnings that conversations share, without writing out conversations that branch off others."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.shared import saved

#: Fingerprints are sums of turn marks times powers of this odd number, modulo 2 ** 64.
BASE = 0x9E3779B97F4A7C15
WORD = (1 << 64) - 1
PATHS = "conv long, depth long, node long, parent long, mark long, chars long, before long, total long, size long"


def power(exponents: np.ndarray, base: int = BASE) -> np.ndarray:
    """``base`` to each of the ``exponents`` (whole numbers, negative ones too), modulo 2 ** 64."""
    found = np.ones(exponents.size, dtype=np.uint64)
    for negative, factor in ((False, base), (True, pow(base, -1, WORD + 1))):
        rest = np.where((exponents < 0) == negative, np.abs(exponents), 0)
        while rest.any():
            found *= np.where(rest & 1, np.uint64(factor), np.uint64(1))
            rest, factor = rest >> 1, factor * factor & WORD
    return found


def _signed(value: int) -> int:
    return value - (WORD + 1) if value >> 63 else value


def stored_turns(turns: DataFrame, seed: int) -> DataFrame:
    """Number the turns of each conversation and fingerprint its beginnings.

    ``turns`` has ``conv``, ``turn``, ``role`` and ``text``. Returns ``conv``, ``place`` (from 1), ``mark`` (hash of role and text), ``chars``, ``print`` (of all
    turns so far) and ``upto`` (their characters). The turns are sorted over all tasks, and each task works out its own stretch. What a
    conversation brings along from earlier tasks is one summary a task, since fingerprints of neighbouring stretches can be combined.
    """

    def last_ones(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first, held = None, None, (None, 0, 0, 0)
        for batch in batches:
            if batch.num_rows:
                part, first = batch.column("part")[0].as_py(), batch.column("conv")[0].as_py() if first is None else first
                *_, held = _scanned(batch, held)
        if part is not None:
            yield pa.RecordBatch.from_arrays([pa.array([x], pa.int64()) for x in (part, first, *held[:2], _signed(held[2]), held[3])], names)

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if batch.num_rows:
                held = brought.get(batch.column("part")[0].as_py(), (None, 0, 0, 0)) if held is None else held
                place, prints, upto, held = _scanned(batch, held)
                made = [pa.array(place), pa.array(prints.view(np.int64)), pa.array(upto)]
                yield pa.RecordBatch.from_arrays([*map(batch.column, ("conv", "mark", "chars")), *made], ["conv", "mark", "chars", "place", "print", "upto"])

    names = ["part", "first", "conv", "place", "print", "upto"]
    order = ["conv", F.col("turn").asc_nulls_first(), "role", "text"]
    many = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = saved(
        turns.repartitionByRange(many, *order)
        .sortWithinPartitions(*order)
        .select("conv", F.xxhash64(F.lit(seed), "role", "text").alias("mark"), F.length("text").cast("long").alias("chars"), F.spark_partition_id().cast("long").alias("part"))
    )
    brought, held = {}, (None, 0, 0, 0)
    for row in sorted(ordered.mapInArrow(last_ones, ", ".join(f"{name} long" for name in names)).collect()):  # one row a task
        brought[row["part"]] = held
        own = (row["conv"], row["place"], row["print"] & WORD, row["upto"])
        if row["first"] == row["conv"] == held[0]:
            own = (own[0], held[1] + own[1], held[2] + own[2] * pow(BASE, held[1], WORD + 1) & WORD, held[3] + own[3])
        held = own
    return ordered.mapInArrow(numbered, "conv long, mark long, chars long, place long, print long, upto long")


def _scanned(batch: pa.RecordBatch, held: tuple) -> tuple[np.ndarray, np.ndarray, np.ndarray, tuple]:
    """Places, fingerprints and characters so far of sorted turns. ``held``: conversation, place, fingerprint and characters at the end of the last batch."""
    conv, mark, chars = (batch.column(name).to_numpy() for name in ("conv", "mark", "chars"))
    begins = np.flatnonzero(np.concatenate(([True], conv[1:] != conv[:-1])))
    group = np.repeat(np.arange(begins.size), np.diff(np.append(begins, conv.size)))
    place = np.arange(1, conv.size + 1) - begins[group]
    goes_on = held[0] == conv[0]
    if goes_on:
        place[group == 0] += held[1]

    def running(values: np.ndarray, start: int) -> np.ndarray:
        sums = np.cumsum(values, dtype=values.dtype)
        sums -= (sums[begins] - values[begins])[group]
        if goes_on:
            sums[group == 0] += values.dtype.type(start)
        return sums

    prints, upto = running(mark.view(np.uint64) * power(place), held[2]), running(chars, held[3])
    return place, prints, upto, (int(conv[-1]), int(place[-1]), int(prints[-1]), int(upto[-1]))


def _combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprints of beginnings that are put together: the head's, and what the conversation's own turns add, moved to their new places."""
    for batch in batches:
        get = lambda name: batch.column(name).to_numpy()
        node = get("head").view(np.uint64) + (get("print") - get("own")).view(np.uint64) * power(get("shift"))
        parent = node - get("mark").view(np.uint64) * power(get("depth"))
        made = [pa.array(column.view(np.int64)) for column in (node, parent)]
        kept = [batch.column(name) for name in ("conv", "depth", "mark", "chars", "before", "total", "size")]
        yield pa.RecordBatch.from_arrays([*kept[:2], *made, *kept[2:]], [field.split()[0] for field in PATHS.split(", ")])


def _paths(turns: DataFrame, branches: DataFrame) -> DataFrame:
    """One row for each beginning of each conversation, its fingerprint and that of the beginning one turn shorter."""
    sizes = saved(turns.groupBy("conv").agg(F.max("place").alias("own_size")))
    convs = sizes.join(branches, "conv", "left").withColumn("at", F.coalesce("at", F.lit(0))).withColumn("base", F.coalesce("base", "conv"))
    convs = convs.join(sizes.select(F.col("conv").alias("base"), F.col("own_size").alias("base_size")), "base", "left")
    convs = convs.withColumn("head_size", F.least("at", F.coalesce("base_size", F.lit(0))))
    ends = turns.select("conv", "place", "print", "upto")
    named = lambda conv, place, name: ends.toDF(conv, place, name, f"{name}_chars")
    convs = convs.join(named("base", "head_size", "head"), ["base", "head_size"], "left")
    convs = convs.withColumn("cut", F.least("at", "own_size")).join(named("conv", "cut", "own"), ["conv", "cut"], "left")
    convs = convs.join(named("conv", "own_size", "all"), ["conv", "own_size"]).na.fill(0, ["head", "head_chars", "own", "own_chars"])
    convs = saved(
        convs.select(
            *("conv", "base", "at", "head_size", "head", "head_chars", "own", "own_chars"),
            (F.col("head_chars") + F.col("all_chars") - F.col("own_chars")).alias("total"),
            (F.col("head_size") + F.greatest(F.lit(0), F.col("own_size") - F.col("at"))).alias("size"),
        )
    )
    zero = F.lit(0).cast("long")
    from_head = convs.where("head_size > 0").select("conv", F.col("base").alias("from"), "head_size", "total", "size")
    from_head = from_head.join(turns.withColumnRenamed("conv", "from"), "from").where("place <= head_size").select(
        *("conv", F.col("place").alias("depth"), zero.alias("head"), zero.alias("own"), zero.alias("shift"), "print", "mark", "chars"),
        *((F.col("upto") - F.col("chars")).alias("before"), "total", "size"),
    )
    own = turns.join(convs, "conv").where("place > at").withColumn("shift", F.col("head_size") - F.col("at")).select(
        *("conv", (F.col("place") + F.col("shift")).alias("depth"), "head", "own", "shift", "print", "mark", "chars"),
        *((F.col("head_chars") + F.col("upto") - F.col("own_chars") - F.col("chars")).alias("before"), "total", "size"),
    )
    roots = convs.select("conv", *(zero.alias(name) for name in ("depth", "head", "own", "shift", "print", "mark", "chars", "before")), "total", "size")
    return from_head.union(own).union(roots).mapInArrow(_combined, PATHS)


def prefix_tree(
    turns: DataFrame, branches: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """The tree of all beginnings of conversations.

    ``branches`` (``conv``, ``base``, ``at``) names conversations that took over another one: their first ``at`` turns are replaced by those of ``base``, by
    all it has if they are fewer, by none if it does not exist. A null ``base`` changes nothing. Of repeated rows for one conversation, the smallest counts.

    Returns two tables. The first has a row per different beginning: ``depth`` (turns), ``node`` (its key, together with ``depth``), ``conv_id`` (smallest
    conversation that begins so), ``parent_conv_id`` (that of the beginning one turn shorter; null at depth 0), ``n_convs``, ``n_children``,
    ``n_leaves`` (beginnings under it, itself included, that no conversation continues) and ``saved_chars``: how many characters of
    its last turn and all under it need not be processed again, when each beginning is processed once. The second
    has ``depth`` and ``node`` of every conversation's whole length, by ``conv_id``.

    Turns are ordered by number, role and text, nulls first; repeated rows are turns of their own. Null roles and texts are empty; rows with
    a null id belong to no conversation and are left out. Other columns are not used. Empty tables give empty results.

    Beginnings are equal if their last turns are and the beginnings before those. That is checked for every group of equal fingerprints, on the stored
    turns; should two different ones meet, all are fingerprinted anew from another seed.
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    rows = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("conv"), F.col(turn_col).alias("turn"), text(role_col).alias("role"), text(text_col).alias("text")
    )
    branches = branches.groupBy(F.col("conv").cast("long").alias("conv")).agg(F.min(F.struct(F.col("base").cast("long").alias("base"), F.col("at").cast("long").alias("at"))).alias("b"))
    branches = branches.select("conv", "b.base", "b.at")
    seed, clash = 0, True
    while clash:
        seed += 1
        marks = rows.select(F.xxhash64(F.lit(seed), "role", "text").alias("mark"), "role", "text").distinct().groupBy("mark").count()
        paths = saved(_paths(saved(stored_turns(rows, seed)), branches))
        same = [F.min("parent") != F.max("parent"), F.min("mark") != F.max("mark")]
        nodes = saved(
            paths.groupBy("depth", "node").agg(
                F.min("conv").alias("conv"),
                F.count(F.lit(1)).alias("n_convs"),
                F.min("parent").alias("parent"),
                F.count(F.when(F.col("size") == F.col("depth"), 1)).alias("ends"),
                (same[0] | same[1]).alias("clash"),
            )
        )
        clash = not (marks.where("count > 1").isEmpty() and nodes.where("clash").isEmpty())

    # A conversation is the smallest one of a node from some depth on. Up to there it shares all turns with smaller ones.
    owners = nodes.groupBy("conv").agg(F.min("depth").alias("depth"), F.max((F.col("ends") == F.col("n_convs")).cast("long")).alias("leaf"))
    owners = saved(owners.join(paths.select("conv", "depth", "before"), ["conv", "depth"]).toDF("conv", "first", "leaf", "shared"))
    following = F.col("depth") + 1
    under = paths.join(owners, "conv", "left").groupBy("depth", "node").agg(
        F.count(F.when((F.col("first") <= following) & (following <= F.col("size")), 1)).alias("n_children"),
        F.sum(F.coalesce("leaf", F.lit(0))).alias("n_leaves"),
        F.sum(F.greatest(F.lit(0), F.coalesce("shared", "total") - F.col("before"))).alias("saved_chars"),
    )
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"), F.col("conv").alias("parent_conv_id"))
    tree = nodes.join(under, ["depth", "node"]).join(parents, ["depth", "parent"], "left").select(
        "depth", "node", F.col("conv").alias("conv_id"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars"
    )
    return tree, paths.where("size = depth").select("depth", "node", F.col("conv").alias("conv_id"))
