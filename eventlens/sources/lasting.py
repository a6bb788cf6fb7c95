"""Tables that outlast the runs that change them.

Rows lie in folders of Parquet files that are never changed once written. A small numbered listing says which folders
count. A change takes effect when the next listing appears, so readers see all of it or nothing, and a run that stops
halfway leaves only folders that nobody reads. One run at a time may change a set of tables.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Older listings that stay for readers who still use them.
KEPT_LISTINGS = 10
#: A part is folded once this many of its newest folders are together about as large as the one before them.
FOLD_AT = 4


@dataclass
class Listing:
    """``tables``: table, part (a date, or "all") and [folder, bytes] of its folders, oldest first. ``notes``: what the writer must remember."""

    number: int = 0
    tables: dict[str, dict[str, list]] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


class LastingTables:
    """The tables under the folder ``root``, in any file system that Spark can write."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._made: set[str] = set()
        self._replaced: list[str] = []

    def _path(self, *parts: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(posixpath.join(self.root, *parts))

    def _files(self):
        return self._path("listings").getFileSystem(self.spark._jsc.hadoopConfiguration())

    def newest(self) -> Listing:
        """The listing in force; an empty one if nothing was ever published."""
        if not self._files().exists(self._path("listings")):
            return Listing()
        names = [status.getPath().getName() for status in self._files().listStatus(self._path("listings"))]
        number = max((int(name.removesuffix(".json")) for name in names if name.endswith(".json")), default=0)
        if not number:
            return Listing()
        stream = self._files().open(self._path("listings", f"{number}.json"))
        try:
            return Listing(**json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")))
        finally:
            stream.close()

    def read(self, name: str, schema: T.StructType, parts: Iterable[str] | None = None, listing: Listing | None = None) -> DataFrame:
        """The rows of a table, or of some ``parts`` of it: other parts' files are not even listed."""
        own = (listing or self.newest()).tables.get(name, {})
        folders = [folder for part in (own if parts is None else parts) for folder, _ in own.get(part, [])]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(posixpath.join(self.root, "rows", folder) for folder in folders))

    def add(self, listing: Listing, name: str, rows: DataFrame, by: Column | None = None, order: Iterable[str] = (), replace: bool = False) -> Listing:
        """Write ``rows`` to a folder of its own and enter it in ``listing`` (not yet in force), by the date ``by`` of the rows.

        Files are sorted by ``order``. ``replace`` drops what the table held.
        """
        folder = uuid.uuid4().hex
        self._made.add(folder)
        part = F.lit("all") if by is None else by.cast("string")
        path = posixpath.join(self.root, "rows", folder)
        rows = rows.withColumn("part", part).hint("rebalance", "part").sortWithinPartitions("part", *order)
        rows.write.partitionBy("part").parquet(path)
        if replace:
            self._replaced += [old for entries in listing.tables.get(name, {}).values() for old, _ in entries]
            listing.tables[name] = {}
        for part in self._files().listStatus(self._path("rows", folder)):
            name_of = part.getPath().getName()
            if part.isDirectory():
                size = self._files().getContentSummary(part.getPath()).getLength()
                listing.tables.setdefault(name, {}).setdefault(name_of.removeprefix("part="), []).append([f"{folder}/{name_of}", size])
        return listing

    def publish(self, listing: Listing) -> None:
        """Put ``listing`` in force."""
        listing.number += 1
        files, last = self._files(), self._path("listings", f"{listing.number}.json")
        if files.exists(last):
            raise RuntimeError(f"{self.root} was changed by another run")
        draft = self._path("listings", f"{uuid.uuid4().hex}.draft")
        stream = files.create(draft)
        stream.write(bytearray(json.dumps(vars(listing)).encode()))
        stream.close()
        if not files.rename(draft, last):
            raise RuntimeError(f"{self.root} was changed by another run")
        self._made.add(str(listing.number))
        old = str(listing.number - KEPT_LISTINGS)
        if old in self._made:
            files.delete(self._path("listings", f"{old}.json"), False)

    def fold(self, name: str, schema: T.StructType, order: list[str], rows_per_file: int, everything: bool = False) -> None:
        """Rewrite parts that lie in many folders, so that reading them stays cheap.

        Of each part, the newest folders are folded into one when they are about as large as the one before them: a row is
        rewritten only a few times, however many batches follow. With ``everything``, all parts in several folders are. A part
        then has one file for every ``rows_per_file`` rows begun. Folders that the last folding replaced are removed now, as readers
        may have been using them until then; those that earlier runs made stay where they are.
        """
        self.remove_replaced()
        listing = self.newest()
        chosen = {part: len(entries) if everything else _newest(entries) for part, entries in listing.tables.get(name, {}).items()}
        chosen = {part: many for part, many in chosen.items() if many > 1}
        if not chosen:
            return
        own, folder, rows = listing.tables[name], uuid.uuid4().hex, None
        for part, many in chosen.items():
            at = [posixpath.join(self.root, "rows", old) for old, _ in own[part][-many:]]
            one = self.spark.read.schema(schema).parquet(*at).withColumn("part", F.lit(part))
            rows = one if rows is None else rows.union(one)
        first, file = 0, F.lit(0)
        for part, count in sorted(rows.groupBy("part").count().collect()):  # one row a date
            files = -(-count // rows_per_file)
            file = F.when(F.col("part") == part, F.lit(first) + F.pmod(F.xxhash64(*order), F.lit(files))).otherwise(file)
            first += files
        folded = rows.repartitionById(first, file.cast("int")).sortWithinPartitions("part", *order)
        folded.write.partitionBy("part").parquet(posixpath.join(self.root, "rows", folder))
        self._made.add(folder)
        for part, many in chosen.items():
            self._replaced += [old for old, _ in own[part][-many:]]
            size = self._files().getContentSummary(self._path("rows", folder, f"part={part}")).getLength()
            own[part][-many:] = [[f"{folder}/part={part}", size]]
        self.publish(listing)

    def remove_replaced(self) -> None:
        """Delete the folders that this run made and later replaced."""
        for old in self._replaced:
            if old.split("/")[0] in self._made:
                self._files().delete(self._path("rows", old), True)
        self._replaced = []


def _newest(entries: list) -> int:
    """How many of the newest folders to fold: 0, or ``FOLD_AT`` at least."""
    many, total = 0, 0
    for _, size in reversed(entries):
        if many and size > 2 * total:
            break
        many, total = many + 1, total + size
    return many if many >= FOLD_AT else 0
