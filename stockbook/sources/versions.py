"""A ledger of versions: stock, sales and deliveries change together, and jobs build on the newest state.

A ledger is a folder. Each version names the Parquet folders that make up every
table, so a job writes only what it adds or changes and all else is shared with
earlier versions. A version counts once its one small marker is complete; that
is written last, so a run stopped at any point leaves the version before it in
place. One job at a time may write to a ledger.

    version = newest(spark, ledger)
    read_table(spark, version, "products")      # any report job takes a version in place of a data folder
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import schemas
from .tables import read_markers, read_path, table_path, write_marker, write_table

TABLES = ("products", "sale_records", "deliveries")
#: So many parts of one level become one part of the next, so each row is written again only now and then.
MERGE = 8
MARKER = "number bigint, batch string, inputs string, folder string, tables map<string,array<struct<path:string,changes:boolean,level:int>>>"


class Part(NamedTuple):
    """A folder of rows of a table; if it ``changes`` the table, they replace rows with their ids."""

    path: str
    changes: bool = False
    level: int = 0


#: Level of stored tables, which are never written again.
STORED = -1


@dataclass(frozen=True)
class Version:
    """``folder`` holds what only this version wrote; ``tables`` names the parts of each table."""

    number: int
    batch: str
    inputs: str | None
    folder: str
    tables: dict[str, list[Part]]

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """The whole table with its declared schema; empty if no version has written it."""
        declared, parts = schemas.TABLES[name], self.tables.get(name, [])
        whole, changed = ([p.path for p in parts if p.changes == changes] for changes in (False, True))
        if not whole:
            return spark.createDataFrame([], declared)
        rows = read_path(spark, whole[0], declared)
        if whole[1:]:
            rows = rows.unionByName(spark.read.schema(declared).parquet(*whole[1:]))
        if not changed:
            return rows
        last = last_changes(spark, changed).select(*declared.names)
        return rows.join(last.select("id"), "id", "left_anti").unionByName(last).select(*declared.names)


def last_changes(spark: SparkSession, paths: list[str]) -> DataFrame:
    """For each id its row in the last of some folders that has it."""
    parts = [spark.read.parquet(path) for path in paths]
    rows = reduce(DataFrame.unionByName, (part.withColumn("_at", F.lit(i)) for i, part in enumerate(parts)))
    return rows.groupBy("id").agg(F.max_by(F.struct(*parts[0].columns), "_at").alias("_row")).select("_row.*")


def of_folder(data_dir: str) -> Version:
    """The stored tables of a data folder, as the version that comes before all others."""
    return Version(0, "", None, data_dir, {name: [Part(table_path(data_dir, name), level=STORED)] for name in TABLES})


@dataclass
class Draft:
    """What a job reads and writes for the version it makes."""

    spark: SparkSession
    before: Version
    folder: str
    tables: dict[str, list[Part]] = field(default_factory=dict)

    def read(self, name: str) -> DataFrame:
        """A table as the version before has it."""
        return self.before.read(self.spark, name)

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Store a table that belongs to this version only, such as outcomes or rejected requests."""
        write_table(rows, f"{self.folder}/{name}")
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        stored = self.write(name, rows)
        self.tables[name] = [Part(f"{self.folder}/{name}", level=STORED)]
        return stored

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Add rows with new ids; columns beyond the table's own stay beside them."""
        return self._add(name, rows, Part(f"{self.folder}/{name}_appended"))

    def change(self, name: str, rows: DataFrame) -> DataFrame:
        """Give new values to the rows with these ids; rows with other ids are added."""
        return self._add(name, rows, Part(f"{self.folder}/{name}_changed", changes=True))

    def _add(self, name: str, rows: DataFrame, part: Part) -> DataFrame:
        write_table(rows, part.path)
        parts = self.tables.get(name, self.before.tables.get(name, []))
        own, others = ([p for p in parts if (p.changes == part.changes) == same] for same in (True, False))
        own.append(part)
        while len(own) >= MERGE and len({p.level for p in own[-MERGE:]}) == 1 and own[-1].level != STORED:
            paths, level = [p.path for p in own[-MERGE:]], own[-1].level + 1
            merged = Part(f"{part.path}_{level}", part.changes, level)
            write_table(last_changes(self.spark, paths) if part.changes else self.spark.read.parquet(*paths), merged.path)
            own[-MERGE:] = [merged]
        self.tables[name] = others + own
        return self.spark.read.parquet(part.path)


def _versions(spark: SparkSession, ledger: str) -> DataFrame | None:
    return read_markers(spark, f"{ledger}/versions/*", MARKER)


def _last(found: DataFrame | None) -> Version | None:
    """The version with the highest number."""
    row = None if found is None else found.agg(F.max_by(F.struct("*"), "number")).first()[0]
    if row is None:
        return None
    return Version(row["number"], row["batch"], row["inputs"], row["folder"], {name: [Part(*p) for p in parts] for name, parts in row["tables"].items()})


def newest(spark: SparkSession, ledger: str) -> Version | None:
    """The newest complete version, if any."""
    return _last(_versions(spark, ledger))


def of_batch(spark: SparkSession, ledger: str, batch: str) -> Version | None:
    """The version that a batch made, if it is complete."""
    found = _versions(spark, ledger)
    return None if found is None else _last(found.filter(F.col("batch") == batch))


def commit(spark: SparkSession, ledger: str, build: Callable[[Draft], None], before: Version, batch: str | None = None, inputs: str | None = None) -> Version:
    """Run ``build`` on the version ``before`` and commit what it writes as the newest one.

    A named ``batch`` is applied once: if a complete version has its name, that is
    returned, or an error is raised if that was made from other ``inputs``.
    """
    if batch and (done := of_batch(spark, ledger, batch)):
        if done.inputs != inputs:
            raise ValueError(f"batch {batch} was committed from other input files; give new input a new name")
        return done
    last = newest(spark, ledger)
    name = uuid.uuid4().hex
    draft = Draft(spark, before, f"{ledger}/tables/{name}")
    build(draft)
    if newest(spark, ledger) != last:
        raise RuntimeError(f"another job has changed {ledger} meanwhile; run this one again")
    version = Version(last.number + 1 if last else 1, batch or name, inputs, draft.folder, {**before.tables, **draft.tables})
    write_marker(spark, f"{ledger}/versions/{name}", tuple(vars(version).values()), MARKER)
    return version


def content_digest(tables: dict[str, DataFrame]) -> str:
    """A digest of all values of some tables, whatever their files, order and partitions."""
    parts = [
        rows.select(F.lit(name).alias("name"), *(F.xxhash64(F.lit(seed), *rows.columns).cast("decimal(38,0)").alias(f"h{seed}") for seed in (1, 2)))
        for name, rows in tables.items()
    ]
    sums = reduce(DataFrame.unionByName, parts).groupBy("name").agg(F.count("*").alias("n"), F.sum("h1").alias("a"), F.sum("h2").alias("b"))
    one = F.concat_ws(":", "name", "n", "a", "b")
    return sums.agg(F.sha2(F.concat_ws("/", F.array_sort(F.collect_list(one))), 256)).first()[0]
