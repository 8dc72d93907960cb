"""Reading the ledger tables with their declared schemas, and writing snapshots.

A table lives at ``{data_dir}/{name}.parquet`` (a file or a folder of part files).
Reads never infer types: the stored schema is checked against the declared one
and a missing column or a different type is an error, so a drifted file fails
loudly instead of turning into NULLs downstream.
"""

from __future__ import annotations

import time
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import schemas


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(found, declared, where: str) -> None:
    stored = {f.name: f.dataType for f in found.fields}
    for field in declared.fields:
        if field.name not in stored:
            raise SchemaMismatch(f"{where}: column {field.name!r} is missing")
        if stored[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{where}: column {field.name!r} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )


def read_path(spark: SparkSession, path: str, declared, strict: bool = True) -> DataFrame:
    """Read Parquet at ``path`` with the declared schema (footer check first)."""
    if strict:
        check_schema(spark.read.parquet(path).schema, declared, path)
    return spark.read.schema(declared).parquet(path)


def check_files(spark: SparkSession, path: str, declared) -> None:
    """Check every file of a stored table, not just the one that Spark takes the schema from.

    Merging all footers finds columns of another type. A file without a value in
    some column may lack it, so only such files are opened one by one.
    """
    try:
        check_schema(spark.read.option("mergeSchema", True).parquet(path).schema, declared, path)
    except (PySparkException, Py4JJavaError) as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        raise SchemaMismatch(f"{path}: files differ in their column types") from error
    filled = [F.count(F.col(f"`{name}`")).alias(name) for name in declared.names]
    counts = spark.read.schema(declared).parquet(path).groupBy(F.col("_metadata.file_path").alias("_file")).agg(*filled)
    for row in counts.where(" OR ".join(f"`{name}` = 0" for name in declared.names)).select("_file").toLocalIterator():
        check_schema(spark.read.parquet(row["_file"]).schema, declared, row["_file"])


def read_table(spark: SparkSession, source, name: str, strict: bool = True) -> DataFrame:
    """A table of a data folder, or of a ledger version (see ``versions``) given in its place."""
    if not isinstance(source, str):
        return source.read(spark, name)
    return read_path(spark, table_path(source, name), schemas.TABLES[name], strict)


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read a table as a file stream.

    ``data_dir/name.parquet`` may be one file (then the folder is watched for that
    file name) or a folder that receives new part files over time; which one it
    is comes from Spark's own file listing, so any Hadoop file system works.
    """
    path = table_path(data_dir, name)
    # By default a file that is a week older than the newest one seen is ignored for good.
    reader = spark.readStream.schema(schemas.TABLES[name]).option("maxFileAge", "36500d")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_single_file(spark, path, schemas.TABLES[name]):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
    return reader.parquet(path)


def _is_single_file(spark: SparkSession, path: str, declared) -> bool:
    """True when ``path`` is one Parquet file rather than a folder of part files."""
    try:
        files = spark.read.schema(declared).parquet(path).inputFiles()
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/"))


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    This is the cluster's ``spark.checkpoint.dir``. Only a local session that has
    none gets a fresh folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        import tempfile

        root = tempfile.mkdtemp(prefix="stockbook-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never-used folder for one run of ``job`` under the shared root."""
    return f"{work_root(spark)}/stockbook/{job}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str) -> None:
    """Write a snapshot to a location that must not exist yet (never over an input)."""
    df.write.mode("errorifexists").parquet(path)


MANIFEST = "table string, inputs string"


def publish(spark: SparkSession, root: str, frames: dict[str, DataFrame], inputs: str = "") -> str:
    """Write every frame into a new version folder, then commit it with a manifest.

    Readers take the newest version whose ``_MANIFEST`` exists, so a half-written
    refresh is never visible and earlier versions stay readable until then.
    ``inputs`` is a digest by which they can tell what the version was made from.
    """
    version = f"{root.rstrip('/')}/v={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    for name, frame in frames.items():
        write_table(frame, f"{version}/{name}")
    manifest = spark.createDataFrame([(name, inputs) for name in frames], MANIFEST)
    manifest.coalesce(1).write.mode("errorifexists").json(f"{version}/_MANIFEST")
    return version


def latest_version(spark: SparkSession, root: str, inputs: str | None = None) -> str | None:
    """The folder of the newest complete version that ``publish`` wrote under ``root``, or wrote there from ``inputs``, if any."""
    manifests = read_markers(spark, f"{root.rstrip('/')}/v=*/_MANIFEST", MANIFEST)
    if manifests is None:
        return None
    if inputs is not None:
        manifests = manifests.where(F.col("inputs") == inputs)
    newest = manifests.agg(F.max("_metadata.file_path")).first()[0]
    return newest and newest.partition("/_MANIFEST")[0]


def read_markers(spark: SparkSession, pattern: str, schema: str) -> DataFrame | None:
    """Rows of the markers that match a path pattern; one that was not written to its end holds none."""
    try:
        return spark.read.schema(schema).json(pattern)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def write_marker(spark: SparkSession, path: str, row: tuple, schema: str) -> None:
    """Write one row as one file, which appears complete or not at all."""
    spark.createDataFrame([row], schema).coalesce(1).write.mode("errorifexists").json(path)


COMMIT = "attempt string, inputs string"


def _commits(spark: SparkSession, root: str) -> list:
    found = read_markers(spark, f"{root}/_COMMITTED-*", COMMIT)
    return found.collect() if found else []


def committed(spark: SparkSession, root: str) -> str | None:
    """The attempt folder committed under ``root`` by ``run_once``, if any."""
    return min((row["attempt"] for row in _commits(spark, root)), default=None)


def input_digest(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the paths, sizes and modification times of all files of some tables."""
    digest = None
    for path in paths:
        files = spark.read.parquet(path).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
        digest = files if digest is None else digest.unionByName(files)
    one = F.xxhash64("file_path", "file_size", "file_modification_time").cast("decimal(38,0)")
    row = digest.distinct().agg(F.count("*"), F.sum(one)).first()
    return f"{row[0]}:{row[1]}"


def run_once(spark: SparkSession, root: str, build, inputs: str | None = None) -> str:
    """Run ``build(folder)`` into a fresh attempt folder and commit it, unless ``root`` is committed.

    ``build`` writes any number of tables under the folder it is given. A marker
    naming that folder is written last, under a name of its own, so a run stopped
    at any moment commits nothing and blocks no later run, and a rerun returns
    the committed folder instead of applying anything twice. Returns that folder.
    If ``inputs`` differs from what the committed run was given, that is an error.
    """
    for row in sorted(_commits(spark, root))[:1]:
        if row["inputs"] != inputs:
            raise ValueError(f"{root} was committed from other input files; give new input a new name")
        return row["attempt"]
    name = uuid.uuid4().hex
    folder = f"{root}/attempt={name}"
    build(folder)
    write_marker(spark, f"{root}/_COMMITTED-{name}", (folder, inputs), COMMIT)
    return folder


def committed_attempts(spark: SparkSession, pattern: str) -> list[str]:
    """Committed attempt folders of every root matching ``pattern`` (one small row each)."""
    return sorted(row["attempt"] for row in _commits(spark, pattern))
