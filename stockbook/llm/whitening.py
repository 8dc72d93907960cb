"""Whitening: vectors turned and scaled so that their components are uncorrelated and vary alike.

Centred vectors are the rows of a distributed block matrix. The product of its
transpose with itself gives the covariance, small enough to take apart on the
driver; a second product projects all rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.sequence import number_rows
from .tables import read_corpus_table, stored

COMPONENTS = 32
#: Rows of a block at least, and blocks at most: the driver keeps a list of the blocks.
BLOCK_ROWS, BLOCKS = 1024, 1 << 16
#: Components whose variance is a smaller share of the largest one are rounding errors.
FLAT = 1e-10


def with_numbers(rows: DataFrame, column: str) -> DataFrame:
    """Rows whose vector is not null, holds finite numbers only and has the length that most vectors have.

    Of equally frequent lengths the largest counts. Vectors without entries are left out.
    """
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    whole = rows.filter(F.col(column).isNotNull() & (F.size(column) > 0)).filter(F.forall(column, lambda x: number(x.cast("double"))))
    usual = whole.groupBy(F.size(column).alias("length")).count().agg(F.max_by("length", F.struct("count", "length"))).first()[0]
    return whole.filter(F.size(column) == (usual or 0))


def _blocks(rows: DataFrame, n: int, width: int) -> BlockMatrix:
    """``vector`` (an array) of each row as row ``index`` of a matrix whose blocks hold whole rows."""
    vectors = rows.select("index", array_to_vector("vector").alias("vector"))
    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(vectors, "vector"), n, width)
    return matrix.toBlockMatrix(max(BLOCK_ROWS, -(-n // BLOCKS)), width)


def _covariance(centred: BlockMatrix, n: int, width: int) -> np.ndarray:
    """Of centred rows, which are summed in as many groups as there are shuffle partitions."""
    parts = int(SparkSession.active().conf.get("spark.sql.shuffle.partitions"))
    # BlockMatrix.multiply does not offer the number of groups in Python; with one group a single task would read all rows.
    product = centred.transpose()._java_matrix_wrapper.call("multiply", centred._java_matrix_wrapper._java_model, parts)
    return BlockMatrix(product, width, width).toLocalMatrix().toArray() / n


def whiten(rows: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """All columns of ``rows`` with ``whitened``, ``explained`` and ``identity_error``, replacing columns of these names.

    ``vector`` holds arrays of finite doubles of one length; ``with_numbers`` finds
    such rows. ``whitened`` lists the first principal components, by falling
    variance, each scaled to variance 1; ``explained`` lists their shares of the
    variance. ``identity_error`` is the largest entry by which the covariance of
    ``whitened`` misses the identity. There are fewer components than asked for if
    the vectors do not vary in as many directions, and none if all are equal. Rows
    may repeat; a column ``index`` is replaced and dropped.
    """
    rows = rows.drop("whitened", "explained", "identity_error", "index")
    # Any order will do, so long as every row has a place of its own.
    numbered = number_rows(rows.withColumn("_hash", F.xxhash64(*rows.columns)), ["_hash"], "index").drop("_hash").withColumn("index", F.col("index") - 1)
    first = numbered.select(F.size("vector")).first()
    if first is None:
        return rows.selectExpr("*", "array(0D) AS whitened", "array(0D) AS explained", "0D AS identity_error")
    n, width = numbered.count(), first[0]
    mean = numbered.agg(*(F.avg(F.get("vector", F.lit(i))).alias(f"m{i}") for i in range(width))).select(F.array(*(f"m{i}" for i in range(width)))).first()[0]
    centred = numbered.select("index", F.zip_with("vector", F.lit(mean), lambda x, m: x - m).alias("vector"))
    matrix = _blocks(centred, n, width)
    variances, directions = np.linalg.eigh(_covariance(matrix, n, width))
    variances, directions = variances[::-1], directions[:, ::-1]
    kept = min(components, int((variances > FLAT * max(variances[0], 0)).sum()))
    if not kept:
        return numbered.drop("index").selectExpr("*", "CAST(array() AS array<double>) AS whitened", "CAST(array() AS array<double>) AS explained", "0D AS identity_error")
    scaled = directions[:, :kept] / np.sqrt(variances[:kept])
    turn = SparkSession.active().sparkContext.parallelize([((0, 0), Matrices.dense(width, kept, scaled.ravel("F")))], 1)
    projected = matrix.multiply(BlockMatrix(turn, width, kept))
    found = projected.toIndexedRowMatrix().rows.map(lambda r: (r.index, r.vector.toArray().tolist())).toDF("index long, vector array<double>")
    found = stored(found, "whitened")
    error = np.abs(_covariance(_blocks(found, n, kept), n, kept) - np.eye(kept)).max()
    return numbered.join(found.withColumnRenamed("vector", "whitened"), "index").drop("index").withColumns(
        {"explained": F.lit((variances[:kept] / variances.sum()).tolist()), "identity_error": F.lit(float(error))}
    )


def exact_deviation(vector: Column, n: int, sums: list[int]) -> Column:
    """Squared distance of a vector of whole numbers from the mean of ``n``, times ``n`` squared; null beyond 64 bits."""
    wide = lambda x: x.cast("decimal(38,0)")
    apart = F.zip_with(vector, F.lit(sums).cast("array<bigint>"), lambda x, s: (x * F.lit(n) - s).cast("decimal(19,0)"))
    return F.aggregate(apart, wide(F.lit(0)), lambda total, d: wide(total + d * d)).try_cast("long")


def whiten_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each component of every embedding, whitened after rounding to sixty-fourths."""
    rows = with_numbers(read_corpus_table(spark, data_dir, "embeddings").select("vec_id", "embedding"), "embedding")
    steps = F.transform("embedding", lambda c: F.floor(64 * c.cast("double")) + 1_000_000)
    rows = rows.select("vec_id", steps.alias("steps"))
    width = (rows.select(F.size("steps")).first() or [0])[0]
    n, *sums = rows.agg(F.count("*"), *(F.sum(F.get("steps", F.lit(i))) for i in range(width))).first()
    found = whiten(rows.withColumn("vector", F.col("steps").cast("array<double>")))
    found = found.withColumn("deviation", exact_deviation(F.col("steps"), n, sums) if n else F.lit(0).cast("long"))
    return found.select("vec_id", "deviation", "explained", "identity_error", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened", F.get("explained", "at").alias("explained"), "identity_error"
    )
