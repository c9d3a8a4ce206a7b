"""Whitening of embeddings: uncorrelated components of unit variance.

Centred rows are laid into the blocks of a distributed matrix. Its transpose
times itself gives the scatter of all dimensions, whose eigenvectors a single
machine finds, since it is only as large as a vector is long. The matrix times
the scaled eigenvectors projects every row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import checkpointed, read_table

COMPONENTS = 8
BLOCK_ROWS = 1024
#: Blocks that one task multiplies when two matrices meet along their rows.
BLOCKS_PER_TASK = 64
#: Whole steps in one unit of an embedding, and what keeps them above zero.
STEPS, SHIFT = 1024, 100_000
_PLACE = (1 << 33) - 1


def whole_steps(vector: Column) -> Column:
    """An embedding in whole steps, so that its sums are exact."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS).cast("long") + SHIFT)


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and all its entries are numbers."""
    number = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))
    return F.coalesce(F.forall(vector, number), F.lit(False))


def _blocks(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Lays rows that come in the order of their places into one zero-filled matrix for each block."""

    def lay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, matrix = -1, np.empty(0)
        whole = lambda: pa.record_batch({"block": pa.array([number], pa.int32()), "entries": pa.array([matrix.tobytes()], pa.binary())})
        for batch in batches:
            if not batch.num_rows:
                continue
            blocks, places = (batch.column(name).to_numpy() for name in ("block", "place"))
            entries = batch.column("centred").flatten().to_numpy().reshape(len(blocks), -1)
            for rows in np.split(np.arange(len(blocks)), np.flatnonzero(np.diff(blocks)) + 1):
                if blocks[rows[0]] != number:
                    if number >= 0:
                        yield whole()
                    number, matrix = int(blocks[rows[0]]), np.zeros((size, entries.shape[1]))
                matrix[places[rows]] = entries[rows]
        if number >= 0:
            yield whole()

    return lay


def _scatter(matrix: BlockMatrix, blocks: int) -> np.ndarray:
    """The transpose of a matrix times itself; many tasks share the rows."""
    turned = matrix.transpose()
    splits = max(1, blocks // BLOCKS_PER_TASK)
    product = turned._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def whiten(rows: DataFrame, vector: str, components: int = COMPONENTS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Project vectors of whole numbers on their strongest components, each scaled to variance one.

    In place of the vector, rows get a struct `whitening`:

    - `count`: vectors taken, of which the fit is made;
    - `deviation`: squared distance from the mean, times the squared count; null if it is too large for a long;
    - `values`: the row's components, strongest first;
    - `explained`: each component's share of the whole variance, null if there is none;
    - `identity_error`: the largest gap between the covariance of `values` and the identity.

    A component without variance is 0 in all rows. Null vectors, and those of
    another length than most, give no row. Repeated rows count and stay; without
    vectors there are no rows. Other columns may have any names.
    """
    spark = rows.sparkSession
    others = [F.col(f"`{c}`") for c in rows.columns if c != vector]
    kept = checkpointed(rows.filter(F.col(vector).isNotNull()).select(F.struct(F.lit(0), *others).alias("row"), F.col(vector).alias("x")))
    dimensions = kept.agg(F.mode(F.size("x"), True)).first()[0] or 0
    place = F.monotonically_increasing_id()
    kept = kept.withColumn("at", place).filter(F.size("x") == dimensions)
    count, last = kept.agg(F.count("*"), F.max(F.col("at").bitwiseAND(_PLACE))).first()
    fields = "count long, deviation long, values array<double>, explained array<double>, identity_error double"
    if not count or not dimensions:
        return rows.drop(vector).withColumn("whitening", F.lit(None).cast(f"struct<{fields.replace(' ', ':').replace(',:', ',')}>")).limit(0)

    sums = dict(kept.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col")).collect())
    totals = F.lit([sums[k] for k in range(dimensions)]).cast("array<long>")
    gaps = F.zip_with("x", totals, lambda x, s: x * count - s)
    # Each task's rows begin a block of their own; what it leaves empty counts as zeros.
    blocks_a_task = last // block_rows + 1
    within = F.col("at").bitwiseAND(_PLACE)
    placed = kept.select(
        (F.shiftright("at", 33) * blocks_a_task + F.floor(within / block_rows)).cast("int").alias("block"),
        (within % block_rows).cast("int").alias("place"),
        "row",
        gaps.alias("gaps"),
    )
    tasks = kept.rdd.getNumPartitions()
    n_blocks = tasks * blocks_a_task
    centred = placed.select("block", "place", F.transform("gaps", lambda g: g / count).alias("centred"))
    entries = centred.mapInArrow(_blocks(block_rows), "block int, entries binary").rdd.map(
        lambda r: ((r.block, 0), Matrices.dense(block_rows, dimensions, np.frombuffer(r.entries).reshape(block_rows, -1).ravel("F")))
    )
    matrix = BlockMatrix(entries, block_rows, dimensions, n_blocks * block_rows, dimensions).persist(StorageLevel.MEMORY_AND_DISK)

    variances, vectors = np.linalg.eigh(_scatter(matrix, n_blocks) / count)
    strongest = np.argsort(variances)[::-1][:components]
    whole, variances, vectors = variances.sum(), variances[strongest], vectors[:, strongest]
    real = variances > whole * dimensions * np.finfo(float).eps
    scaled = np.where(real, vectors / np.sqrt(np.where(real, variances, 1)), 0)
    turn = spark.sparkContext.parallelize([((0, 0), Matrices.dense(*scaled.shape, scaled.ravel("F")))], 1)
    projected = matrix.multiply(BlockMatrix(turn, *scaled.shape, *scaled.shape)).persist(StorageLevel.MEMORY_AND_DISK)
    gap = np.abs(_scatter(projected, n_blocks) / count - np.eye(len(real)))[np.ix_(real, real)].max(initial=0)

    values = spark.createDataFrame(
        projected.blocks.map(lambda b: (b[0][0], b[1].toArray().tolist())), "block int, values array<array<double>>"
    ).select("block", F.posexplode("values").alias("place", "values"))
    squares = F.transform("gaps", lambda g: F.try_multiply(g, g))
    deviation = F.aggregate(squares, F.lit(0).cast("long"), lambda a, b: F.try_add(a, b))
    return placed.select("block", "place", "row", deviation.alias("deviation")).join(values, ["block", "place"]).select(
        *[F.col("row").getField(c).alias(c) for c in rows.columns if c != vector],
        F.struct(
            F.lit(count).cast("long").alias("count"),
            "deviation",
            "values",
            F.lit([float(v / whole) if whole > 0 else None for v in variances]).cast("array<double>").alias("explained"),
            F.lit(float(gap)).alias("identity_error"),
        ).alias("whitening"),
    )


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every sound embedding's strongest components, one row for each.

    Embeddings that are null or hold anything but finite numbers are left out.
    """
    sound = read_table(spark, sf_dir, "embeddings").filter(is_finite(F.col("embedding")))
    found = whiten(sound.select("vec_id", whole_steps(F.col("embedding")).alias("steps")), "steps")
    each = F.arrays_zip("whitening.values", "whitening.explained")
    return found.select("vec_id", "whitening", F.posexplode(each).alias("place", "component")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.col("whitening.count").alias("n"),
        "whitening.deviation",
        F.col("component.values").alias("whitened"),
        F.col("component.explained").alias("explained"),
        "whitening.identity_error",
    )
