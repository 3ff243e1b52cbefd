"""Keyed result tables kept up to date by micro-batches, as immutable versions of their parts.

A result is divided into parts, for example by month. A batch writes its changed keys once, then new
versions of the parts that they fall into, and last an index that names the newest version of every
part. So the work of a batch depends on the parts it touches and not on the whole result. Readers
follow the newest index and always see a complete table; a replayed batch rewrites its own version.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_VERSION_PREFIX = "v="


def _folders(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, [s.getPath() for s in fs.listStatus(path)] if fs.exists(path) else []


def _index(spark: SparkSession, root: str, before: int = None) -> dict:
    """The newest version of each part, by the newest complete index (older than `before` if given)."""
    fs, folders = _folders(spark, root)
    numbers = sorted((int(p.getName().removeprefix(_VERSION_PREFIX)) for p in folders if p.getName().startswith(_VERSION_PREFIX)), reverse=True)
    for number in numbers:
        path = f"{_version(root, number)}/index"
        done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
        if (before is None or number < before) and fs.exists(done):
            return {r["part"]: r["version"] for r in spark.read.schema("part string, version bigint").json(path).collect()}
    return {}


def _version(root: str, number: int) -> str:
    return f"{root.rstrip('/')}/{_VERSION_PREFIX}{number:012d}"


def _read_parts(spark: SparkSession, root: str, schema: str, index: dict) -> DataFrame:
    paths = [f"{_version(root, number)}/data/part={part}" for part, number in index.items()]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_latest(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The whole result as of the last batch, or an empty table of `schema` before the first one."""
    return _read_parts(spark, root, schema, _index(spark, root))


def replace_keys(*keys: str) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """A way to combine old rows with changed ones: a changed row takes the place of the row with its key."""

    def combine(old: DataFrame, changed: DataFrame) -> DataFrame:
        now = changed.select(*(F.col(k).alias(f"_{k}") for k in keys))
        same = [old[k].eqNullSafe(now[f"_{k}"]) for k in keys]
        return old.join(now, same, "left_anti").unionByName(changed)

    return combine


def write_version(
    spark: SparkSession, changed: DataFrame, root: str, schema: str, batch_id: int, part: Column, combine: Callable[[DataFrame, DataFrame], DataFrame]
) -> None:
    """Write version `batch_id` of the parts that `changed` touches.

    `part` names the part of a row; it should have few values, each fit for a folder's name.
    `combine(old, changed)` gives the new rows of these parts from the old ones and the changes.
    """
    folder = _version(root, batch_id)
    changed.write.mode("overwrite").parquet(f"{folder}/changes")
    changes = spark.read.schema(changed.schema).parquet(f"{folder}/changes")
    touched = [r["part"] for r in changes.select(part.cast("string").alias("part")).distinct().collect()]
    index = _index(spark, root, before=batch_id)
    if touched:
        old = _read_parts(spark, root, schema, {p: v for p, v in index.items() if p in touched})
        rows = combine(old, changes.select(*old.columns)).withColumn("part", part.cast("string"))
        rows.repartition("part").write.mode("overwrite").partitionBy("part").parquet(f"{folder}/data")
    rows = list((index | dict.fromkeys(touched, batch_id)).items())
    spark.createDataFrame(rows, "part string, version bigint").coalesce(1).write.mode("overwrite").json(f"{folder}/index")
