"""Checking landed monthly files against their service's declared layout before loading.

A file is valid when its header names equal the service's columns in order, and every data
row has that many fields with every non-empty field parsing as its column's type (integers
without a fraction, doubles, times as 'yyyy-MM-dd HH:mm:ss'). Every column is checked, read
by a later query or not, which a CSV reader cannot promise because it parses only the
columns a query uses.

Files are read as text lines in parallel (one task per gzipped file); each file's header is
its first line. Quoted fields may hold commas and quotes; a line break inside a quoted field
is not supported.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, TimestampNTZType

from faregate.schemas import SERVICES, TripService
from faregate.sources.csv import UNUSED_NULL_TOKEN

# A comma followed by an even number of double quotes up to the end of the line lies outside
# any quoted field, so it separates two fields.
FIELD_SEPARATOR = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'

TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _parses(text: Column, data_type) -> Column:
    """True when a non-empty field parses as `data_type` (empty or missing fields pass)."""
    empty = text.isNull() | (text == F.lit(""))
    if isinstance(data_type, (IntegerType, LongType)):
        ok = text.rlike(r"^[+-]?[0-9]+$") & text.try_cast(data_type.simpleString()).isNotNull()
    elif isinstance(data_type, DoubleType):
        ok = text.try_cast("double").isNotNull()
    elif isinstance(data_type, TimestampNTZType):
        ok = text.rlike(TIMESTAMP_TEXT) & text.try_cast("timestamp_ntz").isNotNull()
    else:
        ok = F.lit(True)
    return empty | ok


def file_names(spark: SparkSession, pattern: str) -> list[str]:
    """Names of the files that a path or glob matches, those without any bytes included (Spark's readers skip them)."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().getName() for status in found or []]


def validate_service_files(spark: SparkSession, paths: str, service: TripService) -> DataFrame:
    """One row per file: file_name, service, rows, bad_rows, header_ok, valid.

    A file without any bytes has no rows and no valid header. Every line is tested both as a
    header and as a data row in one pass; each file's first line then counts as its header.
    """
    fields = service.schema.fields
    n = len(fields)
    row = F.from_csv(F.col("value"), ", ".join(f"c{i} string" for i in range(n)), {"nullValue": UNUSED_NULL_TOKEN})
    lines = spark.read.text(paths).select(
        "value",
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_line"),
        row.alias("_row"),
        (F.regexp_count(F.col("value"), F.lit(FIELD_SEPARATOR)) == n - 1).alias("_count_ok"),
    )
    named_ok, values_ok = F.col("_count_ok"), F.col("_count_ok")
    for i, f in enumerate(fields):
        named_ok = named_ok & F.col(f"_row.c{i}").eqNullSafe(f.name)
        if not isinstance(f.dataType, StringType):
            values_ok = values_ok & _parses(F.col(f"_row.c{i}"), f.dataType)
    filled = F.col("value") != ""
    tested = lines.select("file_name", "_block", "_line", named_ok.alias("_header"), filled.alias("_filled"), (filled & ~values_ok).alias("_bad"))
    # The first line's number with its three test results as the lowest bits.
    numbered = F.shiftleft("_line", 3) + sum(F.col(c).cast("long") * 2**bit for bit, c in enumerate(("_bad", "_filled", "_header")))
    per_file = tested.groupBy("file_name").agg(
        F.min(F.when(F.col("_block") == 0, numbered)).alias("_first"), F.count_if("_filled").alias("_lines"), F.count_if("_bad").alias("_bad_lines")
    )
    files = spark.createDataFrame([(name,) for name in file_names(spark, paths)], "file_name string")
    none = F.lit(0).cast("bigint")
    report = files.join(per_file, "file_name", "left").select(
        "file_name",
        F.lit(service.name).alias("service"),
        F.coalesce(F.col("_lines") - F.getbit("_first", F.lit(1)), none).alias("rows"),
        F.coalesce(F.col("_bad_lines") - F.getbit("_first", F.lit(0)), none).alias("bad_rows"),
        F.coalesce(F.getbit("_first", F.lit(2)) == 1, F.lit(False)).alias("header_ok"),
    )
    return report.withColumn("valid", F.col("header_ok") & (F.col("bad_rows") == 0))


def validate_landing(spark: SparkSession, landing: str, services=("yellow", "green")) -> DataFrame:
    """Validation report for every monthly file of `services` in a landing folder."""
    reports = [
        validate_service_files(spark, f"{landing.rstrip('/')}/{name}_tripdata_*.csv.gz", SERVICES[name]) for name in services
    ]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def valid_files(report: DataFrame) -> list:
    """Names of the files a report marks valid (a small list: one entry per file)."""
    return [r["file_name"] for r in report.where(F.col("valid")).select("file_name").collect()]


def load_month_if_valid(spark: SparkSession, root: str, service: TripService, year: int, month: int, table: str, **load_args) -> dict:
    """Validate one monthly file and merge it into `table` only when it is valid.

    Returns the validation row, plus the load's counts when the file was loaded.
    """
    from faregate.plans.loads import load_month
    from faregate.sources.csv import month_file

    report = validate_service_files(spark, month_file(root, service, year, month), service).first().asDict()
    if report["valid"]:
        report.update(load_month(spark, root, service, year, month, table, **load_args))
    return report
