"""Trip and lookup CSV readers.

Two dialects exist. The full-refresh load binds fields by header name and types them like a
dataframe library would; the incremental load binds fields by position to a fixed schema and
fails on a malformed row. Gzipped files cannot be split, so each monthly file is one task;
parallelism comes from reading many files at once.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructType, TimestampNTZType

from faregate.schemas import TripService

# A token that never occurs in trip files: with it as the CSV null value an unquoted empty
# field still reads as NULL, while a quoted empty field reads as empty text.
UNUSED_NULL_TOKEN = "\u0000"

# Text that a lookup load reads as missing.
MISSING_VALUE_TOKENS = ["", "N/A", "NA", "NULL", "NaN", "null"]

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


# How the strict loads read trip files, whether as files or line by line.
STRICT_OPTIONS = {"mode": "FAILFAST", "nullValue": UNUSED_NULL_TOKEN, "timestampNTZFormat": TIMESTAMP_FORMAT}


def header_line_sql(service: TripService, line: str = "value") -> str:
    """SQL test for a file's header line: its first field is the name of the first column."""
    return f"""{line} RLIKE '^"?{service.columns[0]}"?(,|$)'"""


def csv_line_sql(service: TripService, line: str = "value") -> str:
    """SQL for a line of a trip file as a struct, read strictly by position."""
    options = ", ".join(f"'{k}', '{v}'" for k, v in STRICT_OPTIONS.items()).replace("\0", "\\u0000")
    return f"from_csv({line}, '{service.ddl}', map({options}))"


def month_file(root: str, service: TripService, year: int, month: int) -> str:
    """Path of one monthly file in a landing folder: `<root>/<service>_tripdata_<yyyy>-<MM>.csv.gz`."""
    if not 1 <= month <= 12:
        raise ValueError(f"month must be 1..12, got {month}")
    return f"{root.rstrip('/')}/{service.file_name(year, month)}"


def _typed(c: Column, data_type) -> Column:
    """Cast header-bound text to a target type; the query fails on text that does not parse."""
    parsed = _parsed(c, data_type)
    problem = F.concat(F.lit(f"not a {data_type.simpleString()}: "), c)
    return F.when(c.isNotNull() & parsed.isNull(), F.raise_error(problem)).otherwise(parsed)


def _parsed(c: Column, data_type) -> Column:
    if isinstance(data_type, (LongType, IntegerType)):
        # Whole numbers only: '0132' is 132, '1.0' is 1, '1.5' does not parse.
        d = c.try_cast("decimal(38,6)")
        return F.when(d == F.floor(d), d.try_cast(data_type.simpleString()))
    if isinstance(data_type, TimestampNTZType):
        return c.try_cast("timestamp_ntz")
    if isinstance(data_type, DoubleType):
        return c.try_cast("double")
    return c


def read_csv_by_header(
    spark: SparkSession, paths, schema: StructType, missing_tokens=None, extra_columns=()
) -> DataFrame:
    """Read CSV files with a header, binding fields to `schema` by header name.

    Every field is read as text first (a Spark schema would bind by position), then cast by
    name. An unquoted empty field is NULL and a quoted empty one is empty text; text listed in
    `missing_tokens` also becomes NULL. `extra_columns` are `_metadata` fields to keep.
    """
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("nullValue", UNUSED_NULL_TOKEN)
        .option("mode", "FAILFAST")
        .csv(paths)
    )
    missing = set(missing_tokens or [])
    cols = []
    for field in schema.fields:
        c = F.col(f"`{field.name}`")
        if missing:
            c = F.when(c.isin(*missing), F.lit(None).cast("string")).otherwise(c)
        if not isinstance(field.dataType, StringType):
            c = F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)
        cols.append(_typed(c, field.dataType).alias(field.name))
    extras = [F.col(f"_metadata.{m}").alias(m) for m in extra_columns]
    return raw.select(*cols, *extras)


def read_csv_positional(spark: SparkSession, paths, schema: StructType, extra_columns=()) -> DataFrame:
    """Strict positional read: skip the header, bind fields to `schema` by position, fail on a
    malformed row (wrong field count or a value that does not parse).

    An unquoted empty field is NULL, a quoted empty field is empty text. Only parsed columns
    are checked, so callers that need the whole file validated must use every column.
    """
    return (
        spark.read.schema(schema)
        .options(**STRICT_OPTIONS)
        .option("header", True)
        .option("enforceSchema", True)
        .csv(paths)
        .select(*schema.fieldNames(), *[F.col(f"_metadata.{m}").alias(m) for m in extra_columns])
    )


def read_trips(spark: SparkSession, paths: list, service: TripService) -> DataFrame:
    """The trips of monthly files and their `file_name`, read as `read_csv_positional` reads them.

    One task unpacks a gzipped file. Where there are fewer files than cores, it only takes the lines
    apart, and all cores parse them.
    """
    if len(paths) >= spark.sparkContext.defaultParallelism:
        return read_csv_positional(spark, paths, service.schema, extra_columns=["file_name"])
    files = [parsed_lines(_lines_below_header(spark, p), service).withColumn("file_name", F.lit(p.rsplit("/", 1)[-1])) for p in paths]
    return reduce(DataFrame.union, files)


def _lines_below_header(spark: SparkSession, path: str) -> DataFrame:
    """The lines of one file without its first, the header, and without blank ones."""
    lines = spark.read.text(path).where(r"value RLIKE '[^\\x00-\\x20]'")
    return lines.withColumn("_place", F.monotonically_increasing_id()).where("_place > 0").select("value")


def parsed_lines(lines: DataFrame, service: TripService) -> DataFrame:
    """Deal trip lines (`value`) out over the cluster and parse them strictly; other columns stay."""
    others = [c for c in lines.columns if c != "value"]
    # Dealt out by number; without one, Spark sorts the lines of each file first.
    dealt = lines.withColumn("_line", F.monotonically_increasing_id()).hint("rebalance", "_line")
    return dealt.select(*others, F.inline(F.array(F.expr(csv_line_sql(service)))))


def read_csv_inferred(spark: SparkSession, path, missing_tokens=MISSING_VALUE_TOKENS) -> DataFrame:
    """Read a small lookup CSV with a header, inferring column types; missing tokens become NULL."""
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", True)
        .option("nullValue", UNUSED_NULL_TOKEN)
        .csv(path)
    )
    missing = list(missing_tokens or [])
    cols = []
    for field in raw.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, StringType) and missing:
            c = F.when(c.isin(*missing), F.lit(None).cast("string")).otherwise(c)
        if isinstance(field.dataType, IntegerType):
            c = c.cast("bigint")
        cols.append(c.alias(field.name))
    return raw.select(*cols)
