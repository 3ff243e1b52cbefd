"""Row fingerprints for the incremental load.

A fingerprint is the lower-case hex MD5 of a fixed list of columns rendered as text and
concatenated with no separator, NULL rendered as empty text. Text rendering follows the
relational target the loads were designed for: timestamps as 'yyyy-MM-dd HH:mm:ss', doubles
as their shortest exact decimal text with no exponent and no trailing '.0' (8.0 -> '8',
1e7 -> '10000000', -0.0 -> '-0'). Everything is a JVM expression, so hashing stays inside
whole-stage code generation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

from faregate.functions._cols import as_col


def double_text_sql(column: str) -> str:
    """SQL for the shortest round-trip decimal text of a double, never in exponent form.

    Spark renders doubles with Java's shortest representation, always with a decimal part and
    in exponent form outside [1e-3, 1e7). The common case only drops a trailing '.0'; the
    exponent form '-?d.dddE-?x' is expanded by moving the decimal point, which is exact for every
    finite value. NaN and infinities keep Spark's text.
    """
    s = f"CAST({column} AS STRING)"
    digits = "concat(regexp_extract(s, '^-?([0-9])', 1), regexp_replace(regexp_extract(s, '[.]([0-9]*)E', 1), '0+$', ''))"
    point = "(1 + CAST(regexp_extract(s, 'E(-?[0-9]+)$', 1) AS INT))"  # digits before the decimal point
    expanded = f"""concat(regexp_extract(s, '^(-?)', 1), CASE
            WHEN {point} < 1 THEN concat('0.', repeat('0', -{point}), {digits})
            WHEN length({digits}) <= {point} THEN rpad({digits}, {point}, '0')
            ELSE concat(substr({digits}, 1, {point}), '.', substr({digits}, {point} + 1)) END)"""
    # The rare case is a lambda, which adds no generated code: the JVM never compiles methods beyond
    # 8,000 bytes of it, and every row would be interpreted.
    return f"""CASE
        WHEN endswith({s}, '.0') THEN left({s}, length({s}) - 2)
        WHEN contains({s}, 'E') THEN transform(array({s}), s -> {expanded})[0]
        ELSE {s} END"""


def double_text(column: str) -> Column:
    """Shortest round-trip decimal text of a double column; see `double_text_sql`."""
    return F.expr(double_text_sql(f"`{column}`"))


def timestamp_text(col) -> Column:
    """Wall-clock text 'yyyy-MM-dd HH:mm:ss' of a timestamp_ntz; independent of the session zone."""
    return as_col(col).cast("string")


def fingerprint_sql(schema: StructType, columns: list) -> str:
    """SQL for the MD5 hex over `columns`, each rendered as text, NULL as '', no separator."""
    doubles = {f.name for f in schema if isinstance(f.dataType, (DoubleType, FloatType))}
    texts = (double_text_sql(f"`{c}`") if c in doubles else f"CAST(`{c}` AS STRING)" for c in columns)
    return f"md5(concat({', '.join(f"coalesce({t}, '')" for t in texts)}))"


def row_fingerprint(df, columns) -> Column:
    """The fingerprint of each row of `df`; see `fingerprint_sql`."""
    return F.expr(fingerprint_sql(df.schema, columns))
