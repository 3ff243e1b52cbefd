"""Grouped statistics over trips.

All of these aggregate within each task before the shuffle, so a hot key (one pickup
zone holds a tenth of all trips) is reduced to one row per task before the shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faregate.functions import location_id


def month_start(ts) -> Column:
    """First day of a timestamp_ntz's month, as a date (zone-free)."""
    return F.trunc(F.col(ts).cast("date") if isinstance(ts, str) else ts.cast("date"), "month")


def hour_start(ts: str) -> Column:
    """A timestamp_ntz truncated to its hour, computed from its wall-clock fields.

    date_trunc goes through the session time zone and moves times in a daylight-saving gap.
    """
    c = F.col(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def _seconds_of_day(ts: Column) -> Column:
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.extract(F.lit("SECOND"), ts)


def seconds_between(start: str, end: str) -> Column:
    """Wall-clock seconds from `start` to `end` of two timestamp_ntz columns.

    Built from calendar days and time-of-day fields: timestamp_diff and casts to timestamp
    go through the session zone and add or lose an hour around daylight-saving changes.
    """
    a, b = F.col(start), F.col(end)
    days = F.datediff(b.cast("date"), a.cast("date")).cast("bigint")
    return (days * 86400 + (_seconds_of_day(b) - _seconds_of_day(a))).cast("double")


def minutes_between(start: str, end: str) -> Column:
    """Wall-clock minutes from `start` to `end` (seconds / 60); negative when end is earlier."""
    return seconds_between(start, end) / F.lit(60.0)


def daily_zone_stats(trips: DataFrame, day_col: str = "tpep_dropoff_datetime", zone_col: str = "DOLocationID") -> DataFrame:
    """Per drop-off day and zone: row count, largest total_amount and passenger_count."""
    return trips.groupBy(
        F.col(day_col).cast("date").alias("day"), location_id(zone_col).alias(zone_col)
    ).agg(
        F.count(F.lit(1)).alias("count"),
        F.max("total_amount").alias("total_amount"),
        F.max("passenger_count").alias("passenger_count"),
    )


def sort_top_k(df: DataFrame, keys: list, k: int = 100) -> DataFrame:
    """Ascending sort on `keys`, NULLs last, keeping the first k rows (planned as a top-k)."""
    return df.orderBy(*[F.asc_nulls_last(c) for c in keys]).limit(k)


def limit_rows(df: DataFrame, n: int = 100) -> DataFrame:
    """Any `n` rows, for a quick look at a result; not a stable sample."""
    return df.limit(n)


def sort_descending(df: DataFrame, key: str) -> DataFrame:
    """Descending sort on `key`, NULLs last."""
    return df.orderBy(F.desc_nulls_last(key))


def share_within(df: DataFrame, count_col: str, group_cols: list, name: str = "share") -> DataFrame:
    """Add count_col / total of count_col within `group_cols` (applied to already-aggregated rows)."""
    w = Window.partitionBy(*group_cols)
    return df.withColumn(name, F.col(count_col) / F.sum(count_col).over(w))


def table_shape(df: DataFrame) -> DataFrame:
    """One row per column of `df`: position, column_name, data_type, n_rows, n_columns.

    The row count is one aggregate over the data; the column list comes from the schema and is
    expanded from that single row with a generator, not a join.
    """
    cols = df.dtypes
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(name).alias("column_name"),
                F.lit(dtype).alias("data_type"),
            )
            for i, (name, dtype) in enumerate(cols)
        ]
    )
    counted = df.agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.select(F.inline(rows), "n_rows", F.lit(len(cols)).alias("n_columns"))
