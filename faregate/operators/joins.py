"""Zone lookups joined to trips.

The zone table is a small dimension joined twice, once as the pickup end and once as the
drop-off end. It is broadcast after a size check, so the fact table is never shuffled for
these joins and a hot pickup zone cannot skew them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregate.functions import location_id, zone_label
from faregate.session import bounded_broadcast

TRIP_TIMES = ("tpep_pickup_datetime", "tpep_dropoff_datetime")
GREEN_TIMES = ("lpep_pickup_datetime", "lpep_dropoff_datetime")


def _zone_side(zones: DataFrame, key: str, label: str) -> DataFrame:
    return bounded_broadcast(
        zones.select(F.col("LocationID").alias(key), zone_label("Borough", "Zone").alias(label))
    )


def label_trip_ends(trips: DataFrame, zones: DataFrame, pickup_how: str = "inner", dropoff_how: str = "inner", times=TRIP_TIMES) -> DataFrame:
    """Trips with pickup_loc and dropoff_loc labels; `times` names the two time columns of the service.

    `pickup_how` is the join type against the pickup zone ('inner', 'left', 'right', 'full');
    the drop-off join type is `dropoff_how`. An unmatched end gets the label ' | ', the text
    SQL CONCAT gives for two NULL parts. With an inner drop-off join, zone-only rows of a right
    or full pickup join carry a NULL drop-off ID and fall out, so those reduce to inner and left.
    """
    t = trips.select(
        *times,
        "total_amount",
        location_id("PULocationID").alias("_pu"),
        location_id("DOLocationID").alias("_do"),
    )
    pu = _zone_side(zones, "_pu_zone", "pickup_loc")
    do = _zone_side(zones, "_do_zone", "dropoff_loc")
    j = t.join(pu, t["_pu"] == pu["_pu_zone"], pickup_how)
    j = j.join(do, j["_do"] == do["_do_zone"], dropoff_how)
    empty = zone_label(F.lit(None), F.lit(None))
    return j.select(
        *times,
        "total_amount",
        F.coalesce("pickup_loc", empty).alias("pickup_loc"),
        F.coalesce("dropoff_loc", empty).alias("dropoff_loc"),
    )


def delete_zone_rows(zones: DataFrame, predicate: Column) -> DataFrame:
    """Zones without the rows where `predicate` is true; a NULL predicate keeps the row."""
    return zones.where(~F.coalesce(predicate, F.lit(False)))


def zone_key_facts(zones: DataFrame) -> tuple:
    """(row count, whether any LocationID is NULL) of the zone table, as Python values.

    This is a one-row aggregate of the dimension, needed because NOT IN over a set holding a
    NULL is never true and NOT IN over an empty set is always true.
    """
    row = zones.agg(
        F.count(F.lit(1)).alias("n"), F.max(F.col("LocationID").isNull().cast("int")).alias("has_null")
    ).first()
    return int(row["n"]), bool(row["has_null"])


def flag_orphan_ends(trips: DataFrame, zones: DataFrame, pickup="_pu", dropoff="_do") -> DataFrame:
    """Add booleans _pu_orphan and _do_orphan: a non-NULL ID that equals no zone LocationID.

    Joins each end to the distinct zone IDs (broadcast), so trips are never multiplied.
    """
    ids = bounded_broadcast(zones.select("LocationID").where(F.col("LocationID").isNotNull()).distinct())
    pu_ids = ids.select(F.col("LocationID").alias("_pu_hit"))
    do_ids = ids.select(F.col("LocationID").alias("_do_hit"))
    j = trips.join(pu_ids, trips[pickup] == pu_ids["_pu_hit"], "left")
    j = j.join(do_ids, j[dropoff] == do_ids["_do_hit"], "left")
    return j.withColumns(
        {
            "_pu_orphan": F.col(pickup).isNotNull() & F.col("_pu_hit").isNull(),
            "_do_orphan": F.col(dropoff).isNotNull() & F.col("_do_hit").isNull(),
        }
    ).drop("_pu_hit", "_do_hit")


def orphan_key_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips with a pickup or drop-off ID NOT IN the zone IDs, SQL NOT IN semantics.

    An end is orphaned when its ID is not NULL, equals no LocationID, and the zone table holds
    no NULL LocationID; an empty zone table makes every trip qualify. A trip orphaned at both
    ends appears once.
    """
    t = trips.select(
        *TRIP_TIMES,
        "total_amount",
        location_id("PULocationID").alias("_pu"),
        location_id("DOLocationID").alias("_do"),
    )
    out_cols = [*TRIP_TIMES, "total_amount", F.col("_pu").alias("PULocationID"), F.col("_do").alias("DOLocationID")]
    n_zones, has_null = zone_key_facts(zones)
    if n_zones == 0:
        return t.select(*out_cols)
    if has_null:
        return t.where(F.lit(False)).select(*out_cols)
    flagged = flag_orphan_ends(t, zones)
    return flagged.where(F.col("_pu_orphan") | F.col("_do_orphan")).select(*out_cols)
