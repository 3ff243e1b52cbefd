"""Location-ID parsing and zone labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from faregate.functions._cols import as_col

LABEL_SEPARATOR = " | "


def location_id(col) -> Column:
    """Read a text location ID as bigint.

    Only ASCII digits are accepted, leading zeros included ('0132' is 132). Empty text, signs,
    spaces or any other character give NULL, as does a value too large for bigint. Spark's own
    cast would trim spaces and accept signs, so the pattern gates it.
    """
    c = as_col(col)
    return F.when(c.rlike(r"\A[0-9]+\z"), c.try_cast("bigint"))


def zone_label(borough, zone) -> Column:
    """'Borough | Zone' with a NULL part written as empty text, so two NULLs give ' | '.

    This is SQL CONCAT semantics (NULL skipped, separator kept); Spark's concat would return
    NULL and concat_ws would drop the separator.
    """
    return F.concat(
        F.coalesce(as_col(borough), F.lit("")),
        F.lit(LABEL_SEPARATOR),
        F.coalesce(as_col(zone), F.lit("")),
    )
