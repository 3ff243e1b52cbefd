"""Column-level helpers: each takes and returns `pyspark.sql.Column` objects."""

from faregate.functions.fingerprint import double_text, fingerprint_sql, row_fingerprint, timestamp_text
from faregate.functions.locations import location_id, zone_label

__all__ = [
    "double_text",
    "fingerprint_sql",
    "location_id",
    "row_fingerprint",
    "timestamp_text",
    "zone_label",
]
