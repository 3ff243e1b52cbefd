"""SQL fragments shared by the expected-result queries (DuckDB dialect)."""


def loc_sql(col: str) -> str:
    """Text location ID read as bigint: digits only, else NULL."""
    return f"(CASE WHEN regexp_full_match({col}, '[0-9]+') THEN TRY_CAST({col} AS BIGINT) END)"


def label_sql(alias: str) -> str:
    return f"concat(coalesce({alias}.Borough, ''), ' | ', coalesce({alias}.Zone, ''))"


def double_text_sql(col: str) -> str:
    """Shortest decimal text of a double without a trailing '.0'."""
    return f"regexp_replace(CAST({col} AS VARCHAR), '\\.0$', '')"


def fingerprint_sql(pickup: str, dropoff: str) -> str:
    parts = [
        "coalesce(VendorID, '')",
        f"coalesce(strftime({pickup}, '%Y-%m-%d %H:%M:%S'), '')",
        f"coalesce(strftime({dropoff}, '%Y-%m-%d %H:%M:%S'), '')",
        "coalesce(PULocationID, '')",
        "coalesce(DOLocationID, '')",
        f"coalesce({double_text_sql('fare_amount')}, '')",
        f"coalesce({double_text_sql('trip_distance')}, '')",
    ]
    return "md5(" + " || ".join(parts) + ")"


YELLOW_FINGERPRINT_SQL = fingerprint_sql("tpep_pickup_datetime", "tpep_dropoff_datetime")
GREEN_FINGERPRINT_SQL = fingerprint_sql("lpep_pickup_datetime", "lpep_dropoff_datetime")
