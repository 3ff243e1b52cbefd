"""faregate: Spark jobs for monthly trip files, their zone lookup and raw API payloads.

The package loads periodic trip files (full refresh, repeatable incremental merge with row
fingerprints and file lineage, backfills and file streams), checks their keys, and answers
zone-join, aggregate and data-quality questions with built-in DataFrame operations.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
