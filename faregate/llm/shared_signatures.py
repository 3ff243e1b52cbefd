"""Connect all items that have a signature in common.

Tasks exchange signatures as arrays, one for each range of signatures, which costs a small part of
a shuffle of single rows. A task first keeps one item for each signature it has gathered and links the
others to it, so that a signature shared by a large part of all items arrives once from each lot.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregate.llm.text_arrays import list_column, mix

# Signatures that one task compares, on average (16 MB), and those it gathers before it sends them (8 MB).
RANGE_SIGNATURES = 1 << 20
SENT_SIGNATURES = 1 << 19


def _star_edges(signed: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct signatures in order, the smallest item of each, and edges (smallest, other item)."""
    order = np.argsort(signed, kind="stable")
    signed, items = signed[order], items[order]
    start = np.flatnonzero(np.concatenate((np.ones(min(1, len(signed)), bool), signed[1:] != signed[:-1])))
    lowest = np.minimum.reduceat(items, start) if len(start) else items
    a = np.repeat(lowest, np.diff(np.append(start, len(signed))))
    edges = np.unique(np.stack((a, items))[:, a != items], axis=1)
    return signed[start], lowest, edges[0], edges[1]


def signature_edges(rows: DataFrame, sign, n_signatures: int) -> DataFrame:
    """Edges (a, b) that connect all items with a common signature; some occur more than once.

    `sign` takes an Arrow batch of `rows` and yields pairs of arrays: 64-bit signatures (unsigned)
    and the items (signed) they belong to. `n_signatures` is about how many there are in all.
    """
    ranges = 1 + n_signatures // RANGE_SIGNATURES
    limits = (-(-(np.arange(ranges) << 32) // ranges)).astype(np.uint64)

    def dealt(signed: np.ndarray, items: np.ndarray) -> pa.RecordBatch:
        ends = np.append(np.searchsorted(signed >> np.uint64(32), limits), len(signed))
        return pa.RecordBatch.from_arrays([pa.array(np.arange(ranges)), list_column(signed, ends), list_column(items, ends)], ["range", "signatures", "items"])

    def gathered(batches):
        parts, size = [], 0
        for batch in batches:
            for part in sign(batch):
                parts.append(part)
                size += len(part[0])
                if size >= SENT_SIGNATURES:
                    yield [np.concatenate(x) for x in zip(*parts)]
                    parts, size = [], 0
        if parts:
            yield [np.concatenate(x) for x in zip(*parts)]

    def exchange(batches):
        for signed, items in gathered(batches):
            signed, lowest, a, b = _star_edges(signed, items)
            yield dealt(signed, lowest)
            # An edge travels as two items with a signature of their own.
            pair = mix(mix(a.view(np.uint64)) + b.view(np.uint64))
            order = np.argsort(pair)
            yield dealt(np.repeat(pair[order], 2), np.stack((a[order], b[order]), axis=1).ravel())

    def link(table: pa.Table) -> pa.Table:
        _, _, a, b = _star_edges(*(np.concatenate([np.asarray(x.values) for x in table[c]]) for c in ("signatures", "items")))
        return pa.table({"a": a, "b": b})

    sent = rows.mapInArrow(exchange, "range long, signatures array<long>, items array<long>")
    return sent.where(F.size("signatures") > 0).groupBy("range").applyInArrow(link, "a long, b long")
