"""Words and word shingles of many texts at once, as numpy arrays over their UTF-8 bytes.

The functions work on slices of Arrow string columns inside Spark tasks. A slice holds about
`SLICE_BYTES` of text (one longer text is a slice of its own), so memory stays bounded by the
slice and not by the batch. Words are runs of bytes other than ASCII white space, which never
occurs inside a multi-byte character.
"""

import functools

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SHORT = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers so that any of them may serve as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_classes(lower: bool = True, drop: bytes = b"") -> np.ndarray:
    """A byte-to-byte table: A-Z to a-z if `lower`, white space and bytes of `drop` to a space."""
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[65:91] += 32
    table[list(_SPACES)] = 0x20
    table[list(drop)] = 0x20
    return table


@functools.lru_cache(maxsize=1)
def _byte_codes() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * _STEP)


_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd base and of its inverse, modulo 2**64."""
    if len(_powers.get("up", ())) < n:
        size = max(n, SLICE_BYTES + 1)
        for name, base in (("up", 0x5851F42D4C957F2D), ("down", pow(0x5851F42D4C957F2D, -1, 1 << 64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"][:n]


def slices(column: pa.Array, slice_bytes: int = SLICE_BYTES):
    """Yield (first row, byte array, offsets) over consecutive rows; a null counts as empty text."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return
    offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + slice_bytes, side="right")) - 1)
        end = min(end, row + 4096, len(column))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def byte_sums(data: np.ndarray) -> np.ndarray:
    """Running sums over bytes, from which `span_hashes` takes the hash of any span."""
    total = np.empty(len(data) + 1, dtype=np.uint64)
    total[0] = 0
    np.cumsum(_byte_codes()[data] * _power_tables(len(data))[0], out=total[1:])
    return total


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of spans of bytes, equal for equal bytes wherever they stand."""
    return mix((sums[ends] - sums[starts]) * _power_tables(len(sums))[1][starts])


def word_bounds(folded: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word and the byte after its last one; all white space must be spaces."""
    inside = folded != 0x20
    cut = np.zeros(len(folded) + 1, dtype=bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside & (cut[:-1] | np.concatenate(([True], ~inside[:-1]))))
    ends = np.flatnonzero(inside & (cut[1:] | np.concatenate((~inside[1:], [True])))) + 1
    return starts, ends


def word_sums(words: np.ndarray) -> np.ndarray:
    """Running sums over word hashes, from which `span_hashes` takes the hash of any run of words."""
    return np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * _power_tables(len(words))[0], dtype=np.uint64)))


def word_hashes(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order, and for each text the index of its first word (n + 1 values)."""
    if len(data) == 0:
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    folded = table[data]
    starts, ends = word_bounds(folded, offsets)
    return span_hashes(byte_sums(folded), starts, ends), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, first: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of k words within a text, and for each text the index of its first one.

    A text of one to k - 1 words has a single shingle, its whole word sequence; a text without
    words has none.
    """
    counts = np.diff(first)
    made = np.where(counts >= k, counts - k + 1, np.minimum(counts, 1))
    begin = np.concatenate(([0], np.cumsum(made)))
    at = np.arange(begin[-1]) - np.repeat(begin[:-1] - first[:-1], made)
    end = np.repeat(first[1:], made)
    out = np.zeros(len(at), dtype=np.uint64)
    padded = np.concatenate((words, np.zeros(k, np.uint64)))
    short = bool((counts < k).any())
    for j in range(k):
        part = padded[at + j]
        if short:
            part = np.where(at + j < end, part, _SHORT)
        out = out * _STEP + part
    return mix(out), begin


def distinct_per_text(hashes: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each text, and the index of each text's first one."""
    parts = [np.unique(hashes[a:b]) for a, b in zip(begin[:-1], begin[1:])]
    sizes = np.fromiter((len(p) for p in parts), dtype=np.int64, count=len(parts))
    return (np.concatenate(parts) if parts else hashes[:0]), np.concatenate(([0], np.cumsum(sizes)))


def list_column(values: np.ndarray, begin: np.ndarray) -> pa.Array:
    """An Arrow list-of-long column whose row i holds values[begin[i]:begin[i + 1]]."""
    return pa.ListArray.from_arrays(pa.array(begin.astype(np.int32)), pa.array(values.view(np.int64)))
