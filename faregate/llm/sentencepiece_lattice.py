"""SentencePiece encoding by the best path through a lattice of vocabulary pieces, and decoding.

A text is cut into words (spaces and what follows them). All substrings of each distinct word, up
to the longest piece, are matched with the piece table; the matches are the edges of the word's
lattice. A fold over the positions keeps the best-scored path to each (Viterbi), and every
occurrence of the word receives the pieces of its path. Bytes that no piece covers are encoded as
byte pieces, so decoding returns every text exactly.

Substrings, matches and folds are arrays inside each task, over all distinct words of a slice of
texts. The same steps as joins between tables would shuffle every word of the corpus.
"""

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faregate.llm.text_arrays import byte_sums, slices, span_hashes

_SPACE = 0x20
_MARK = "▁"


@dataclass(frozen=True)
class PieceTable:
    """Pieces as bytes (a space where the model has its space mark), their scores, and the byte pieces' ids."""

    pieces: list[bytes]
    scores: np.ndarray
    matched: np.ndarray
    byte_ids: np.ndarray

    def by_length(self) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """For each length in bytes: sorted hashes of the pieces of that length, and their ids."""
        out = []
        lengths = np.array([len(p) for p in self.pieces])
        for n in np.unique(lengths[self.matched]):
            ids = np.flatnonzero(self.matched & (lengths == n))
            sums = byte_sums(np.frombuffer(b"".join(self.pieces[i] for i in ids), dtype=np.uint8))
            hashes = span_hashes(sums, np.arange(len(ids)) * n, np.arange(1, len(ids) + 1) * n)
            order = np.argsort(hashes)
            out.append((int(n), hashes[order], ids[order]))
        return out


class Decoder:
    """The bytes that lists of piece ids stand for."""

    def __init__(self, table: PieceTable):
        self.lengths = np.array([len(p) for p in table.pieces])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(table.pieces), dtype=np.uint8)

    def decode(self, ids: np.ndarray, begin: np.ndarray) -> list[bytes]:
        """The texts of the lists ids[begin[i]:begin[i + 1]], without the space in front of each."""
        data = self.bytes[_spread(self.starts[ids], self.lengths[ids])].tobytes()
        at = np.concatenate(([0], np.cumsum(self.lengths[ids])))[begin].tolist()
        return [data[a + 1 : b] for a, b in zip(at[:-1], at[1:])]


def load_pieces(model_file: str) -> PieceTable:
    """Read the vocabulary of a SentencePiece model that has byte pieces."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    if not any(model.is_byte(i) for i in ids):
        raise ValueError(f"{model_file} has no byte pieces, so not every text could be decoded again")
    special = np.array([model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in ids])
    is_byte = np.array([model.is_byte(i) for i in ids])
    byte_ids = np.zeros(256, dtype=np.int64)
    pieces = []
    for i in ids:
        piece = model.id_to_piece(i)
        if is_byte[i]:
            byte_ids[int(piece[3:5], 16)] = i
            pieces.append(bytes([int(piece[3:5], 16)]))
        else:
            pieces.append(b"" if special[i] else piece.replace(_MARK, " ").encode())
    scores = np.array([model.get_score(i) for i in ids], dtype=np.float64)
    matched = ~special & ~is_byte
    if (scores[matched] == np.round(scores[matched])).all():
        # The model has merge ranks (0, -1, -2, ...) for scores. By Zipf's law, a piece's
        # probability falls as one over its rank.
        scores = -np.log(2 - scores)
    scores[is_byte] = scores[matched].min() - 10
    return PieceTable(pieces, scores, matched, byte_ids)


def _spread(begin: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes begin[i], begin[i] + 1, ... for `lengths[i]` steps each, one after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(begin - (ends - lengths), lengths)


class Encoder:
    """Best-path encoding of slices of texts."""

    def __init__(self, table: PieceTable):
        self.table = table
        self.lengths = table.by_length()
        self.filters = []
        for _, hashes, _ in self.lengths:
            seen = np.zeros(1 << 18, dtype=bool)
            seen[hashes >> np.uint64(46)] = True
            self.filters.append(seen)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts in order, and the index of each text's first one."""
        # Every text that is not empty gets a space in front, as the model expects.
        filled = np.flatnonzero(np.diff(offsets))
        data = np.insert(data, offsets[filled], _SPACE)
        offsets = offsets + np.concatenate(([0], np.cumsum(np.diff(offsets) > 0)))
        if len(data) == 0:
            return np.empty(0, np.int32), np.zeros(len(offsets), np.int64)
        space = data == _SPACE
        head = space & ~np.concatenate(([False], space[:-1]))
        head[offsets[:-1][np.diff(offsets) > 0]] = True
        start = np.flatnonzero(head)
        end = np.append(start[1:], len(data))
        _, chosen, word = np.unique(span_hashes(byte_sums(data), start, end), return_index=True, return_inverse=True)
        ids, begin = self._best_paths(data, start[chosen], end[chosen])
        counts = np.diff(begin)[word]
        first = np.concatenate(([0], np.cumsum(counts)))[np.searchsorted(start, offsets)]
        return ids[_spread(begin[:-1][word], counts)].astype(np.int32), first

    def _best_paths(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pieces of each word data[start[i]:end[i]], one word after another, and where each begins."""
        sizes = end - start
        text = data[_spread(start, sizes)]
        last = np.cumsum(sizes)
        first = last - sizes
        left = np.repeat(last, sizes) - np.arange(len(text))  # bytes to the end of the word
        sums = byte_sums(text)
        edges = [(np.arange(len(text)), np.ones(len(text), np.int64), self.table.byte_ids[text])]
        for (n, hashes, ids), seen in zip(self.lengths, self.filters):
            at = np.flatnonzero(left >= n)
            h = span_hashes(sums, at, at + n)
            maybe = seen[h >> np.uint64(46)]
            at, h = at[maybe], h[maybe]
            found = np.minimum(np.searchsorted(hashes, h), len(hashes) - 1)
            hit = hashes[found] == h
            edges.append((at[hit], np.full(hit.sum(), n), ids[found[hit]]))
        origin, length, piece = (np.concatenate(x) for x in zip(*edges))

        # Fold over the positions: all words take their n-th byte together.
        depth = np.arange(len(text)) - np.repeat(first, sizes) + 1
        target = origin + length - 1  # the byte that an edge ends with
        order = np.lexsort((target, depth[target]))
        origin, length, piece, target = origin[order], length[order], piece[order], target[order]
        score = self.table.scores[piece]
        best = np.zeros(len(text) + 1)  # best[i + 1]: of the path that ends with byte i; 0 before a word
        via = np.zeros(len(text), dtype=np.int64)
        fresh = depth == 1
        limits = np.searchsorted(depth[target], np.arange(1, depth.max() + 2))
        for a, b in zip(limits[:-1], limits[1:]):
            total = score[a:b] + np.where(fresh[origin[a:b]], 0.0, best[origin[a:b]])
            ends = target[a:b]
            run = np.flatnonzero(np.concatenate(([True], ends[1:] != ends[:-1])))
            top = np.maximum.reduceat(total, run)
            won = np.flatnonzero(total == np.repeat(top, np.diff(np.append(run, b - a))))
            best[ends[run] + 1] = top
            via[ends[won][::-1]] = a + won[::-1]  # of equal paths, the one whose last piece is shortest

        taken, words, at = [], np.arange(len(start)), last - 1
        while len(words):
            edge = via[at]
            taken.append((words, piece[edge]))
            at = at - length[edge]
            more = at >= first[words]
            words, at = words[more], at[more]
        owner, ids = (np.concatenate(x[::-1]) for x in zip(*taken))
        order = np.argsort(owner, kind="stable")
        return ids[order], np.searchsorted(owner[order], np.arange(len(start) + 1))


def encode_texts(docs: DataFrame, table: PieceTable, text: str = "text", into: str = "piece_ids", verified: str | None = None) -> DataFrame:
    """Add the piece ids of each text; a null text has null, an empty one an empty list.

    With `verified`, also add a column of this name that tells whether decoding the ids gives the
    text again. Existing columns of these names are replaced; all other columns stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(table)
    others = [c for c in docs.columns if c not in (into, verified)]
    schema = docs.select(*others).schema.add(into, T.ArrayType(T.IntegerType()))
    if verified:
        schema = schema.add(verified, T.BooleanType())

    def encode(batches):
        encoder, decoder = Encoder(shared.value), Decoder(shared.value)
        for batch in batches:
            for row, data, offsets in slices(batch.column(others.index(text))):
                ids, begin = encoder.encode(data, offsets)
                part = batch.slice(row, len(begin) - 1)
                lists = pa.ListArray.from_arrays(pa.array(begin.astype(np.int32)), pa.array(ids), mask=part.column(others.index(text)).is_null())
                added = [lists]
                if verified:
                    whole = data.tobytes()
                    added.append(pa.array([whole[a:b] == d for a, b, d in zip(offsets[:-1], offsets[1:], decoder.decode(ids, begin))], pa.bool_()))
                yield pa.RecordBatch.from_arrays([*part.columns, *added], schema.names)

    return docs.select(*others).mapInArrow(encode, schema)


def decode_pieces(docs: DataFrame, table: PieceTable, ids: str = "piece_ids", into: str = "decoded") -> DataFrame:
    """Add the text that a list of piece ids stands for; null lists have null, ids of special pieces no text."""
    shared = docs.sparkSession.sparkContext.broadcast(table)

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        decoder, texts = Decoder(shared.value), []
        for row in range(0, len(column), 256):
            part = column.slice(row, 256)
            sizes = pa.compute.fill_null(pa.compute.list_value_length(part), 0).to_numpy(zero_copy_only=False)
            found = decoder.decode(part.flatten().to_numpy(zero_copy_only=False).astype(np.int64), np.concatenate(([0], np.cumsum(sizes))))
            texts += [d.decode("utf-8", "replace") if ok else None for d, ok in zip(found, part.is_valid().to_pylist())]
        return pa.array(texts, pa.string())

    return docs.withColumn(into, decode(F.col(ids)))


def encoded_documents(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Piece ids of every document, their number, and whether decoding them gives the text again.

    The model file is piece_bpe_32k.model in the folder that TOKENIZER_DIR names, unless given.
    """
    table = load_pieces(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = encode_texts(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"), table, verified="round_trip")
    return docs.select("doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"), "round_trip")
