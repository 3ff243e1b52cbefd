"""Find paragraphs that repeat across documents, exactly or nearly, and mark all but one for removal.

Each paragraph is the set of its five-word shingles. MinHash values of the set, grouped into bands,
propose paragraphs that may be similar; the number and width of the bands follow from the recall
asked for. Colliding paragraphs are compared by their exact Jaccard similarity, and the links that
hold are clustered into classes by connected components.

Passages that repeat inside longer lines or across line breaks are found by their words alone. Every
run of words of the least length is represented by the smallest hash of the shorter runs in it, so
equal runs have equal representatives. Neighbouring runs with one representative travel as one
stretch, and only where stretches with a common representative differ are their runs compared.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregate.llm.components import connected_components
from faregate.llm.set_links import FILTERED_MEMBERS, linked_sets, member_test, set_sizes
from faregate.llm.shared_signatures import signature_edges
from faregate.llm.storage import stored
from faregate.llm.text_arrays import byte_classes, list_column, mix, shingle_hashes, slices, span_hashes, word_bounds, word_hashes, word_sums

SHINGLE_WORDS = 5
# Shorter paragraphs (headings, greetings, single phrases) repeat without being copies.
LEAST_WORDS = 10
# Words that a passage has at least, wherever its lines break.
PASSAGE_WORDS = 50
# Neighbouring runs of words that are compared as one at first (a bit of a long integer for each).
MOST_RUNS = 63


def tuned_bands(similarity: float, recall: float, unrelated: float = 0.3, noise: float = 0.3) -> tuple[int, int]:
    """(bands, rows): the fewest MinHash values that propose similar pairs with at least `recall`.

    A pair of similarity s is proposed with probability 1 - (1 - s ** rows) ** bands. Of pairs with
    a similarity of `unrelated`, at most the share `noise` may be proposed.
    """
    options = []
    for rows in range(1, 11):
        bands = int(np.ceil(np.log(1 - recall) / np.log(1 - similarity**rows)))
        if 1 - (1 - unrelated**rows) ** bands <= noise:
            options.append((bands * rows, bands, rows))
    return min(options)[1:]


def band_signatures(shingles: np.ndarray, begin: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """For each non-empty set (a row), one signature per band: the hash of `rows` MinHash values."""
    out = np.zeros((len(begin) - 1, bands), dtype=np.uint64)
    for band in range(bands):
        for row in range(rows):
            salt = mix(np.array([band * rows + row + 1], dtype=np.uint64))
            # A multiplication by an odd number orders the hashes anew.
            out[:, band] = out[:, band] * np.uint64(31) + mix(np.minimum.reduceat(shingles * (salt | np.uint64(1)) ^ salt, begin[:-1]))
        out[:, band] = mix(out[:, band] + np.uint64(band))
    return out


def _shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words, first = word_hashes(data, offsets, byte_classes())
    return *shingle_hashes(words, first, SHINGLE_WORDS), np.diff(first)


def similar_paragraphs(paragraphs: DataFrame, similarity: float, recall: float) -> DataFrame:
    """(node, root) for each content key with similar other ones, from distinct `content`, `paragraph` rows."""
    bands, rows = tuned_bands(similarity, recall)

    def sign(batch):
        for row, data, offsets in slices(batch.column(1)):
            shingles, begin, counts = _shingles(data, offsets)
            long = np.flatnonzero(counts >= SHINGLE_WORDS)
            if len(long):
                keys = batch.column(0).slice(row, len(counts)).to_numpy()[long]
                # Shorter paragraphs have one shingle or none; theirs are left out of the sets.
                inside = np.repeat(counts >= SHINGLE_WORDS, np.diff(begin))
                sizes = np.diff(begin)[long]
                signed = band_signatures(shingles[inside], np.concatenate(([0], np.cumsum(sizes))), bands, rows)
                yield signed.ravel(), np.repeat(keys, bands)

    # Paragraphs that share a band, directly or through others, are compared exactly with each other.
    edges = signature_edges(paragraphs.select("content", "paragraph"), sign, bands * paragraphs.count())
    groups = connected_components(edges).toDF("content", "group")
    size = set_sizes("paragraph", SHINGLE_WORDS).alias("n_shingles")
    members = paragraphs.join(groups, "content").select(F.col("content").alias("set_key"), F.col("content").alias("text_key"), "group", size)
    texts = paragraphs.select(F.col("content").alias("text_key"), F.col("paragraph").alias("text"))
    return connected_components(linked_sets(members, texts, SHINGLE_WORDS, round(100 * similarity)))


def repeated_paragraphs(
    docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = 0.8, recall: float = 0.999, least_words: int = LEAST_WORDS
) -> DataFrame:
    """All paragraphs with a copy: (key, position, class_id, n_copies, removed).

    Paragraphs are the lines of a text, numbered from 0; those with fewer than `least_words` words
    are left alone. The first of each class, by key and position, stays; the others are to be
    removed. Null texts have no paragraphs. Repeated rows are one document. Documents with a null
    key are left out, since a result could not name them.
    """
    lines = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("id"), F.posexplode(F.split(text, "\n")).alias("position", "paragraph"))
    words = F.size(F.split(F.btrim("paragraph", F.lit(" \t\u000b\f\r")), r"[\x20\x09-\x0D]+"))
    lines = lines.where(words >= least_words).withColumn("content", F.xxhash64("paragraph"))
    distinct = lines.groupBy("content").agg(F.first("paragraph").alias("paragraph"))
    roots = similar_paragraphs(stored(distinct, "lines"), similarity, recall)
    placed = lines.select("id", "position", "content").distinct().join(roots.withColumnRenamed("node", "content"), "content", "left")
    placed = stored(placed.select("id", "position", F.coalesce("root", "content").alias("class_id")), "places")
    classes = placed.groupBy("class_id").agg(F.count("*").alias("n_copies"), F.min(F.struct("id", "position")).alias("first")).where("n_copies > 1")
    return placed.join(classes, "class_id").select(
        F.col("id").alias(key), "position", "class_id", "n_copies", (F.struct("id", "position") != F.col("first")).alias("removed")
    )


def without_repeated_paragraphs(docs: DataFrame, repeated: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without the paragraphs that `repeated_paragraphs` marks for removal."""
    marks = repeated.where("removed").groupBy(key).agg(F.collect_set("position").alias("_removed"))
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains("_removed", i)), "\n")
    return docs.join(marks, key, "left").withColumn(text, F.when(F.col("_removed").isNull(), F.col(text)).otherwise(kept)).select(docs.columns)


def _least_of_each(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each `width` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values, done = np.minimum(values[:-step], values[step:]), done + step
    return values


class _Stretches:
    """The runs of n words of some texts, in stretches of neighbouring runs with one representative.

    Per stretch: `text` (its index), `run` (first word, counted over all texts), `runs` (their number),
    `least` (the representative) and `content` (a hash of all its words).
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, n: int):
        words, self.first = word_hashes(data, offsets, byte_classes())
        self.n, self.sums, part = n, word_sums(words), (n + 1) // 2
        at = np.arange(max(0, len(words) - part + 1))
        least = _least_of_each(span_hashes(self.sums, at, at + part), n - part + 1) if len(words) >= n else words[:0]
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(self.first))[: len(least)]
        run = np.flatnonzero(np.arange(len(least)) + n <= self.first[text + 1])
        text, least = text[run], least[run]
        new = np.flatnonzero(np.concatenate((np.ones(min(1, len(run)), bool), (least[1:] != least[:-1]) | (text[1:] != text[:-1]))))
        since = np.arange(len(run)) - np.repeat(new, np.diff(np.append(new, len(run))))
        begin = np.flatnonzero(since % MOST_RUNS == 0)
        self.text, self.run, self.least, self.runs = text[begin], run[begin], least[begin], np.diff(np.append(begin, len(run)))
        self.content = span_hashes(self.sums, self.run, self.run + self.runs - 1 + n).view(np.int64)

    def run_hashes(self, chosen: np.ndarray) -> pa.Array:
        """For each chosen stretch, the hashes of its runs."""
        ends = np.concatenate(([0], np.cumsum(self.runs[chosen])))
        at = np.arange(ends[-1]) + np.repeat(self.run[chosen] - ends[:-1], self.runs[chosen])
        return list_column(span_hashes(self.sums, at, at + self.n), ends)


def _passages(data: np.ndarray, offsets: np.ndarray, marks: pa.Array, n: int) -> tuple[np.ndarray, ...]:
    """(text, start, end, removed) of the passages that the marked runs of each text form, in characters."""
    starts, ends = word_bounds(byte_classes()[data], offsets)
    characters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    text = np.repeat(np.arange(len(marks)), marks.value_lengths().to_numpy())
    word, runs, removed = (np.asarray(x) for x in marks.flatten().flatten())
    mark, i = np.nonzero(runs[:, None] >> np.arange(MOST_RUNS) & 1)
    text, removed = text[mark], removed[mark]
    run = np.searchsorted(starts, offsets)[text] + word[mark] + i
    order = np.lexsort((run, removed, text))
    text, removed, run = text[order], removed[order], run[order]
    apart = (np.diff(run) >= n) | (np.diff(text) != 0) | (removed[1:] != removed[:-1])
    begin = np.flatnonzero(np.concatenate((np.ones(min(1, len(run)), bool), apart)))
    last = run[np.append(begin[1:], len(run)) - 1] if len(run) else run
    text, before = text[begin], characters[offsets[text[begin]]]
    return text, characters[starts[run[begin]]] - before, characters[ends[last + n - 1]] - before, removed[begin]


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", least_words: int = PASSAGE_WORDS) -> DataFrame:
    """All passages of `least_words` or more words that other documents have too: (key, start, end, removed).

    Words are compared without regard to the case of A-Z and to the white space between them.
    Positions count characters from 0; ends are exclusive. Of each run of `least_words` words, the
    document with the smallest key keeps its own, and the others are to be removed. Neighbouring
    runs with the same verdict form one passage. Documents with a null key are left out. Repeated
    rows are one document; so are different texts with one key, each with passages of its own.
    """
    id_type = docs.schema[key].dataType.simpleString()
    texts = docs.where(F.col(key).isNotNull() & F.col(text).isNotNull())
    texts = texts.select(F.col(key).alias("id"), F.col(text).alias("text"), F.xxhash64(text).alias("text_key"))

    def represent(batches):
        for batch in batches:
            for row, data, offsets in slices(batch.column(1)):
                s = _Stretches(data, offsets, least_words)
                ids, keys = (batch.column(c).take(pa.array(row + s.text)) for c in (0, 2))
                values = (s.least.view(np.int64), s.content, (s.run - s.first[s.text]).astype(np.int32), s.runs.astype(np.int32))
                yield pa.RecordBatch.from_arrays([ids, keys, *map(pa.array, values)], ["id", "text_key", "least", "content", "word", "runs"])

    places = stored(texts.mapInArrow(represent, f"id {id_type}, text_key long, least long, content long, word int, runs int"), "stretches")
    contents = places.groupBy("content").agg(F.min("id").alias("first"), F.max("id").alias("last"), F.min("least").alias("least"), F.min("runs").alias("runs"))
    # Equal runs have one representative. Where all its stretches are equal, so are all their runs.
    several = contents.groupBy("least").agg(F.min("first").alias("a"), F.max("last").alias("b"), (F.count("*") > 1).alias("mixed")).where("a < b")
    contents = stored(contents.join(several.select("least", "mixed"), "least").drop("least"), "contents")
    whole = contents.where("not mixed").select("content", "first", F.expr("~shiftleft(-1L, runs)").alias("shared"))

    # The others are compared run by run, once for each content: in the first document that has it.
    mixed = contents.where("mixed").select("content", "first", "last")
    held = mixed.select(F.col("content").bitwiseXOR(F.xxhash64("first")).alias("text_key"))
    chosen = member_test(held, min(held.count(), FILTERED_MEMBERS - 1))

    def expand(batches):
        for batch in batches:
            for row, data, offsets in slices(batch.column(1)):
                s = _Stretches(data, offsets, least_words)
                found = np.flatnonzero(np.asarray(chosen(s.content ^ batch.column(0).to_numpy()[row + s.text])))
                found = found[np.unique(s.content[found], return_index=True)[1]]
                yield pa.RecordBatch.from_arrays([pa.array(s.content[found]), s.run_hashes(found)], ["content", "hashes"])

    expanded = texts.select(F.xxhash64("id"), "text").mapInArrow(expand, "content long, hashes array<long>")
    runs = stored(expanded.join(mixed, "content"), "runs").select("content", "first", "last", F.posexplode("hashes").alias("i", "run"))
    owners = runs.groupBy("run").agg(F.min("first").alias("owner"), F.max("last").alias("last")).where("owner < last").select("run", "owner")
    parts = runs.select("content", "i", "run").join(owners, "run").groupBy("content", F.col("owner").alias("first")).agg(F.expr("bit_or(shiftleft(1L, i))").alias("shared"))

    judged = places.select("id", "text_key", "word", "content").join(whole.union(parts), "content")
    mark = F.struct("word", "shared", (F.col("id") > F.col("first")).alias("removed"))
    marked = judged.groupBy("id", "text_key").agg(F.collect_list(mark).alias("marks"))

    def locate(batches):
        for batch in batches:
            for row, data, offsets in slices(batch.column(1)):
                owner, *values = _passages(data, offsets, batch.column(2).slice(row, len(offsets) - 1), least_words)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row + owner)), *map(pa.array, values)], [key, "start", "end", "removed"])

    located = texts.join(marked, ["id", "text_key"]).select("id", "text", "marks")
    return located.mapInArrow(locate, f"`{key}` {id_type}, start long, end long, removed boolean").distinct()


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paragraphs of ten or more words and passages of fifty or more that occur in several places of the corpus.

    A paragraph has its position, class and number of copies, a passage its start and end.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return repeated_paragraphs(docs).unionByName(repeated_passages(docs), allowMissingColumns=True)
