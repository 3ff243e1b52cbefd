"""Language identification with averaged hashed subword embeddings and a linear softmax.

A text is the mean of the embeddings of its letter trigrams, hashed into a fixed number of
buckets. The embeddings and the softmax are trained together by stochastic gradient descent in
numpy on a bounded sample of labelled texts. A temperature fitted on texts kept out of the
training makes the scores honest probabilities, so that a text can be rejected by its score.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from faregate.llm.text_arrays import byte_classes, slices

BUCKETS = 4096
UNDETERMINED = "und"
# Languages whose sizes are sent to every task.
LISTED_LANGUAGES = 10_000

# ASCII bytes that are not letters separate words here: control characters, digits, punctuation.
_NOT_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())


def trigram_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the hashed letter trigrams of each text: a row per text, a column per bucket."""
    n_texts = len(offsets) - 1
    b = byte_classes(drop=_NOT_LETTERS)[data]
    # Capital Latin letters with marks (C3 80 to C3 9E in UTF-8) count as their small forms.
    capital = np.flatnonzero((b[:-1] == 0xC3) & (b[1:] >= 0x80) & (b[1:] <= 0x9E) & (b[1:] != 0x97)) + 1
    b[capital] += 0x20
    if len(b) < 3:
        return np.zeros((n_texts, BUCKETS), dtype=np.float32)
    b = b.astype(np.uint32)
    bucket = ((b[:-2] * 0x9E3779B1 ^ b[1:-1] * 0x85EBCA77 ^ b[2:] * 0xC2B2AE3D) * np.uint32(0x27D4EB2F)) >> np.uint32(20)
    text = np.repeat(np.arange(n_texts), np.diff(offsets))
    keep = (text[:-2] == text[2:]) & (b[1:-1] != 0x20)
    flat = text[:-2][keep] * BUCKETS + bucket[keep]
    return np.bincount(flat, minlength=n_texts * BUCKETS).reshape(n_texts, BUCKETS).astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """Trained tables: languages in the order of the softmax, embeddings, softmax weights, temperature."""

    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        mean = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        logits = (mean @ (self.embeddings @ self.weights) + self.bias) / self.temperature
        e = np.exp(logits - logits.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)


def train(counts: np.ndarray, languages: np.ndarray, dimensions: int = 16, epochs: int = 40, rate: float = 20.0, seed: int = 7) -> LanguageModel:
    """Fit the model by gradient steps on batches of 32 texts; every fifth text calibrates it instead."""
    names, y = np.unique(languages, return_inverse=True)
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(y))
    held, fit = (order[::5], np.setdiff1d(order, order[::5])) if len(y) >= 50 else (order, order)
    x = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    emb = rng.normal(0, 0.5, (counts.shape[1], dimensions)).astype(np.float32)
    w = np.zeros((dimensions, len(names)), dtype=np.float32)
    bias = np.zeros(len(names), dtype=np.float32)
    target = np.eye(len(names), dtype=np.float32)[y]
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for batch in np.array_split(rng.permutation(fit), max(1, len(fit) // 32)):
            hidden = x[batch] @ emb
            logits = hidden @ w + bias
            p = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = (p / p.sum(axis=1, keepdims=True) - target[batch]) / len(batch)
            back = error @ w.T
            w -= 0.05 * step * hidden.T @ error
            bias -= 0.05 * step * error.sum(axis=0)
            emb -= step * x[batch].T @ back
    model = LanguageModel([str(n) for n in names], emb, w, bias, 1.0)

    def loss(t: float) -> float:
        p = LanguageModel(model.languages, emb, w, bias, t).probabilities(counts[held])
        return -float(np.log(np.maximum(p[np.arange(len(held)), y[held]], 1e-12)).mean())

    return LanguageModel(model.languages, emb, w, bias, min((0.25 * 1.25**i for i in range(16)), key=loss))


def labelled_sample(labelled: DataFrame, key: str, per_language: int, at_most: int) -> DataFrame:
    """Up to `per_language` keys of each language, chosen by the keys' hashes, `at_most` in all.

    Of large languages only keys with small hashes are ranked, about four for each one wanted.
    """
    rows = labelled.select(key, "lang", F.xxhash64(key).alias("hash"))
    sizes = rows.groupBy("lang").agg(F.approx_count_distinct(key).alias("keys"))
    # Languages beyond the largest LISTED_LANGUAGES are ranked whole.
    large = F.broadcast(sizes.where(F.col("keys") > 4 * per_language).orderBy(F.desc("keys"), "lang").limit(LISTED_LANGUAGES))
    share = F.coalesce(4 * per_language / F.col("keys"), F.lit(1.0))
    low = rows.join(large, "lang", "left").where(F.col("hash") / 2.0**64 + 0.5 <= share).select(key, "lang", "hash").distinct()
    ranked = low.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("hash", key)))
    return ranked.where(F.col("place") <= per_language).orderBy("place", "lang").limit(at_most).select(key)


def fit_language_model(docs: DataFrame, usable: Column, key: str = "doc_id", per_language: int = 600, at_most: int = 3000) -> LanguageModel | None:
    """Train on documents where `usable` holds and both text and lang are present.

    The sample is bounded by `per_language` and `at_most`; only its trigram counts (8 KB a text)
    reach the driver. Returns None when no document qualifies.
    """
    labelled = docs.where(usable & F.col("text").isNotNull() & F.col("lang").isNotNull())
    sample = F.broadcast(labelled_sample(labelled, key, per_language, at_most))

    def count(batches):
        for batch in batches:
            for row, data, offsets in slices(batch.column(1)):
                counts = np.minimum(trigram_counts(data, offsets), 65504).astype(np.float16)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(counts)), pa.array([c.tobytes() for c in counts], pa.binary())], ["lang", "counts"]
                )

    rows = labelled.join(sample, key, "left_semi").select("lang", "text").mapInArrow(count, "lang string, counts binary").limit(2 * at_most).collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (r["lang"], bytes(r["counts"])))
    counts = np.frombuffer(b"".join(r["counts"] for r in rows), dtype=np.float16).reshape(len(rows), BUCKETS).astype(np.float32)
    return train(counts, np.array([r["lang"] for r in rows]))


def identify_language(docs: DataFrame, model: LanguageModel | None, text: str = "text", min_score: float = 0.5) -> DataFrame:
    """Add lang_pred, score (its calibrated probability) and lang_rejected to every row.

    lang_pred is 'und' with score 0 for texts that are null or have no letter, and for every
    text if there is no model. lang_rejected is true for those and for scores below `min_score`.
    Existing columns of these names are replaced.
    """
    docs = docs.drop("lang_pred", "score", "lang_rejected")
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0), "lang_rejected": F.lit(True)})
    names = pa.array(model.languages)

    @F.pandas_udf("struct<lang: string, score: double>")
    def predict(texts):
        import pandas as pd

        langs, scores = [], []
        for _, data, offsets in slices(pa.Array.from_pandas(texts, type=pa.string())):
            p = model.probabilities(trigram_counts(data, offsets))
            langs += names.take(pa.array(p.argmax(axis=1))).to_pylist()
            scores.append(p.max(axis=1))
        return pd.DataFrame({"lang": langs, "score": np.concatenate(scores) if scores else []})

    known = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return (
        docs.withColumn("_guess", predict(F.col(text)))
        .withColumns(
            {
                "lang_pred": F.when(known, F.col("_guess.lang")).otherwise(UNDETERMINED),
                "score": F.when(known, F.least(F.col("_guess.score"), F.lit(1.0))).otherwise(0.0),
            }
        )
        .withColumn("lang_rejected", (F.col("lang_pred") == UNDETERMINED) | (F.col("score") < min_score))
        .drop("_guess")
    )


def held_out(key: str = "doc_id") -> Column:
    """True for the third of the documents that no training ever sees, by a checksum of their key."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document, learning only from documents that are not held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = fit_language_model(docs, ~held_out())
    return identify_language(docs.select("doc_id", "text", held_out().alias("held_out")), model).select("doc_id", "held_out", "lang_pred", "score", "lang_rejected")
