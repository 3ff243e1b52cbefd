"""Find credentials in texts, and link the parts of credentials that are weak evidence alone.

Assigned secrets, access keys and long hexadecimal strings are reported wherever they stand. A user
name, a random-looking string or a server address alone is nothing to report; each is a weak
candidate, reported only when a complementary part stands near it in the same text: a secret beside
an identifier or an endpoint. An interval join finds these neighbours.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from faregate.llm.storage import stored

# Characters between the starts of two parts that still belong to one credential.
SCOPE = 200


@dataclass(frozen=True)
class SecretKind:
    """What one kind of part looks like: `group` of each match needs `least` characters."""

    name: str
    pattern: str
    role: str
    weak: bool
    group: int = 0
    least: int = 1


_ASSIGNED = r"""["']?\x20*[:=]\x20*["']?"""
# One long part, or parts joined by dots of which the last is long (host and file names end in a short one).
# A full stop may follow unless it joins another part.
_RANDOM = (
    r"(?<![\w+/=.-])(?=[A-Za-z+/_=.-]*[0-9])(?=[0-9+/_=.-]*[A-Za-z])"
    r"(?:[A-Za-z0-9+/_=-]{20,}+|(?:[A-Za-z0-9_-]++\.){1,4}[A-Za-z0-9_-]{20,}+)(?!\.?[A-Za-z0-9+/_=-])"
)
KINDS = (
    SecretKind("assign", r"((?i:password|passwd|secret|token|api_?key))" + _ASSIGNED + r"([A-Za-z0-9+/_.=-]+)", "secret", False, 2, 6),
    SecretKind("access", r"AKIA[A-Z0-9]+", "identifier", False, 0, 20),
    SecretKind("hex", r"[0-9a-f]+", "secret", False, 0, 24),
    SecretKind("identifier", r"(?i:\b(?:user(?:_?name)?|login|account|client_?id|access_?key_?id))" + _ASSIGNED + r"([A-Za-z0-9@._-]+)", "identifier", True, 1, 3),
    SecretKind("random", _RANDOM, "secret", True),
    SecretKind("endpoint", r"\b(?:[a-z][a-z0-9+]{1,15}://[^\s\"'<>]+|(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?::[0-9]+)?\b)", "endpoint", True),
)
_ORDER = {kind.name: i for i, kind in enumerate(KINDS)}
# A cheaper pattern that every text with a match of the kind satisfies.
_SIGNS = {"hex": r"[0-9a-f]{24}", "random": r"[A-Za-z0-9+/_=-]{20}"}


def _found(text: Column, kind: SecretKind) -> Column:
    """Array of (gap, size, fits) for the matches in order: characters before each since the last one, its length."""
    lengths = lambda values: F.transform(values, F.length)
    matches = lengths(F.regexp_extract_all(text, F.lit(kind.pattern), 0))
    sizes = lengths(F.regexp_extract_all(text, F.lit(kind.pattern), kind.group)) if kind.group else matches
    gaps = lengths(F.split(text, kind.pattern, -1))
    found = F.transform(F.arrays_zip(matches.alias("size"), gaps.alias("gap"), sizes.alias("part")), lambda m: F.struct(m["gap"].alias("gap"), m["size"].alias("size"), (m["part"] >= kind.least).alias("fits")))
    # There is one gap more than matches.
    found = F.filter(found, lambda m: m["size"].isNotNull())
    return F.when(text.rlike(_SIGNS.get(kind.name, kind.pattern)), found)


def secret_spans(texts: DataFrame, kinds: tuple[SecretKind, ...] = KINDS) -> DataFrame:
    """(row_key, kind, role, weak, start, end) of all matches in distinct `row_key`, `text` rows; ends are exclusive."""
    by_kind = [F.struct(F.lit(k.name).alias("kind"), F.lit(k.role).alias("role"), F.lit(k.weak).alias("weak"), _found(F.col("text"), k).alias("found")) for k in kinds]
    found = texts.select("row_key", F.explode(F.array(*by_kind)).alias("k")).select("row_key", "k.*").where(F.size("found") > 0)
    matches = found.select("row_key", "kind", "role", "weak", F.posexplode("found").alias("place", "m"))
    so_far = Window.partitionBy("row_key", "kind").orderBy("place")
    ends = matches.withColumn("end", F.sum(F.col("m.gap") + F.col("m.size")).over(so_far)).where("m.fits")
    return ends.select("row_key", "kind", "role", "weak", (F.col("end") - F.col("m.size")).alias("start"), "end")


def linked_weak_spans(spans: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Weak spans with a complementary part within `scope` characters.

    Texts are divided into ranges of `scope` characters. A neighbour lies in the same range or in
    one beside it, of which the first and last part of each role tell whether one is near enough,
    so the join sees a few rows per span however many parts a text has.
    """
    own = F.floor(F.col("start") / scope)
    ranges = spans.groupBy("row_key", own.alias("range"), "role").agg(F.min("start").alias("first"), F.max("start").alias("last"))
    ranges = ranges.withColumnRenamed("role", "other")
    known = spans.where("not weak").select("row_key", "start", "end")
    weak = spans.where("weak").join(known, ["row_key", "start", "end"], "left_anti")
    near = weak.withColumn("range", F.explode(F.array(own - 1, own, own + 1)))
    complementary = "(role = 'secret') <> (other = 'secret')"
    return near.join(ranges, ["row_key", "range"]).where(f"{complementary} and first <= start + {scope} and last >= start - {scope}").select(spans.columns).distinct()


def scan_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key and `spans`, an array of (start, order, kind, end) in this order.

    A null text has no spans. Positions count characters from 0. Repeated rows stay repeated.
    """
    keyed = docs.select(F.col(key), F.coalesce(text, F.lit("")).alias("text")).withColumn("row_key", F.xxhash64("text"))
    signs = "|".join(f"(?:{_SIGNS.get(k.name, k.pattern)})" for k in KINDS)
    texts = keyed.where(F.col("text").rlike(signs)).select("row_key", "text").dropDuplicates(["row_key"])
    spans = stored(secret_spans(texts), "spans")
    reported = spans.where("not weak").union(linked_weak_spans(spans))
    order = F.create_map(*(F.lit(x) for pair in _ORDER.items() for x in pair))
    lists = reported.groupBy("row_key").agg(F.sort_array(F.collect_list(F.struct("start", order[F.col("kind")].alias("order"), "kind", "end"))).alias("spans"))
    return keyed.select(key, "row_key").join(lists, "row_key", "left").select(key, F.coalesce("spans", F.array().cast(lists.schema["spans"].dataType)).alias("spans"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, positions and a checksum of the credentials in every document."""
    found = scan_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["order"] < 3)
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"),
    )
