"""Quality rules as a short-circuit cascade, ordered by what each rule rejects for its cost.

Every rule is a Spark expression that is true for texts to reject. A sample of the table gives
each rule's share of rejections and its running time; rules that reject much per second go first.
The cascade is one CASE expression, so a text that one rule rejects is not shown to the later
ones. The order changes the running time only, never which texts are kept.
"""

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faregate.llm.storage import stored

_SPACES = " \t\n\u000b\f\r"
_WORD_GAP = r"[\x20\x09-\x0D]+"
WINDOW_WORDS = 5
SAMPLE_ROWS = 2000

# Words of abuse; a text with two or more of them is rejected.
INSULTS = ("bastard", "clown", "dumbass", "idiot", "imbecile", "loser", "moron", "pathetic", "scum", "scumbag", "stupid", "worthless")


@dataclass(frozen=True)
class Rule:
    """A named test; `rejects` is true for texts to reject and may use the columns of `text_measures`."""

    name: str
    rejects: Column


def bind(value: Column, body) -> Column:
    """`body(value)` with the value computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _words_in_repeated_windows(words: Column) -> Column:
    """How many words lie in a window of five words that occurs at least twice."""
    n = WINDOW_WORDS

    def covered(windows: Column) -> Column:
        # Equal windows become neighbours in the sorted array; of their positions, each covers
        # five words less the overlap with the next.
        def positions(s: Column) -> Column:
            same = lambda x, i: x["h"] == F.get(s, i)["h"]
            repeated = F.filter(s, lambda x, i: F.coalesce(same(x, i - 1), F.lit(False)) | F.coalesce(same(x, i + 1), F.lit(False)))
            return F.sort_array(F.transform(repeated, lambda x: x["i"]))

        def length(p: Column) -> Column:
            steps = F.transform(p, lambda x, i: F.least(F.lit(n), F.coalesce(F.get(p, i + 1) - x, F.lit(n))))
            return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

        by_hash = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return bind(bind(by_hash, positions), length)

    def counted(w: Column) -> Column:
        windows = F.transform(F.slice(w, 1, F.size(w) - (n - 1)), lambda x, i: F.xxhash64(x, *(F.get(w, i + j) for j in range(1, n))))
        return bind(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))

    return F.when(F.size(words) <= n, 0).otherwise(bind(words, counted))


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words (replacing such columns).

    Words are runs of characters other than ASCII white space. A null or blank text has none, and
    all its measures but the symbols are 0.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.btrim(value, F.lit(_SPACES))
    lines = F.filter(F.split(value, "\n"), lambda line: F.length(F.btrim(line, F.lit(_SPACES))) > 0)
    measured = docs.drop("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    measured = measured.withColumn("_words", F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, _WORD_GAP)))
    return measured.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": (F.octet_length(value) - F.octet_length(F.regexp_replace(value, r"[#*$%&|<>]", ""))).cast("long"),
            "n_dup_lines": bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
            "n_repeat_words": _words_in_repeated_windows(F.col("_words")).cast("long"),
        }
    ).drop("_words")


def standard_rules(text: str = "text") -> list[Rule]:
    """Rules for running prose in languages with spaces between words."""
    value, words = F.col(text), F.col("n_words")
    return [
        Rule("symbols", F.col("n_symbols") * 10 > words),
        Rule("word length", ~F.col("word_chars").between(2 * words, 15 * words)),
        Rule("repeated lines", F.col("n_dup_lines") * 10 > 3 * F.size(F.split(value, "\n"))),
        Rule("capitals", 2 * F.length(F.regexp_replace(value, r"[^\p{Lu}]+", "")) > F.col("word_chars")),
        Rule("few letters", 5 * F.length(F.regexp_replace(value, r"[^\p{L}]+", "")) < 3 * F.col("word_chars")),
        Rule("insults", F.size(F.regexp_extract_all(value, F.lit(rf"(?i)\b(?:{'|'.join(INSULTS)})s?\b"), 0)) >= 2),
    ]


def ordered_rules(sample: DataFrame, rules: list[Rule]) -> list[Rule]:
    """The rules by rejections per second on a small stored table, best first."""

    def measure(rejects: Column) -> tuple[float, int]:
        start = time.perf_counter()
        rejected = sample.agg(F.count_if(rejects)).first()[0]
        return time.perf_counter() - start, rejected

    measure(F.lit(False))  # the first run also opens files and compiles code
    idle, _ = measure(F.lit(False))
    found = {rule.name: measure(rule.rejects) for rule in rules}
    return sorted(rules, key=lambda rule: -found[rule.name][1] / max(found[rule.name][0] - idle, 1e-3))


def apply_rules(measured: DataFrame, rules: list[Rule], into: str = "rejected_by") -> DataFrame:
    """Add the name of the first rule that rejects each text, or null; a rule on nulls rejects nothing."""
    first = F.lit(None).cast("string")
    for rule in reversed(rules):
        first = F.when(rule.rejects, rule.name).otherwise(first)
    return measured.withColumn(into, first)


def rated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document and whether it passes the base limits and all standard rules."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    share = min(1.0, SAMPLE_ROWS / max(1, docs.count()))
    rules = ordered_rules(stored(text_measures(docs.sample(share, seed=1)), "sample"), standard_rules())
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rated = text_measures(docs).withColumn("base_failed", failed)
    rules = [Rule("base limits", F.col("base_failed")), *rules]
    return apply_rules(rated, rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", F.col("rejected_by").isNull().alias("kept")
    )
