"""Collapse cumulative snapshots of chat logs and render the conversations that remain.

Chat services log a conversation again after each turn, so that most logged conversations are the
beginning of a longer one. A rolling hash over the turns names every prefix; conversations whose
whole name is also the name of a shorter part of another one are removed by an anti-join.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Turns rendered into one text; a longer conversation continues in further parts.
PART_TURNS = 1000


def numbered_turns(turns: DataFrame) -> DataFrame:
    """Distinct turns with their place in the conversation (`position`) and the hash of all up to it (`prefix`).

    Turns are ordered by turn, then role and text; null values come first and count as empty
    roles and texts. Exact repetitions of a turn within a conversation count once. Turns without
    a conversation are left out. Other columns are dropped.
    """
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = rows.withColumn("position", F.row_number().over(order))
    # Each turn's hash includes its place, so that their exclusive or depends on the order; two
    # independent hashes make 128 bits.
    up_to = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hashes = [F.xxhash64(F.lit(salt), "position", F.length("role"), "role", "text") for salt in (1, 2)]
    return rows.withColumn("prefix", F.struct(*(F.bit_xor(h).over(up_to).alias(f"h{i}") for i, h in enumerate(hashes))))


def maximal_conversations(numbered: DataFrame) -> DataFrame:
    """conv_id and n_turns of conversations that no longer one begins with; of equal ones the smallest id."""
    whole = numbered.groupBy("conv_id").agg(F.max("position").alias("n_turns"), F.max_by("prefix", "position").alias("prefix"))
    whole = whole.groupBy("prefix", "n_turns").agg(F.min("conv_id").alias("conv_id"))
    ends = numbered.groupBy("conv_id").agg(F.max("position").alias("end"))
    longer = numbered.join(ends, "conv_id").where("position < end").select("prefix", F.col("position").alias("n_turns")).distinct()
    return whole.join(longer, ["prefix", "n_turns"], "left_anti").select("conv_id", "n_turns")


def render_conversations(numbered: DataFrame, kept: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """One text per kept conversation (conv_id, part, n_turns, text), with a header line before each turn.

    Marks such as `<|end|>` within roles and texts get a backslash after the `<` (one more, if they
    have some already), so that no text can end its turn or begin another.
    """
    turns = numbered.join(kept, "conv_id").withColumn("part", F.floor((F.col("position") - 1) / part_turns))
    role, text = (F.regexp_replace(c, r"<(\\*)\|", r"<$1\\|") for c in ("role", "text"))
    block = F.concat(F.lit("<|"), role, F.lit("|>\n"), text, F.lit("\n<|end|>\n"))
    parts = turns.groupBy("conv_id", "part", "n_turns").agg(F.sort_array(F.collect_list(F.struct("position", block.alias("block")))).alias("blocks"))
    return parts.select("conv_id", "part", "n_turns", F.array_join(F.col("blocks.block"), "").alias("text"))


def rendered_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training texts of all logged conversations that are not the beginning of another one."""
    numbered = numbered_turns(spark.read.parquet(f"{tables_dir}/conversations.parquet"))
    return render_conversations(numbered, maximal_conversations(numbered))
