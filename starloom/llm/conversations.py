"""Turns logged conversations into training texts, without their earlier snapshots.

A chat service often logs a conversation again after every turn, so one log
is the beginning of another.  Every turn gets a hash of all turns up to it.  A
conversation whose last hash is that of an earlier turn elsewhere is a
snapshot and is dropped; of equal conversations the smallest id stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import stored

PART_TURNS = 256  # turns that are numbered and hashed in one group


def _prefixes(turns: DataFrame) -> DataFrame:
    """``turns(conv, turn, a, b)`` with ``place`` in the conversation and ``h1, h2``, the hashes of all turns up to it.

    A conversation is cut into pieces by turn number, so that even one with
    very many turns is spread over tasks.
    """
    piece = F.floor(F.col("turn") / PART_TURNS)
    turns = turns.withColumn("piece", piece)
    own = Window.partitionBy("conv", "piece").orderBy("turn", "a", "b")
    before = Window.partitionBy("conv").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    sizes = turns.groupBy("conv", "piece").agg(F.count("*").alias("n"))
    sizes = sizes.select("conv", "piece", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("skipped"))
    placed = turns.withColumn("local", F.row_number().over(own)).join(sizes, ["conv", "piece"])
    placed = placed.withColumn("place", F.col("skipped") + F.col("local")).drop("skipped", "local")
    one, two = F.xxhash64("place", "a", "b"), F.xxhash64(F.lit(1), "place", "b", "a")
    placed = stored(placed.withColumns({"t1": one, "t2": two}), "turn-places")
    sums = placed.groupBy("conv", "piece").agg(F.bit_xor("t1").alias("s1"), F.bit_xor("t2").alias("s2"))
    earlier = sums.select(
        "conv", "piece",
        F.coalesce(F.bit_xor("s1").over(before), F.lit(0)).alias("e1"),
        F.coalesce(F.bit_xor("s2").over(before), F.lit(0)).alias("e2"),
    )
    upto = Window.partitionBy("conv", "piece").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    running = placed.withColumn("r1", F.bit_xor("t1").over(upto)).withColumn("r2", F.bit_xor("t2").over(upto))
    return running.join(earlier, ["conv", "piece"]).select(
        "conv", "turn", "a", "b", "place", F.col("r1").bitwiseXOR(F.col("e1")).alias("h1"),
        F.col("r2").bitwiseXOR(F.col("e2")).alias("h2"),
    )


def _rendered(role: Column, text: Column) -> Column:
    return F.concat(F.lit("<|"), F.coalesce(role, F.lit("user")), F.lit("|>\n"), F.coalesce(text, F.lit("")), F.lit("\n<|end|>\n"))


def format_conversations(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
    most_turns: int | None = None,
) -> DataFrame:
    """``conv_col, part, n_turns, text`` of every conversation that isn't the beginning of another.

    A conversation is one text, part 0, unless ``most_turns`` limits the turns
    of a text; the parts of a longer one, from 0, then follow each other.  Turns are ordered by their
    number, where NULL counts as -1, and then by content.  A turn that is repeated as a
    whole row counts once.  A NULL role is a user's, a NULL text is empty.
    Turns without a conversation id are passed over.
    """
    rows = turns.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).alias("conv"), F.coalesce(F.col(turn_col).cast("long"), F.lit(-1)).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("said")
    ).withColumns({
        "a": F.xxhash64(F.coalesce("role", F.lit("user")), F.coalesce("said", F.lit(""))),
        "b": F.xxhash64(F.lit(1), F.coalesce("said", F.lit("")), F.coalesce("role", F.lit("user"))),
    })
    prefixes = stored(_prefixes(rows.select("conv", "turn", "a", "b").distinct()), "turn-prefixes")
    ends = prefixes.groupBy("conv").agg(F.max(F.struct("place", "h1", "h2")).alias("e")).select("conv", "e.*")
    ends = stored(ends, "conversation-ends")
    inner = (
        prefixes.join(ends.select("conv", F.col("place").alias("length")), "conv")
        .where(F.col("place") < F.col("length")).select("place", "h1", "h2").distinct()
    )
    whole = ends.groupBy("place", "h1", "h2").agg(F.min("conv").alias("conv"))
    maximal = whole.join(inner, ["place", "h1", "h2"], "left_anti").select("conv")
    # Of rows that agree in turn, role and text one is rendered.
    spoken = rows.groupBy("conv", "turn", "a", "b").agg(F.any_value("role").alias("role"), F.any_value("said").alias("said"))
    kept = prefixes.join(maximal, "conv", "left_semi")
    piece = F.struct("place", _rendered(F.col("role"), F.col("said")).alias("text"))
    return (
        kept.join(spoken, ["conv", "turn", "a", "b"])
        .withColumn("part", (F.floor((F.col("place") - 1) / most_turns) if most_turns else F.lit(0)).cast("int"))
        .groupBy("conv", "part")
        .agg(F.count("*").alias("n_turns"), F.array_sort(F.collect_list(piece)).alias("pieces"))
        .select(F.col("conv").alias(conv_col), "part", "n_turns", F.array_join("pieces.text", "").alias("text"))
    )
