"""The trie of all conversation beginnings, with what sharing each beginning saves.

Equal conversations are first collapsed into one weighted sequence, so that a
conversation logged a million times is handled once.  Every beginning of a
sequence has a hash of all turns up to it; beginnings with equal hashes are one
node.  Sequences that are the beginning of another are dropped by an anti-join,
what remains are the leaves, and the weighted beginnings are added up to nodes.

A beginning belongs to many sequences.  The one with the smallest conversation
owns it, which lets totals over distinct nodes be taken along the sequences
instead of level by level.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import stored

PIECE = 8  # a conversation is cut into pieces of 2^8 turn numbers, so that a very long one is spread over tasks
BLOCK = 16  # ids are listed in blocks of 2^16 possible values
NODE = ["depth", "h1", "h2"]


def _running(rows: DataFrame, key: str, order: list[str], totals: dict[str, tuple]) -> DataFrame:
    """``rows`` with each column of ``totals`` added up over its ``key``, up to and with the row.

    ``totals`` gives for a column how to add up rows and how to add two sums.
    The first column of ``order`` is a number.
    """
    rows = rows.withColumn("piece", F.shiftright(order[0], PIECE))
    within = Window.partitionBy(key, "piece").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(key).orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = rows.groupBy(key, "piece").agg(*[add(c).alias(c) for c, (add, _) in totals.items()])
    pieces = pieces.select(key, "piece", *[F.coalesce(add(c).over(before), F.lit(0)).alias(f"{c}_before") for c, (add, _) in totals.items()])
    summed = {c: plus(add(c).over(within), F.col(f"{c}_before")) for c, (add, plus) in totals.items()}
    return rows.join(pieces, [key, "piece"]).withColumns(summed).drop("piece", *[f"{c}_before" for c in totals])


SUM, XOR = (F.sum, Column.__add__), (F.bit_xor, Column.bitwiseXOR)


def _beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each beginning of each conversation, the one without turns included.

    ``h1, h2`` identify the beginning, ``p1, p2`` the one before it, and
    ``length`` is that of its last text.
    """
    numbered = _running(turns.withColumn("depth", F.lit(1).cast("long")), "conv", ["turn", "a", "b"], {"depth": SUM})
    own = {"t1": F.xxhash64("depth", "a", "b"), "t2": F.xxhash64(F.lit(1), "depth", "b", "a")}
    numbered = numbered.withColumns(own).select("conv", "depth", "length", "t1", "t2", F.col("t1").alias("h1"), F.col("t2").alias("h2"))
    hashed = _running(stored(numbered, "numbered-turns"), "conv", ["depth"], {"h1": XOR, "h2": XOR}).select(
        "conv", *NODE, "length", F.expr("h1 ^ t1").alias("p1"), F.expr("h2 ^ t2").alias("p2")
    )
    zero = F.lit(0).cast("long")
    return hashed.unionByName(conversations.select("conv", *[zero.alias(c) for c in (*NODE, "length", "p1", "p2")]))


def _end_lists(ends: DataFrame) -> DataFrame:
    """``ends_sha256`` of each sequence: the digest of the ids of its conversations, ascending, comma-joined.

    Ids are joined to blocks of text first.  A sequence's blocks then pass
    through one digest in order, so no list of ids is ever held whole.
    """
    blocks = ends.groupBy(*NODE, F.shiftright("conv", BLOCK).alias("block")).agg(
        F.array_join(F.array_sort(F.collect_list("conv")), ",").alias("ids")
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, sha = None, None
        for batch in batches:
            done = []
            for depth, h1, h2, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (depth, h1, h2) == current:
                    sha.update(b",")
                else:
                    if current:
                        done.append((*current, sha.hexdigest()))
                    current, sha = (depth, h1, h2), hashlib.sha256()
                sha.update(ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip(types.names, d, strict=True)) for d in done], types)
        if current:
            yield pa.RecordBatch.from_pylist([dict(zip(types.names, (*current, sha.hexdigest()), strict=True))], types)

    types = pa.schema([*((c, pa.int64()) for c in NODE), ("ends_sha256", pa.string())])
    ordered = blocks.repartition(*NODE).sortWithinPartitions(*NODE, "block").select(*NODE, "ids")
    return ordered.mapInArrow(digest, "depth long, h1 long, h2 long, ends_sha256 string")


def prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn",
    role_col: str = "role", text_col: str = "text",
) -> DataFrame:
    """One row for each distinct beginning (role and text of the first turns) of a conversation.

    * ``conv_id``: the smallest conversation that begins so; ``depth``: the number of turns;
      ``parent_conv_id``: ``conv_id`` of the beginning one turn shorter, NULL for the one without turns;
    * ``n_convs``: conversations that begin so; ``n_children``: beginnings one turn longer;
      ``n_leaves``: beginnings among it and its continuations that nothing continues;
    * ``saved_tokens``: characters that are stored once instead of repeatedly in it and its continuations;
    * ``ends_sha256``: digest of the ids of the conversations that end here, ascending, comma-joined.

    Turns are ordered by number, NULL first, then by content; a turn delivered
    twice counts twice.  A NULL role or text is empty.  Turns without a
    conversation are passed over.  ``conversations`` may name conversations that
    have no turns.  Ids are whole numbers.  Without any conversation the result is
    empty.  Other columns are not used.
    """
    conv, text = F.col(conv_col).cast("long").alias("conv"), F.coalesce(text_col, F.lit(""))
    role = F.coalesce(role_col, F.lit(""))
    rows = turns.where(F.col(conv_col).isNotNull()).select(
        conv, F.coalesce(F.col(turn_col).cast("long"), F.lit(-(2**63))).alias("turn"), F.xxhash64(role, text).alias("a"),
        F.xxhash64(F.lit(1), text, role).alias("b"), F.char_length(text).cast("long").alias("length"),
    )
    named = rows.select("conv")
    if conversations is not None:
        named = named.unionByName(conversations.where(F.col(conv_col).isNotNull()).select(conv))
    begun = stored(_beginnings(stored(rows, "turns"), named.distinct()), "beginnings")

    # Collapse equal conversations; the smallest id of each sequence stands for all.
    ends = begun.groupBy("conv").agg(F.max(F.struct(*NODE)).alias("end")).select("conv", "end.*")
    sequences = ends.groupBy(*NODE).agg(F.min("conv").alias("conv"), F.count("*").alias("weight"))
    sequences = stored(sequences, "sequences")
    paths = begun.join(sequences.select("conv", "weight", F.col("depth").alias("full")), "conv")
    paths = stored(paths, "sequence-beginnings")
    leaves = sequences.join(paths.where("depth < full").select(*NODE).distinct(), NODE, "left_anti").select("conv", F.lit(1).alias("leaf"))

    nodes = paths.join(leaves, "conv", "left").groupBy(*NODE).agg(
        F.min("conv").alias("conv_id"), F.sum("weight").alias("n_convs"), F.count("leaf").alias("n_leaves")
    )
    nodes = stored(nodes, "trie-nodes")
    owned = F.col("conv") == F.col("conv_id")
    paths = stored(paths.join(nodes.select(*NODE, "conv_id"), NODE), "owned-beginnings")

    # What a sequence adds from here to its end: its texts for all its conversations, less each distinct node once.
    gain = F.col("weight") * F.col("length") - F.when(owned, F.col("length")).otherwise(0)
    upwards = paths.select("conv", *NODE, (-F.col("depth")).alias("up"), gain.alias("saved_tokens"))
    saved = _running(upwards, "conv", ["up"], {"saved_tokens": SUM}).groupBy(*NODE).agg(F.sum("saved_tokens").alias("saved_tokens"))
    children = paths.where(owned & (F.col("depth") > 0)).groupBy((F.col("depth") - 1).alias("depth"), F.col("p1").alias("h1"), F.col("p2").alias("h2"))
    above = paths.select(F.col("conv").alias("conv_id"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(saved, NODE).join(children.agg(F.count("*").alias("n_children")), NODE, "left").join(_end_lists(ends), NODE, "left")
        .join(above, ["conv_id", "depth"], "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves",
            "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
        )
    )
