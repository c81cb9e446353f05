"""Chat formatting over logs that hold a conversation many times as it grew.

A chat service often logs the whole conversation after every turn, so one
conversation appears as a chain of snapshots, each a prefix of the next.
Rolling hashes of the turn prefixes find the snapshots that a longer one
contains; an anti-join leaves the maximal conversations, which are rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The conversations that no longer one starts with: conv_id, n_turns, n_logged.

    ``n_logged`` counts the identical logs; the smallest conv_id stands for
    them.  Turns are ordered by ``turn``, NULL last; turns that share a number
    follow by role and text.  A turn logged twice in one conversation counts
    once.  Turns without conv_id belong to no conversation and are left out.
    """
    hashed = (
        turns.where("conv_id IS NOT NULL")
        .select("conv_id", "turn", "role", F.sha2(_text(), 256).alias("digest"))
        .distinct()
    )
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "digest")
    turn_no = F.row_number().over(in_order)
    # XOR of hashes that contain the turn's place: order matters, and one running pass gives all prefixes
    prefixes = (
        hashed.select("conv_id", turn_no.alias("n_turns"), "role", "digest", F.lead("digest").over(in_order).isNull().alias("last"))
        .withColumns({name: _turn_hash(name) for name in ("hash_a", "hash_b")})
        .select(
            "conv_id",
            "n_turns",
            "last",
            *(F.bit_xor(name).over(Window.partitionBy("conv_id").orderBy("n_turns")).alias(name) for name in ("hash_a", "hash_b")),
        )
    )
    state = ["n_turns", "hash_a", "hash_b"]
    logged = prefixes.where("last").groupBy(*state).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_logged"))
    continued = prefixes.where("NOT last").select(*state).distinct()
    return logged.join(continued, state, "left_anti").select("conv_id", "n_turns", "n_logged")


def format_conversations(turns: DataFrame) -> DataFrame:
    """Render every maximal conversation: conv_id, n_turns, n_logged, text.

    Each turn becomes ``<|im_start|>role``, a line break, its text and
    ``<|im_end|>``; turns are joined by line breaks.  Markers inside a text lose
    their bars, so that no text can pose as a turn.  A NULL role is rendered as
    ``unknown`` and a NULL text as empty.
    """
    rendered = F.concat(
        F.lit(TURN_START), _plain(F.coalesce("role", F.lit("unknown"))), F.lit("\n"), _plain(_text()), F.lit(TURN_END)
    )
    kept = maximal_conversations(turns)
    lines = turns.select("conv_id", "turn", "role", F.sha2(_text(), 256).alias("digest"), rendered.alias("line"))
    by_turn = F.struct(F.col("turn").isNull(), "turn", "role", "digest", "line")
    texts = (
        lines.join(kept.select("conv_id"), "conv_id", "left_semi")
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_set(by_turn)).alias("turns"))
        .select("conv_id", F.array_join(F.col("turns.line"), "\n").alias("text"))
    )
    return kept.join(texts, "conv_id")


def _text() -> Column:
    return F.coalesce("text", F.lit(""))


def _turn_hash(seed: str) -> Column:
    return F.xxhash64(F.lit(seed), "n_turns", F.coalesce("role", F.lit("unknown")), "digest")


def _plain(text: Column) -> Column:
    return F.regexp_replace(text, r"<\|(im_start|im_end)\|>", "<$1>")
