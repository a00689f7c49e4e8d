"""Format conversations for training: marked turns, a loss mask, and turn-order checks.

A template names, for every role, the strings around a turn and whether its text
is trained on; it also names the role that may follow each role. Both are data.
The output has one row per turn with its text segments and their loss flags, so
no conversation has to fit into one value.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START = "<start>"


@dataclass(frozen=True)
class Template:
    """Marks by role, roles that are trained on, and the allowed turn order.

    Every control string starts with ``<`` or ``[`` and has neither of them
    further on, so escaped texts and marks can't run into each other.
    """

    opening: str = "<s>[ROLE]"
    after_role: str = "[/ROLE]"
    closing: str = "</s>"
    trained: tuple[str, ...] = ("assistant",)
    follows: tuple[tuple[str, str], ...] = (
        (START, "system"), (START, "user"), ("system", "user"),
        ("user", "assistant"), ("assistant", "user"))
    control: tuple[str, ...] = ("<s>", "</s>", "[ROLE]", "[/ROLE]", "[INST]", "[/INST]")

    def _control_with(self, escapes: str) -> str:
        """Pattern of a control string with ``escapes`` behind its first character."""
        tails = "|".join(re.escape(mark[1:]) for mark in self.control)
        return rf"([<\[]){escapes}({tails})"

    def escape(self, text: Column) -> Column:
        """Put a backslash into every control string, and one more where there are some."""
        return F.regexp_replace(text, self._control_with(r"(\\*)"), r"$1\\$2$3")

    def unescape(self, text: Column) -> Column:
        """Exact inverse of ``escape``."""
        return F.regexp_replace(text, self._control_with(r"\\(\\*)"), "$1$2$3")


def format_turns(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per turn: conv_id, place (from 0), role, in_order, segments.

    ``segments`` is an array of (text, loss): the opening marks with the role,
    the escaped text, and the closing mark. Turns are ordered by ``turn``; null
    turns come first and equal ones are ordered by role and text. A null role
    or text counts as empty. ``in_order`` is false where the role may not follow
    the one before it, as for unknown roles; such turns are formatted all the same.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    allowed = [F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in template.follows]
    state = F.lag("role", 1, START).over(order)

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    no = F.lit(False)
    return (rows.withColumns({"place": F.row_number().over(order) - 1, "state": state})
            .select("conv_id", "place", "role",
                    F.struct(F.col("state").alias("a"), F.col("role").alias("b")).isin(allowed).alias("in_order"),
                    F.array(segment(F.concat(F.lit(template.opening), template.escape(F.col("role")),
                                             F.lit(template.after_role)), no),
                            segment(template.escape(F.col("text")), F.col("role").isin(*template.trained)),
                            segment(F.lit(template.closing), no)).alias("segments")))


def read_back(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """Per conversation, what its formatted turns say: counts and digests of turns and trained text.

    Roles and texts are taken from the formatted string between its marks.
    """
    whole = F.array_join(F.col("segments.text"), "")
    head, tail = re.escape(template.opening), re.escape(template.closing)
    inner = rf"(?s)^{head}(.*?){re.escape(template.after_role)}(.*){tail}$"
    trained = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: s["text"]), "")
    read = formatted.select("conv_id", "place", whole.alias("whole"), trained.alias("trained"), "in_order").select(
        "conv_id", "place", "in_order", F.char_length("whole").alias("chars"),
        F.concat(template.unescape(F.regexp_extract("whole", inner, 1)), F.lit("\n"),
                 template.unescape(F.regexp_extract("whole", inner, 2)), F.lit("\n")).alias("turn"),
        template.unescape(F.col("trained")).alias("trained"))
    parts = F.sort_array(F.collect_list(F.struct("place", "turn", "trained")))
    joined = read.groupBy("conv_id").agg(
        F.count("*").alias("n_turns"), parts.alias("parts"), F.sum("chars").alias("formatted_chars"),
        F.every("in_order").alias("in_order"))
    turns, trained = F.array_join(F.col("parts.turn"), ""), F.array_join(F.col("parts.trained"), "")
    return joined.select(
        "conv_id", "n_turns", F.sha2(turns, 256).alias("turns_sha256"),
        F.char_length(trained).cast("long").alias("loss_chars"), F.sha2(trained, 256).alias("loss_sha256"),
        "formatted_chars", "in_order")
