"""Format conversations for training: one text per conversation and a loss flag per segment.

A template declares the control strings around a turn, the roles whose words are
trained on, and which role may follow which.  Control strings inside a text are
escaped, so a formatted conversation can always be read back exactly.  Everything is
built from Spark's own expressions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """``<s>role<sep>text</s>`` per turn; ``follows`` is the machine that checks the turn order.

    Its states are the roles ("" before the first turn), each with the roles that may
    come next.  ``reserved`` lists further strings that a text must not contain.  The
    escape character may not occur in any control string.
    """

    start: str = "<s>"
    middle: str = "<sep>"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
    escape: str = "\\"
    loss_roles: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})

    def controls(self) -> list[tuple[str, str]]:
        """Each control string with what stands for it inside a text."""
        names = [self.start, self.middle, self.end, *self.reserved]
        return [(name, f"{self.escape}{chr(97 + i)}") for i, name in enumerate(names)]

    def escaped(self, text: Column) -> Column:
        text = F.replace(text, F.lit(self.escape), F.lit(f"{self.escape}~"))
        for name, code in self.controls():
            text = F.replace(text, F.lit(name), F.lit(code))
        return text

    def unescaped(self, text: Column) -> Column:
        for name, code in self.controls():
            text = F.replace(text, F.lit(code), F.lit(name))
        return F.replace(text, F.lit(f"{self.escape}~"), F.lit(self.escape))


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format rows (conv_id, turn, role, text) into one row per conversation.

    Returns (conv_id, valid, segments, formatted): whether the roles follow each other
    as the template allows, the text segments in order with their loss flags, and
    their concatenation.  Turns are ordered by number; equal numbers, as in repeated
    rows, by role and text, and all of them are kept.  Null roles and texts are empty.
    Conversations with a wrong order are formatted and marked, not dropped.
    """
    ordered = F.array_sort(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))))
    steps = F.array(*(F.lit(f"{a}\n{b}") for a, nexts in template.follows.items() for b in nexts))
    roles = F.transform("turns", lambda t: t["role"])
    moves = F.zip_with(F.concat(F.array(F.lit("")), F.slice(roles, 1, F.size(roles) - 1)), roles,
                       lambda a, b: F.concat(a, F.lit("\n"), b))

    def part(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def segments(turn: Column) -> Column:
        head = F.concat(F.lit(template.start), template.escaped(turn["role"]), F.lit(template.middle))
        return F.array(part(head, F.lit(False)),
                       part(template.escaped(turn["text"]), turn["role"].isin(*template.loss_roles)),
                       part(F.lit(template.end), F.lit(False)))

    return (turns.groupBy("conv_id").agg(ordered.alias("turns"))
            .select("conv_id", F.forall(moves, lambda m: F.array_contains(steps, m)).alias("valid"),
                    F.flatten(F.transform("turns", segments)).alias("segments"))
            .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), "")))


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns of a formatted conversation as an array of (role, text)."""
    def turn(body: Column) -> Column:
        at = F.instr(body, template.middle)
        return F.struct(
            template.unescaped(F.substring(body, F.lit(len(template.start) + 1), at - len(template.start) - 1))
            .alias("role"),
            template.unescaped(F.substring(body, at + len(template.middle), F.length(body))).alias("text"))

    bodies = F.split(formatted, f"\\Q{template.end}\\E")
    return F.transform(F.slice(bodies, 1, F.size(bodies) - 1), turn)


def conversation_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format conversations, read them back, and return digests of what was read.

    Returns (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars,
    valid): ``turns_sha256`` covers role, line break, text, line break of every turn,
    the loss columns all text that is trained on, as it was before escaping.
    """
    joined = lambda parts: F.array_join(parts, "")
    loss = joined(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: template.unescaped(s["text"])))
    return (format_conversations(turns, template)
            .withColumns({"turns": read_turns(F.col("formatted"), template), "loss_text": loss})
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(joined(F.transform("turns", lambda t: F.concat(
                        t["role"], F.lit("\n"), t["text"], F.lit("\n")))).cast("binary"), 256).alias("turns_sha256"),
                    F.length("loss_text").cast("long").alias("loss_chars"),
                    F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars"), "valid"))
