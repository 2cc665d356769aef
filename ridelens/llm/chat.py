"""Write conversations of text, images, audio and documents as training texts, and read them back."""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART = "struct<type: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>"
ATTACHMENT = "struct<turn: long, type: string, ref: string, position: long, tokens: long>"


@dataclass(frozen=True)
class Template:
    """Marks of a chat format, and how many tokens an attachment's placeholder stands for.

    Every mark begins with one of the characters `[` and `<`, which occur nowhere else in a mark. So a
    text cannot complete a mark beside it, and marks inside texts are told apart by a backslash behind
    their first character.
    """

    turn: str = "[INST]"
    body: str = "[/INST]"
    end: str = "</s>"
    image: str = "[IMG]"
    audio: str = "[AUDIO]"
    document: str = "[DOC]"
    learned_role: str = "assistant"
    patch: int = 16  # pixels of an image's side per token
    audio_rate: float = 12.5  # tokens a second
    page_tokens: int = 1024

    def __post_init__(self):
        if any(not re.fullmatch(r"[\[<][^\[<\\]+", mark) for mark in self.marks):
            raise ValueError("a mark begins with [ or <, goes on, and holds no further one nor a backslash")

    @property
    def marks(self) -> tuple[str, ...]:
        return self.turn, self.body, self.end, self.image, self.audio, self.document

    def _inner(self, slashes: str) -> str:
        rests = "|".join(sorted({re.escape(mark[1:]) for mark in self.marks}, key=len, reverse=True))
        return rf"([\[<])({slashes})(?={rests})"

    def escape(self, text: str) -> str:
        return re.sub(self._inner(r"\\*"), r"\1\2\\", text)

    def unescape(self, text: str) -> str:
        return re.sub(self._inner(r"\\+"), lambda m: m[0][:-1], text)

    def read_turns(self, formatted: str) -> list[tuple[str, str]]:
        """(role, text) of every turn; placeholders stay where attachments belong."""
        turns = formatted.split(self.end)[:-1]
        return [tuple(map(self.unescape, turn.removeprefix(self.turn).split(self.body))) for turn in turns]


@dataclass
class PartWriter:
    """Visits the parts of one turn in order and gathers its body and attachments."""

    template: Template
    pieces: list[str] = field(default_factory=list)
    said: list[str] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)
    size: int = 0

    def visit(self, part: dict) -> None:
        getattr(self, f"visit_{part['type'] or 'text'}", self.visit_document)(part)

    def visit_text(self, part: dict) -> None:
        self.said.append(part["text"] or "")

    def visit_image(self, part: dict) -> None:
        sides = [math.ceil(max(part[side] or 1, 1) / self.template.patch) for side in ("width", "height")]
        self._attach(part, "image", sides[0] * sides[1])

    def visit_audio(self, part: dict) -> None:
        self._attach(part, "audio", math.ceil((part["seconds"] or 0) * self.template.audio_rate))

    def visit_document(self, part: dict) -> None:
        self._attach(part, "document", max(part["pages"] or 1, 1) * self.template.page_tokens)

    def _write(self, piece: str) -> None:
        self.pieces.append(piece)
        self.size += len(piece)

    def _flush(self) -> None:
        # Neighbouring texts are escaped as one, since they could form a mark together.
        self._write(self.template.escape("".join(self.said)))
        self.said.clear()

    def _attach(self, part: dict, kind: str, tokens: int) -> None:
        self._flush()
        self.attachments.append({"type": kind, "ref": part["ref"], "at": self.size, "tokens": max(tokens, 1)})
        self._write(getattr(self.template, kind))

    def body(self) -> str:
        self._flush()
        return "".join(self.pieces)


def format_conversations(messages: DataFrame, template: Template = Template()) -> DataFrame:
    """One text per conversation, with what to learn and where attachments go.

    messages: `conv_id`, `turn`, `role`, `parts` (an array of PART). Parts without a type are text, those
    of an unknown type count as documents; null texts, roles and part lists are empty. Turns follow their
    number; equal numbers are ordered by role and content, repeated rows stay. Turns are written where
    they are read, and a running sum places them in their conversation.

    Returns conv_id, n_turns, formatted, loss_spans (start, end of what the learned role says, in code
    points), attachments (turn, type, ref, position of the placeholder, tokens it expands to) and
    attachment_tokens.
    """
    @F.pandas_udf("head string, body string, found array<struct<type: string, ref: string, at: long, tokens: long>>")
    def written(roles: pd.Series, parts: pd.Series) -> pd.DataFrame:
        rows = []
        for role, content in zip(roles, parts):
            writer = PartWriter(template)
            for part in content if content is not None else ():
                if part is not None:
                    writer.visit(part)
            rows.append((template.turn + template.escape(role or "") + template.body, writer.body(), writer.attachments))
        return pd.DataFrame(rows, columns=["head", "body", "found"])

    turns = messages.select("conv_id", "turn", "role", written("role", "parts").alias("w")).select("conv_id", "turn", "role", "w.*")
    size = F.length("head") + F.length("body") + len(template.end)
    before = Window.partitionBy("conv_id").orderBy("turn", "head", "body").rowsBetween(Window.unboundedPreceding, -1)
    placed = turns.withColumn("at", F.coalesce(F.sum(size).over(before), F.lit(0)))
    start = F.col("at") + F.length("head")
    one = placed.select(
        "conv_id", "at", F.concat("head", "body", F.lit(template.end)).alias("text"),
        F.when(F.col("role") == template.learned_role, F.struct(start.alias("start"), (start + F.length("body")).alias("end"))).alias("span"),
        F.transform("found", lambda a: F.struct(
            F.col("turn").cast("long").alias("turn"), a["type"].alias("type"), a["ref"].alias("ref"),
            (start + a["at"]).alias("position"), a["tokens"].alias("tokens"))).alias("found"))
    whole = one.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("at", "text", "span", "found"))).alias("turns"))
    attachments = F.flatten("turns.found")
    return whole.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.array_join("turns.text", "").alias("formatted"),
        F.array_compact("turns.span").alias("loss_spans"), attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda total, a: total + a["tokens"]).alias("attachment_tokens"))


def text_parts(text: str | Column) -> Column:
    """A plain text column as a list of one text part."""
    text = F.col(text) if isinstance(text, str) else text
    return F.array(F.named_struct(
        F.lit("type"), F.lit("text"), F.lit("text"), text, F.lit("ref"), F.lit(None).cast("string"),
        F.lit("width"), F.lit(None).cast("int"), F.lit("height"), F.lit(None).cast("int"),
        F.lit("seconds"), F.lit(None).cast("double"), F.lit("pages"), F.lit(None).cast("int")))


def read_back(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """What formatted conversations say: conv_id, formatted, turns (role, text), learned (the learned role's text)."""
    @F.pandas_udf("turns array<struct<role: string, text: string>>, learned string")
    def read(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({
            "turns": [[{"role": role, "text": said} for role, said in template.read_turns(text)] for text in texts],
            "learned": ["".join(template.unescape(text[s["start"]:s["end"]]) for s in found) for text, found in zip(texts, spans)]})

    return formatted.select("conv_id", "formatted", read("formatted", "loss_spans").alias("r")).select("conv_id", "formatted", "r.*")


def conversation_report(conversations: DataFrame) -> DataFrame:
    """Format text conversations and describe, from the formatted texts, what they hold.

    conversations: `conv_id`, `turn`, `role`, `text`.
    """
    formatted = format_conversations(conversations.select("conv_id", "turn", "role", text_parts("text").alias("parts")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_back(formatted).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
