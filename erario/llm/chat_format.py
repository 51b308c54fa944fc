"""Format conversations as training text with a loss mask, using only built-in Spark functions."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Render each turn as ``role_start``, role, ``role_end``, newline, text, ``turn_end``, newline.

    Roles and texts are escaped by inserting a backslash after the first character of these markers
    and of the ``reserved`` strings, and by doubling existing backslashes. This prevents a text from
    injecting a turn and makes the formatting losslessly reversible.
    """

    role_start: str = "<|"
    role_end: str = "|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]")
    trained_role: str = "assistant"
    positions_per_part: int = 1024

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.control_strings):
            raise ValueError(
                "A control string needs two characters or more, and no backslash."
            )

    @property
    def control_strings(self) -> tuple[str, ...]:
        """The markers and reserved strings, which never occur in escaped text."""
        return self.role_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, text: Column | str) -> Column:
        """Escape backslashes and all control strings in ``text``, including overlapping ones."""
        patterns = (
            f"{re.escape(s[0])}(?={re.escape(s[1:])})" for s in self.control_strings
        )
        return F.regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    def unescape(self, text: Column | str) -> Column:
        """Reverse :meth:`escape`."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def format(
        self, records: DataFrame, key: str = "conv_id", position: str = "turn"
    ) -> DataFrame:
        """Return the ``formatted`` text and its ``loss_spans`` for each ``key`` and ``part``.

        ``records`` must have a ``turns`` array column. Records are ordered by the integer
        ``position``, with ties broken by ``turns``; duplicates are kept. Positions are bucketed
        into parts of ``positions_per_part`` so that a very long conversation is spread across
        tasks; a typical one fits in part 0. Records with a null position go into a final, null
        part. Concatenating the parts in order gives the full text.

        Each span holds the ``start`` and exclusive ``end`` of a ``trained_role`` text as UTF-8 byte
        offsets. ``unmapped`` counts the records with null turns. Null keys are grouped as one
        conversation, other columns are ignored, and empty input produces no rows.
        """

        def render_turn(turn: Column) -> Column:
            role = self.escape(turn["role"])
            return F.struct(
                turn["role"].alias("role"),
                self.escape(turn["text"]).alias("text"),
                F.concat(
                    F.lit(self.role_start), role, F.lit(self.role_end + "\n")
                ).alias("head"),
            )

        suffix = self.turn_end + "\n"
        escaped_df = records.select(key, position, F.transform("turns", render_turn))
        part_window = Window.partitionBy("key", "part")
        turns_df = (
            escaped_df.toDF("key", "position", "turns")
            .withColumn("part", F.expr(f"position DIV {self.positions_per_part}"))
            .withColumn(
                "record", F.row_number().over(part_window.orderBy("position", "turns"))
            )
            .withColumn("unmapped", F.isnull("turns"))
            .select("*", F.posexplode_outer("turns").alias("place", "turn"))
            .withColumn("piece", F.concat("turn.head", "turn.text", F.lit(suffix)))
        )
        running_window = part_window.orderBy("record", "place")
        end_offset = F.sum(F.octet_length("piece")).over(running_window) - len(
            suffix.encode()
        )
        span = F.struct(
            (F.col("end") - F.octet_length("turn.text")).alias("start"), "end"
        )
        pieces = F.sort_array(F.collect_list(F.struct("end", "piece")))["piece"]
        spans = F.collect_list(F.when(F.col("turn.role") == self.trained_role, span))
        return (
            turns_df.withColumn("end", end_offset)
            .groupBy("key", "part")
            .agg(F.array_join(pieces, ""), F.sort_array(spans), F.count_if("unmapped"))
            .toDF(key, "part", "formatted", "loss_spans", "unmapped")
        )

    def parse(self, formatted: Column | str) -> Column:
        """Parse a formatted conversation back into an array of (role, text) structs."""
        role_start, role_end, turn_end = map(re.escape, self.control_strings[:3])
        turn_pattern = F.lit(rf"(?s){role_start}(.*?){role_end}\n(.*?){turn_end}\n")
        return F.zip_with(
            F.regexp_extract_all(formatted, turn_pattern, 1),
            F.regexp_extract_all(formatted, turn_pattern, 2),
            lambda role, text: F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            ),
        )

    def masked_texts(self, formatted: Column | str, spans: Column | str) -> Column:
        """Return the unescaped text covered by each span of the loss mask."""

        def extract_span(encoded: Column, span: Column) -> Column:
            start = (span["start"] + 1).cast("int")
            length = span["end"] - span["start"]
            return self.unescape(
                F.substr(encoded, start, length.cast("int")).cast("string")
            )

        # Bind the text to a lambda argument so that it is encoded once, not once per span.
        wrapped = F.array(F.to_binary(formatted, F.lit("utf-8")))
        return F.transform(
            wrapped,
            lambda encoded: F.transform(spans, lambda s: extract_span(encoded, s)),
        )[0]
