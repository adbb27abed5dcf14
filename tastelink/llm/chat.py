"""Format conversations for supervised fine-tuning using a declarative chat template.

A finite-state machine, whose state is the previous turn's role, validates the turn order.
Each turn becomes three segments (header, text, closing), each with its own loss flag.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tastelink.llm.batches import text_chunks
from tastelink.llm.frames import null_safe_lookup_join
from tastelink.operators.skew import with_row_number
from tastelink.scratch import materialize

TURNS_PER_PART = 1024
TURN_ORDER = ["unnumbered", "turn", "role", "text"]
ALTERNATING_TRANSITIONS = {
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user", "tool"),
    "tool": ("assistant", "tool"),
}
DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "valid": pa.bool_(),
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    r"""Turn delimiters, allowed role transitions and loss-mask settings for a chat format.

    A turn is rendered as `opening`, role, `role_end`, text, `closing`. Within the text, `controls`
    are escaped as `\1`, `\2` and so on, and a backslash before a digit is escaped as `\0`. This
    prevents delimiter injection and keeps the original text recoverable.
    """

    opening: str = "### "
    role_end: str = ":\n"
    closing: str = "</turn>\n"
    controls: tuple[str, ...] = ("###", "</turn>")
    first_roles: tuple[str, ...] = ("system", "user")
    next_roles: Mapping[str, tuple[str, ...]] = field(
        default_factory=ALTERNATING_TRANSITIONS.copy
    )
    last_roles: tuple[str, ...] = ("assistant",)
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_closing: bool = False

    def __post_init__(self) -> None:
        controls = self.role_controls
        if len(controls) > 9 or not all(
            re.fullmatch(r"[^\\0-9]+", control) for control in controls
        ):
            raise ValueError(
                "there may be 8 control strings, without backslashes or digits"
            )
        for marker in (self.opening, self.closing):
            if not any(control in marker for control in self.controls):
                raise ValueError(
                    f"{marker!r} holds no control string, so a text could forge it"
                )
        for marker in (self.role_end, self.closing):
            if any(
                marker.endswith(marker[:length]) for length in range(1, len(marker))
            ):
                raise ValueError(
                    f"{marker!r} can overlap itself, so its place would be unclear"
                )

    @property
    def role_controls(self) -> tuple[str, ...]:
        """The control strings that must be escaped in a role name."""
        return *self.controls, self.role_end

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the role and original text of each turn."""
        for turn in formatted.split(self.closing)[:-1]:
            role, _, text = turn.removeprefix(self.opening).partition(self.role_end)
            yield self.unescape(role), self.unescape(text)

    def unescape(self, escaped: str) -> str:
        """Decode escape sequences to restore the original text."""
        replacements = ["\\", *self.role_controls]
        return re.sub(r"\\([0-9])", lambda match: replacements[int(match[1])], escaped)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Apply a chat template to rows of `conv_id`, `turn`, `role` and `text`.

    Returns `conv_id`, zero-based `part`, `n_parts`, `segments` (`text`, `loss`), their concatenated
    `text`, and `problems`, which lists each transition the template does not allow. Invalid
    conversations are still formatted. Those with more than `turns_per_part` turns are split into
    parts that are processed by separate tasks and concatenate to the full conversation.

    Null roles and texts are treated as empty, and null ids form one conversation. Null turn numbers
    sort last, ties are broken by role and text, and duplicate rows are kept as separate turns. Extra
    columns are ignored, and empty input produces empty output.
    """
    parts = _split_into_parts(
        turns.select(
            "conv_id",
            F.isnull("turn").alias("unnumbered"),
            "turn",
            F.coalesce("role", F.lit("")).alias("role"),
            F.coalesce("text", F.lit("")).alias("text"),
        ),
        turns_per_part,
    )
    return parts.select(
        "conv_id",
        "part",
        "n_parts",
        F.flatten(
            F.transform("turns", lambda turn: _turn_segments(turn, template))
        ).alias("segments"),
        _validate_turns(template, F.col("part") * turns_per_part).alias("problems"),
    ).withColumn("text", F.array_join("segments.text", ""))


def _split_into_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Return each part's sorted `turns` and preceding role (`role_before`, null for part 0)."""
    part_counts = turns.groupBy("conv_id").agg(
        F.ceil(F.count("*") / turns_per_part).alias("n_parts")
    )
    multipart = materialize(part_counts.where("n_parts > 1"))
    turn = F.struct(*TURN_ORDER).alias("turn")
    single_part_cols = [
        F.lit(0).cast("long").alias("part"),
        F.lit(1).cast("long").alias("n_parts"),
    ]
    assigned = null_safe_lookup_join(turns, multipart, ["conv_id"], "left_anti").select(
        "conv_id",
        *single_part_cols,
        turn,
        F.lit(None).cast("string").alias("role_before"),
    )
    if not multipart.isEmpty():
        # A materialized unique id lets even duplicate rows spread across range partitions.
        row_id = F.monotonically_increasing_id().alias("serial")
        rows = null_safe_lookup_join(turns, multipart, ["conv_id"]).select(
            "*", F.struct("conv_id").alias("id"), row_id
        )
        rows = with_row_number(materialize(rows), ["id"], [*TURN_ORDER, "serial"])
        rows = rows.withColumn("part", F.expr(f"(position - 1) DIV {turns_per_part}"))
        boundary_rows = rows.where(
            f"position % {turns_per_part} = 0 AND part + 1 < n_parts"
        )
        assigned = assigned.union(
            rows.select("conv_id", "part", "n_parts", turn, F.lit(None))
        )
        assigned = assigned.union(
            boundary_rows.selectExpr("conv_id", "part + 1", "n_parts", "NULL", "role")
        )
    return assigned.groupBy("conv_id", "part", "n_parts").agg(
        F.sort_array(F.collect_list("turn")).alias("turns"),
        F.max("role_before").alias("role_before"),
    )


def _turn_segments(turn: Column, template: ChatTemplate) -> Column:
    role = _escape(turn["role"], template.role_controls)
    is_trained = turn["role"].isin(*template.trained_roles)
    segments = [
        (
            F.concat(F.lit(template.opening), role, F.lit(template.role_end)),
            F.lit(False),
        ),
        (_escape(turn["text"], template.controls), is_trained),
        (F.lit(template.closing), is_trained & F.lit(template.train_on_closing)),
    ]
    return F.array(
        *(F.struct(text.alias("text"), loss.alias("loss")) for text, loss in segments)
    )


def _escape(text: Column, controls: tuple[str, ...]) -> Column:
    text = F.regexp_replace(text, r"\\(?=[0-9])", r"\\0")
    for code, control in enumerate(controls, start=1):
        text = F.replace(text, F.lit(control), F.lit(f"\\{code}"))
    return text


def _validate_turns(template: ChatTemplate, turn_offset: Column) -> Column:
    """List a part's invalid role transitions, resuming from the observed role after each one."""

    def check_transition(turn: Column, index: Column) -> Column:
        prev_role = F.coalesce(F.get("turns", index - 1)["role"], F.col("role_before"))
        is_allowed = F.when(
            prev_role.isNull(), turn["role"].isin(*template.first_roles)
        )
        for role, successors in template.next_roles.items():
            is_allowed = is_allowed.when(
                prev_role == role, turn["role"].isin(*successors)
            )
        error_message = F.format_string(
            "turn %d: %s after %s",
            turn_offset + index,
            turn["role"],
            F.nvl(prev_role, F.lit("start")),
        )
        return F.when(~is_allowed.otherwise(False), error_message)

    last_role = F.element_at("turns", -1)["role"]
    has_invalid_end = (F.col("part") + 1 == F.col("n_parts")) & ~last_role.isin(
        *template.last_roles
    )
    end_error = F.when(has_invalid_end, F.concat(F.lit("end after "), last_role))
    return F.array_compact(
        F.array_append(F.transform("turns", check_transition), end_error)
    )


def audit_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Audit `format_conversations` by parsing its output, returning one row per conversation.

    `turns_sha256` hashes each parsed role and text, each followed by a newline. `loss_chars` and
    `loss_sha256` describe the unescaped text included in the loss. Hashing is sequential, so the
    parts of a long conversation stream through one task, which holds only a few at a time.
    """

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for chunk in text_chunks(batches) for part in chunk.to_pylist())
        rows = (
            _digest_conversation(*group, template)
            for group in groupby(parts, itemgetter("conv_id"))
        )
        for row_batch in batched(rows, 4096):
            yield pa.RecordBatch.from_pylist(row_batch, DIGEST_SCHEMA)

    single_part = formatted.where("n_parts = 1")
    multipart = formatted.where("n_parts > 1").repartition("conv_id")
    ordered_parts = single_part.union(multipart.sortWithinPartitions("conv_id", "part"))
    return ordered_parts.mapInArrow(digest_partition, from_arrow_schema(DIGEST_SCHEMA))


def _digest_conversation(
    conv_id: int | None, parts: Iterator[dict], template: ChatTemplate
) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    row = {
        "conv_id": conv_id,
        "n_turns": 0,
        "loss_chars": 0,
        "formatted_chars": 0,
        "valid": True,
    }
    for part in parts:
        for role, text in template.parse(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            row["n_turns"] += 1
        loss_text = "".join(
            template.unescape(segment["text"])
            for segment in part["segments"]
            if segment["loss"]
        )
        loss_hash.update(loss_text.encode())
        row["loss_chars"] += len(loss_text)
        row["formatted_chars"] += len(part["text"])
        row["valid"] &= not part["problems"]
    return row | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
