"""Format conversations for training, with a loss flag on every segment of text.

A ``ChatTemplate`` declares a finite-state machine over roles and the segments that each turn
emits. Its state is the previous role, so a long conversation can be processed in slices of turns,
each starting from the final state of the previous slice. No task needs a whole conversation.
"""

import hashlib
import itertools
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from operator import attrgetter
from typing import NamedTuple
from urllib.parse import unquote_plus

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    floor,
    inline,
    lag,
    lit,
    lower,
    regexp_replace,
    row_number,
    struct,
    url_encode,
)

from tillstream.llm.batches import Batches, map_batches, sanitize_text

START_STATE = None
TURNS_PER_SLICE = 256

_SUMMARIES_PER_BATCH = 4096
_SUMMARY_SCHEMA = (
    "struct<n_turns long, turns_sha256 binary, loss_chars long, loss_sha256 binary, "
    "formatted_chars long, in_order boolean>"
)


@dataclass(frozen=True)
class ChatTemplate:
    """The turn format, allowed role transitions and loss mask for a conversation.

    A turn is a ``header`` containing its ``{role}``, its text as ``content``, and a ``footer``. The
    footer must contain one of the ``control_strings``, which are escaped wherever they occur in
    the text. ``transitions`` maps each role, and ``START_STATE``, to the roles allowed next.
    ``loss`` maps each role to the parts of its turns that are trained on.
    """

    header: str
    footer: str
    control_strings: tuple[str, ...]
    transitions: Mapping[str | None, tuple[str, ...]]
    loss: Mapping[str, tuple[str, ...]]

    def __post_init__(self):
        if self.header.count("{role}") != 1 or self.header.endswith("{role}"):
            raise ValueError("the header needs one {role}, with some text after it")
        if any(len(text) < 2 or "\\" in text for text in self.control_strings):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        if not any(text in self.footer for text in self.control_strings):
            raise ValueError("the footer needs a control string")

    def escape(self, text: Column) -> Column:
        """Insert a backslash after the first character of each control string.

        A control string that is already escaped gets one more backslash, which makes escaping
        reversible. All other text, including its backslashes, is unchanged.
        """
        return regexp_replace(text, self._control_pattern(""), r"\\")

    def unescape(self, text: str) -> str:
        return self._escapes.sub("", text) if "\\" in text else text

    @cached_property
    def turn_pattern(self) -> re.Pattern:
        """Regex that matches one formatted turn, capturing its encoded role and escaped content."""
        prefix, suffix = map(re.escape, self.header.split("{role}"))
        return re.compile(
            f"{prefix}(.*?){suffix}(.*?){re.escape(self.footer)}", re.DOTALL
        )

    @cached_property
    def _escapes(self) -> re.Pattern:
        return re.compile(self._control_pattern(r"\\"))

    def _control_pattern(self, subpattern: str) -> str:
        return "|".join(
            rf"(?<={re.escape(text[0])}){subpattern}(?=\\*{re.escape(text[1:])})"
            for text in self.control_strings
        )


CHATML = ChatTemplate(
    header="<|im_start|>{role}\n",
    footer="<|im_end|>\n",
    control_strings=("<|im_start|>", "<|im_end|>"),
    transitions={
        START_STATE: ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("assistant", "tool"),
    },
    loss={"assistant": ("content",)},
)


def format_conversations(
    conversations: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Format rows with a ``conv_id``, ``turn``, ``role`` and ``text`` into segments.

    Returns ``conv_id``, ``segment`` (from 0, in reading order), ``turn``, ``role``, ``part``,
    ``text``, ``loss``, ``in_order`` and the conversation's ``n_segments``. A turn with an invalid
    transition is still formatted, with ``in_order`` false, and its role becomes the next state.

    A null text or role is treated as empty, and roles are URL-encoded. Null turns sort last. Rows
    of the same turn, including duplicates, are all kept, ordered by role and text. Rows with a null
    ``conv_id`` form one conversation. Extra columns are ignored. Empty input gives empty output.
    """
    turn = col("turn").cast("long")
    slice_number = floor(turn.cast("decimal(20)") / TURNS_PER_SLICE).cast("long")
    # Wrap the keys in a struct so that joining and grouping are null-safe.
    turns = conversations.select(
        struct("conv_id", slice_number.alias("number")).alias("slice"),
        turn,
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    slice_window = Window.partitionBy("slice").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    turns_with_state = turns.join(
        _compute_slice_start_states(turns), "slice"
    ).withColumns(
        {
            "state": coalesce(lag("role").over(slice_window), "state"),
            "before": col("before") + row_number().over(slice_window) - 1,
        }
    )

    prefix, suffix = map(lit, template.header.split("{role}"))
    parts = {
        "header": concat(prefix, url_encode("role"), suffix),
        "content": template.escape(col("text")),
        "footer": lit(template.footer),
    }
    segments = [
        struct(
            (len(parts) * col("before") + part_index).alias("segment"),
            "turn",
            "role",
            lit(part).alias("part"),
            text.alias("text"),
            col("role")
            .isin(
                [
                    role
                    for role, loss_parts in template.loss.items()
                    if part in loss_parts
                ]
            )
            .alias("loss"),
        )
        for part_index, (part, text) in enumerate(parts.items())
    ]
    is_valid_transition = lit(False)
    for state, roles in template.transitions.items():
        is_valid_transition |= col("state").eqNullSafe(state) & col("role").isin(*roles)
    return turns_with_state.select(
        "slice.conv_id",
        inline(array(*segments)),
        is_valid_transition.alias("in_order"),
        (len(parts) * col("n_turns")).alias("n_segments"),
    )


def audit_conversations(
    segments: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Audit formatted conversations by parsing their concatenated text as a consumer would.

    Returns, per ``conv_id``: ``n_turns``; ``turns_sha256`` over each turn's role and text, both
    followed by a newline; ``loss_chars`` and ``loss_sha256`` over the unescaped text under the loss
    mask; ``formatted_chars``; and whether all turns are ``in_order``.

    Segments may be in any order. A conversation that is complete and ordered within one batch, as
    most are after formatting, is summarized map-side without shuffling its text. Digests must be
    computed sequentially, so any other conversation streams through one task, a turn at a time.
    """

    def summarize_complete(batches: Batches) -> Iterator[list]:
        for batch in batches:
            rows = []
            for _, group in itertools.groupby(
                _iter_segments(batch), attrgetter("conv_id")
            ):
                group = list(group)
                in_sequence = all(row.segment == i for i, row in enumerate(group))
                if in_sequence and len(group) == group[0].n_segments:
                    group = [
                        _Segment(
                            group[0].conv_id,
                            summary=_summarize_segments(group, template),
                        )
                    ]
                rows += group
            if rows:
                yield list(map(list, zip(*rows)))

    def summarize_remaining(batches: Batches) -> Iterator[list]:
        def get_or_compute_summary(group: Iterator[_Segment]) -> dict:
            first = next(group)
            return first.summary or _summarize_segments(
                itertools.chain([first], group), template
            )

        rows = itertools.chain.from_iterable(map(_iter_segments, batches))
        groups = itertools.groupby(rows, attrgetter("conv_id"))
        summaries = (
            (conv_id, get_or_compute_summary(group)) for conv_id, group in groups
        )
        for chunk in itertools.batched(summaries, _SUMMARIES_PER_BATCH):
            yield list(map(list, zip(*chunk)))

    preaggregated_df = map_batches(
        segments.select(*_Segment._fields[:-1]),
        summarize_complete,
        "conv_id long, segment long, n_segments long, text string, loss boolean, "
        f"in_order boolean, summary {_SUMMARY_SCHEMA}",
    )
    sorted_df = preaggregated_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    summaries = map_batches(
        sorted_df, summarize_remaining, f"conv_id long, summary {_SUMMARY_SCHEMA}"
    )
    hex_digests = {name: lower(F.hex(name)) for name in ("turns_sha256", "loss_sha256")}
    return summaries.select("conv_id", "summary.*").withColumns(hex_digests)


class _Segment(NamedTuple):
    """A segment to audit, or a ``summary`` that replaces all segments of its conversation."""

    conv_id: int | None
    segment: int | None = None
    n_segments: int | None = None
    text: str | None = None
    loss: bool | None = None
    in_order: bool | None = None
    summary: dict | None = None


def _iter_segments(batch: pa.RecordBatch) -> Iterator[_Segment]:
    return map(_Segment, *batch.to_pydict().values())


def _compute_slice_start_states(turns: DataFrame) -> DataFrame:
    """Return each slice's start ``state``, turn offset ``before`` and conversation ``n_turns``."""
    last_role = F.max(struct(col("turn").isNull(), "turn", "role"))["role"]
    slices = turns.groupBy("slice").agg(
        last_role.alias("last"), count("*").alias("turns")
    )
    conversation_window = Window.partitionBy("conv_id")
    running_window = conversation_window.orderBy(asc_nulls_last("number"))
    return slices.select("*", "slice.*").select(
        "slice",
        lag("last").over(running_window).alias("state"),
        (F.sum("turns").over(running_window) - col("turns")).alias("before"),
        F.sum("turns").over(conversation_window).alias("n_turns"),
    )


def _summarize_segments(segments: Iterable[_Segment], template: ChatTemplate) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    buffer, all_in_order = "", True
    for text, loss, in_order in map(attrgetter("text", "loss", "in_order"), segments):
        formatted_chars += len(text)
        all_in_order &= in_order
        if loss:
            unescaped = template.unescape(text)
            loss_chars += len(unescaped)
            loss_hash.update(unescaped.encode())
        buffer += text
        while template.footer in buffer and (
            turn_match := template.turn_pattern.match(buffer)
        ):
            turns_hash.update(
                f"{unquote_plus(turn_match[1])}\n{template.unescape(turn_match[2])}\n".encode()
            )
            n_turns += 1
            buffer = buffer[turn_match.end() :]
    if buffer:
        raise ValueError("the segments do not follow the template")
    return {
        "n_turns": n_turns,
        "turns_sha256": turns_hash.digest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.digest(),
        "formatted_chars": formatted_chars,
        "in_order": all_in_order,
    }
