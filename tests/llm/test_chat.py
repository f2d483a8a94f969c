"""Tests for chat template formatting. All conversations are synthetic."""

import hashlib
import random
from dataclasses import replace

import pytest
from pyspark.sql.functions import desc, lit

from tests.support import assert_same_rows, max_partition_fraction
from tillstream.llm.chat import CHATML, format_conversations, audit_conversations

BRACKET_TEMPLATE = replace(
    CHATML, header="[{role}] ", footer="[/]", control_strings=("[/]",)
)


def make_conversations_df(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return df.withColumns({name: lit("extra") for name in ("slice", "state", "loss")})


def digest(texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def test_segments_match_template_with_loss_on_assistant_content(spark):
    rows = [(1, 1, "assistant", "a <|im_end|> C:\\dir"), (1, 0, "user", "hi")]
    segments_df = format_conversations(make_conversations_df(spark, rows)).orderBy(
        "segment"
    )
    assert segments_df.select("segment", "text", "loss").collect() == [
        (0, "<|im_start|>user\n", False),
        (1, "hi", False),
        (2, "<|im_end|>\n", False),
        (3, "<|im_start|>assistant\n", False),
        (4, "a <\\|im_end|> C:\\dir", True),
        (5, "<|im_end|>\n", False),
    ]


def test_state_machine_flags_out_of_order_turns(spark):
    roles = [
        "assistant",
        "user",
        "user",
        "assistant",
        "tool",
        "system",
        "user",
        None,
        "user",
    ]
    turns_df = make_conversations_df(
        spark, [(1, 1000 * n, role, "") for n, role in enumerate(roles)]
    )
    turns = (
        format_conversations(turns_df)
        .where("part = 'content'")
        .orderBy("segment")
        .collect()
    )
    assert [n for n, turn in enumerate(turns) if not turn.in_order] == [0, 2, 5, 7, 8]


@pytest.mark.parametrize("template", [CHATML, BRACKET_TEMPLATE])
def test_arbitrary_turns_round_trip(spark, template):
    rng = random.Random(1)
    fragments = [
        "<",
        "\\",
        "|im_end|>",
        "<|im_end|>\n",
        "<|im_start|>",
        "[",
        "/]",
        "\n",
        "é😀",
        " ",
    ]
    roles = ["user", "assistant", "assistant", None, "odd] \nrole<|im_end|>%20+"]
    rows = [
        (
            rng.choice([None, *range(20)]),
            rng.choice([None, -(2**63), 2**63 - 1, *range(-300, 900, 100)]),
            rng.choice(roles),
            rng.choice([None, "".join(rng.choices(fragments, k=rng.randint(0, 12)))]),
        )
        for _ in range(400)
    ]
    rows += [*rows[:20], (99, 0, "assistant", "<\\" * 100_000)]

    expected = []
    for conv_id in {row[0] for row in rows}:
        turns = sorted(
            (n is None, n or 0, r or "", t or "") for c, n, r, t in rows if c == conv_id
        )
        assistant_text = "".join(
            text for *_, role, text in turns if role == "assistant"
        )
        turns_hash = digest(f"{role}\n{text}\n" for *_, role, text in turns)
        expected.append(
            (
                conv_id,
                len(turns),
                turns_hash,
                len(assistant_text),
                digest(assistant_text),
            )
        )
    audit_df = audit_conversations(
        format_conversations(make_conversations_df(spark, rows), template), template
    )
    assert_same_rows(audit_df.drop("formatted_chars", "in_order"), expected)


def test_large_conversation_is_distributed_across_partitions(spark, setting):
    setting("spark.sql.adaptive.enabled", False)
    role_expr = "if(id % 2 = 0, 'user', 'assistant') AS role"
    turns_df = spark.range(30_000).selectExpr(
        "1L AS conv_id", "id AS turn", role_expr, "'x' AS text"
    )
    segments_df = format_conversations(turns_df)
    assert max_partition_fraction(segments_df) < 0.3
    assert segments_df.where("in_order AND segment div 3 = turn").count() == 90_000


@pytest.mark.parametrize(
    "arrange",
    [
        lambda df: df,
        lambda df: df.repartition(3, "part"),
        lambda df: df.orderBy("conv_id", desc("segment")),
    ],
    ids=["as formatted", "scattered", "reversed"],
)
def test_audit_is_independent_of_batch_size_partitioning_and_order(
    spark, setting, arrange
):
    roles = ["user", "assistant"]
    rows = [
        (c, n, roles[n % 2], f"{c} says {n}")
        for c in range(30)
        for n in range(1 + c % 6)
    ]
    segments_df = format_conversations(make_conversations_df(spark, rows))
    expected = audit_conversations(segments_df).collect()
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    assert_same_rows(audit_conversations(arrange(segments_df)), expected)


def test_empty_input_returns_no_conversations(spark):
    assert (
        audit_conversations(
            format_conversations(make_conversations_df(spark, []))
        ).collect()
        == []
    )


def test_template_rejects_footer_without_control_string():
    with pytest.raises(ValueError, match="footer needs a control string"):
        replace(CHATML, footer="\n")
