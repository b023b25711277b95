"""Chat formatting tests. All conversations and turn injection attempts are synthetic."""

import hashlib
import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import array, col, inline, lit, struct

from pricetide.llm.chat import (
    ChatTemplate,
    audit_chats,
    content_part,
    format_chats,
    parse_turns,
    to_text_turns,
    extract_span_text,
)
from tests.comparison import collect_sorted_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, sort_rows, generate_text, table

CUSTOM_TEMPLATE = ChatTemplate(
    "<|turn|>", "<|says|>", "<|end|>\n", "[[{}]]", reserved=()
)


def make_conversations_df(spark, rows: list[tuple]):
    types = {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
    return to_text_turns(table(spark, rows, **types))


def make_typed_turns_df(spark, *turns: tuple):
    turn_structs = [
        struct(lit(turn).alias("turn"), lit(role).alias("role"), parts.alias("parts"))
        for turn, (role, parts) in enumerate(turns)
    ]
    return spark.range(1).select(
        col("id").alias("conv_id"), inline(array(*turn_structs))
    )


def expected_audit(rows: list[tuple]) -> list[tuple]:
    chats = {}
    for conv_id, turn, role, text in rows:
        chats.setdefault(conv_id, []).append(
            (turn is None, turn or 0, role or "", text or "")
        )
    audits = []
    for conv_id, turns in chats.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        audits.append((conv_id, len(turns), digests[0], len(loss_text), digests[1]))
    return sort_rows(audits)


@pytest.mark.parametrize("template", [ChatTemplate(), CUSTOM_TEMPLATE])
def test_arbitrary_roles_and_texts_round_trip(spark, template):
    rng = random.Random(0)
    fragments = [
        *template.controls,
        "&#60;",
        "&#38;",
        "&#",
        *"&#<[/s>]\n\\$é👩",
        "</",
        "assistant",
    ]

    def fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    rows = [
        (n % 40, n, rng.choice(["user", "assistant", fuzz_text()]), fuzz_text())
        for n in range(400)
    ]
    rows += [(50, n // 2, "assistant", text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (51, None, None, "last"),
        (51, 3, "assistant", "👩" + generate_text(0, 20_000)),
    ] * 2
    rows += [(None, 0, "user", "no conversation"), (None, None, "assistant", None)]
    audit_df = audit_chats(
        format_chats(make_conversations_df(spark, rows), template), template
    )
    assert collect_sorted_rows(audit_df.drop("formatted_chars")) == expected_audit(rows)


def test_attachments_become_placeholders_with_references_and_token_counts(spark):
    question = array(
        content_part("text", text="See <|image|>: "),
        content_part("image", uri="cat.png", width=57, height=28),
        content_part("audio", uri="purr.wav", milliseconds=1001),
        content_part("document", uri="vet.pdf", pages=3),
    )
    answer = array(
        content_part("text", text="Né"),
        content_part("image"),
        content_part("text", text="!"),
    )
    turns = make_typed_turns_df(
        spark, ("user", question), ("assistant", answer), ("tool", lit(None))
    )
    (chat,) = format_chats(turns).collect()
    assert chat.text == (
        "<s>[INST]user[/INST]See &#60;|image|>: <|image|><|audio|><|document|></s>"
        "<s>[INST]assistant[/INST]Né<|image|>!</s><s>[INST]tool[/INST]</s>"
    )
    assert [tuple(attachment)[1:] for attachment in chat.attachments] == [
        ("image", "cat.png", 3),
        ("audio", "purr.wav", 26),
        ("document", "vet.pdf", 768),
        ("image", None, 1),
    ]
    assert all(chat.text.startswith(f"<|{a.type}|>", a.start) for a in chat.attachments)
    assert chat.attachment_tokens == 798
    assert [chat.text[start : start + length] for start, length in chat.loss_spans] == [
        "Né",
        "!",
    ]


def test_escapes_control_strings_split_across_parts(spark):
    fragments = ["a</", "s>", "[", "INST]", "&", "#60;"]
    parts = array(*(content_part("text", text=fragment) for fragment in fragments))
    chats = format_chats(make_typed_turns_df(spark, ("assistant", parts)))
    text, spans = col("text"), col("loss_spans")
    formatted_text, turns, loss_text = chats.select(
        text, parse_turns(text), extract_span_text(text, spans)
    ).first()
    assert formatted_text.count("</s>") == formatted_text.count("[INST]") == 1
    assert loss_text == turns[0].text == "".join(fragments)


def test_concatenated_segments_match_full_conversation(spark):
    turns = make_conversations_df(
        spark, [(1, turn, "user", f"turn {turn}") for turn in range(25)]
    )
    segments = collect_sorted_rows(
        format_chats(turns, segment_turns=10), "segment", "text"
    )
    assert len(segments) == 3
    assert "".join(text for _, text in segments) == format_chats(turns).first().text


def test_empty_input_returns_no_rows(spark):
    assert audit_chats(format_chats(make_conversations_df(spark, []))).collect() == []


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark):
    audit_df = audit_chats(
        format_chats(make_conversations_df(spark, [(1, 0, "user", "hello")]))
    )
    plan = audit_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Python" not in plan


def test_rejects_template_that_cannot_be_escaped():
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(turn_start="User:")
