"""Tests for chat formatting. All turns and attachments are synthetic."""

import random
from hashlib import sha256

from pyspark.sql import functions as F

from gridhouse.llm import chat
from gridhouse.llm.queries import chat_digests
from gridhouse.operators.frames import create_small_dataframe
from tests.comparing import assert_same_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
PART_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in chat.PART_FIELDS.items())
MESSAGES_SCHEMA = (
    f"conv_id long, turn long, role string, parts array<struct<{PART_SCHEMA}>>"
)


def digests(turns: list[tuple]) -> tuple:
    ordered = sorted(
        (turn is None, turn, role or "", text or "") for _, turn, role, text in turns
    )
    transcript = "".join(f"{role}\n{text}\n" for *_, role, text in ordered)
    loss_text = "".join(text for *_, role, text in ordered if role == "assistant")
    hashes = [sha256(text.encode()).hexdigest() for text in (transcript, loss_text)]
    return turns[0][0], len(turns), hashes[0], len(loss_text), hashes[1]


def test_adversarial_and_edge_case_conversations_round_trip(spark):
    rng = random.Random(1)
    tokens = "</s> <s> [INST] [/INST] <<SYS>> <|end|> <|role|> <|image|> & &#60; #38; < / s> 😀"
    tokens, roles = [*tokens.split(), "\n", "\\", "$1"], [
        "user",
        "assistant",
        "system",
        "a</s>\n",
    ]
    conversations = [
        [(n, t, rng.choice(roles), "".join(rng.choices(tokens, k=6))) for t in range(5)]
        for n in range(60)
    ]
    conversations += [
        [(100, turn, "assistant", f"é{turn}") for turn in range(-3, 700)],
        [
            (101, 0, "assistant", "long " * 100_000),
            (101, None, None, None),
            (101, 1, "user", ""),
        ],
        [
            (None, 0, "assistant", "b"),
            (None, 0, "assistant", "a"),
            (None, 0, "assistant", "a"),
        ],
    ]
    df = create_small_dataframe(
        spark, [turn for turns in conversations for turn in turns], TURNS_SCHEMA
    )
    conflicts_df = df.withColumns(
        {name: F.lit(1) for name in ("parts", "segment", "body", "end")}
    )
    actual = chat_digests(conflicts_df.repartition(5)).collect()
    assert_same_rows([row[:5] for row in actual], map(digests, conversations))
    assert chat_digests(df.limit(0)).isEmpty()


def test_formats_attachments_as_placeholders_with_uris_and_token_counts(spark):
    question = [
        {"type": "text", "text": "See <|image|>"},
        {"type": "image", "uri": "a.png", "width": 56, "height": 29},
        {"type": "audio", "uri": "b.wav", "seconds": 1.01},
        {"type": "video", "uri": "c.mp4"},
        None,
    ]
    answer = [
        {"text": "<"},
        {"text": "/s>"},
        {"type": "document", "uri": "d.pdf", "pages": 2},
    ]
    rows = [(1, 0, "user", question), (1, 1, "assistant", answer), (1, 2, "user", None)]
    formatted_df = chat.format_chats(spark.createDataFrame(rows, MESSAGES_SCHEMA))
    row = formatted_df.withColumn(
        "loss", chat.extract_loss_text(chat.ChatTemplate())
    ).first()

    assert row.formatted == (
        "[INST]See &#60;|image|><|image|><|audio|><|unknown|>[/INST]"
        "<s>&#60;/s><|document|></s>[INST][/INST]"
    )
    assert [(row.formatted[a.start : a.end], *a[2:]) for a in row.attachments] == [
        ("<|image|>", 0, "image", "a.png", 4),
        ("<|audio|>", 0, "audio", "b.wav", 26),
        ("<|unknown|>", 0, "video", "c.mp4", 1),
        ("<|document|>", 1, "document", "d.pdf", 512),
    ]
    assert (row.loss, row.n_tokens) == ("</s>", 6 + 4 + 1 + 1 + 4 + 26 + 1 + 512)
