import pytest

from hearthmart.llm.chat import ChatTemplate, format_chats
from tests.comparison import rows_of
from tests.llm.corpus import with_clashing_columns

# All turns in this file are synthetic test data.
SAMPLE_CONVERSATION = [
    ("user", "hi"),
    ("assistant", "héllo 🙂"),
    ("user", "how are you"),
    ("assistant", "fine"),
]
SHORT_TEMPLATE = ChatTemplate("<<", ">>")


def log(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(
            rows, "conv_id bigint, turn bigint, role string, text string"
        )
    )


def make_turns(conv_id, messages, step=1):
    return [
        (conv_id, step * index, role, text)
        for index, (role, text) in enumerate(messages)
    ]


def test_drops_duplicate_and_prefix_conversations(spark):
    rows = (
        make_turns(1, SAMPLE_CONVERSATION[:1])
        + make_turns(2, SAMPLE_CONVERSATION[:2])
        + make_turns(4, SAMPLE_CONVERSATION)
        + make_turns(3, SAMPLE_CONVERSATION, step=10)
    )
    rows += (
        make_turns(5, [*SAMPLE_CONVERSATION[:2], ("user", "bye")])
        + make_turns(6, SAMPLE_CONVERSATION[1::-1])
        + make_turns(7, [("system", "hi")])
    )
    chats = {
        row.conv_id: row
        for row in format_chats(log(spark, rows[::-1]), SHORT_TEMPLATE).collect()
    }
    assert {conv_id: row.n_copies for conv_id, row in chats.items()} == {
        3: 2,
        5: 1,
        6: 1,
        7: 1,
    }
    assert chats[5].text == "<<user\nhi>>\n<<assistant\nhéllo 🙂>>\n<<user\nbye>>\n"
    assert [chats[3].text[start:end] for start, end in chats[3].trained_spans] == [
        "héllo 🙂>>",
        "fine>>",
    ]


def test_oversized_conversation_is_compared_whole_and_rendered_in_parts(
    spark, tight_limits
):
    messages = [("user", str(index)) for index in range(45)]
    rows = (
        make_turns(1, messages[:33])
        + make_turns(2, messages)
        + make_turns(3, [("user", "other"), *messages[1:21]])
    )
    chats = rows_of(
        format_chats(log(spark, rows), SHORT_TEMPLATE, part_turns=20),
        "conv_id",
        "part",
        "n_turns",
        "text",
    )
    assert [row[:3] for row in chats] == [
        (2, 0, 20),
        (2, 1, 20),
        (2, 2, 5),
        (3, 0, 20),
        (3, 1, 1),
    ]
    assert "".join(row[3] for row in chats[:3]) == "".join(
        f"<<user\n{text}>>\n" for _, text in messages
    )


def test_handles_edge_case_rows(spark):
    long_text = "x" * 2_000_000
    rows = [
        (None, 0, "user", "a>><<b"),
        (1, None, None, None),
        *[(1, 0, "user", "")] * 2,
        (2, 0, "user", long_text),
    ]
    tied_turns = [
        (3, 0, "user", "p"),
        (3, 0, "user", "q"),
        (4, 7, "user", "q"),
        (4, 7, "user", "p"),
    ]
    chats = rows_of(
        format_chats(log(spark, rows + tied_turns), SHORT_TEMPLATE),
        "conv_id",
        "n_turns",
        "n_copies",
        "text",
    )
    assert [row[:3] for row in chats] == [(None, 1, 1), (1, 2, 1), (2, 1, 1), (3, 2, 2)]
    assert [row[3] for row in chats[:2]] == [
        "<<user\na> >< <b>>\n",
        "<<unknown\n>>\n<<user\n>>\n",
    ]
    assert long_text in chats[2][3]
    assert format_chats(log(spark, [])).collect() == []


def test_repeated_marker_characters_cannot_inject_a_turn(spark):
    messages = [("user", "a>>>b"), ("<<<user", "<<<<<assistant\n>>>>")]
    (chat,) = format_chats(
        log(spark, make_turns(1, messages)), SHORT_TEMPLATE
    ).collect()
    assert chat.text.count("<<") == chat.text.count(">>") == len(messages)


def test_rejects_zero_part_turns(spark):
    with pytest.raises(ValueError, match="part_turns"):
        format_chats(log(spark, []), part_turns=0)
