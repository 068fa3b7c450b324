import hashlib
import json
import random
import re

import pytest

from boostframe.llm.chat_layouts import (
    FieldTurnSpec,
    ChatLayout,
    normalize_turns,
    record_shapes,
)
from boostframe.llm.chat_template import ChatTemplate, format_chats
from boostframe.llm.queries import CHAT_PART_TURNS, chat_report
from boostframe.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    assert_built_in_only,
    get_executed_plan,
    add_conflicting_columns,
)

# All chat turns in this file are synthetic test data.
SAMPLE_TURNS = [("user", "Hi"), ("assistant", "Yes")]
RECORDS = {
    "messages": {
        "messages": [
            {"role": "user", "content": "Hi"},
            {"content": "Yes", "role": "assistant", "x": 1},
        ]
    },
    "speakers": {
        "id": 3,
        "conversations": [
            {"from": "human", "value": "Hi"},
            {"from": "gpt", "value": "Yes"},
        ],
    },
    "instruction": {"instruction": "Hi", "input": "", "output": "Yes"},
    "prompt": {
        "completion": "Yes",
        "prompt": "Hi",
        "system": None,
        "meta": {"tags": [1]},
    },
    "question": {"question": "Hi", "answer": "Yes"},
}


def records(spark, rows):
    json_rows = [
        (conv_id, turn, json.dumps(record) if isinstance(record, dict) else record)
        for conv_id, turn, record in rows
    ]
    return add_conflicting_columns(
        create_small_dataframe(
            spark, json_rows, "conv_id long, turn long, record string"
        ).repartition(3)
    )


def make_turn_records(spark, rows):
    return records(
        spark,
        [
            (conv_id, turn, {"role": role, "text": text})
            for conv_id, turn, role, text in rows
        ],
    )


def test_normalizes_all_layouts_and_leaves_unknown_records_unmapped(spark):
    inputs = [
        *RECORDS.values(),
        {"title": "Hi"},
        {"messages": "Hi"},
        '{"cut',
        "[1]",
        None,
    ]
    rows = sorted(
        normalize_turns(
            records(spark, [(n, 0, record) for n, record in enumerate(inputs)])
        ).collect()
    )
    assert [(row.layout, row.turns) for row in rows] == [
        *((name, SAMPLE_TURNS) for name in RECORDS),
        *[(None, [])] * 5,
    ]


def test_schema_fingerprint_depends_only_on_field_paths(spark):
    inputs = [
        {"a": 1, "b": [{"c": 2}, {"d": 3}]},
        {"b": [{"d": None, "c": "x"}], "a": "y"},
        {"a": 1, "b": {"c": 2}},
    ]
    shapes = record_shapes(
        records(spark, [(0, 0, record) for record in inputs])
    ).collect()
    expected = [(["a", "b", "b.c"], 1), (["a", "b", "b[].c", "b[].d"], 2)]
    assert sorted((row.paths, row.n_records) for row in shapes) == expected


def test_custom_layout_reads_nested_structs(spark):
    record = "struct(struct(struct('Hi' AS body) AS ask, 'Yes' AS reply) AS qa)"
    nested_df = spark.sql(f"SELECT 1 AS conv_id, {record} AS record")
    layout = ChatLayout(
        "own",
        ("qa.ask.body",),
        (
            FieldTurnSpec("user", ("qa.ask.body",)),
            FieldTurnSpec("assistant", ("qa.reply",)),
        ),
    )
    assert normalize_turns(nested_df, layouts=[layout]).first().turns == SAMPLE_TURNS


def test_formatted_text_and_loss_mask_match_known_values(spark):
    records_df = records(
        spark, [(1, 0, {"prompt": "a\\", "completion": "</s>𝒳"}), (1, 1, "junk")]
    )
    (chat,) = format_chats(normalize_turns(records_df, position_col="turn")).collect()
    assert (
        chat.formatted == r"<s>user<|says|>a\\</s><s>assistant<|says|><\/s>𝒳</s>"
        and chat.n_unmapped == 1
    )
    assert [chat.formatted[start:end] for start, end in chat.loss_spans] == [r"<\/s>𝒳"]


@pytest.mark.parametrize("part_turns", [4, CHAT_PART_TURNS])
def test_round_trip_preserves_arbitrary_text(spark, part_turns):
    rng = random.Random(2)
    fragments = [
        *ChatTemplate().controls,
        "\\",
        "<",
        "/s>",
        "<\\",
        "$1",
        "\n",
        "\ufeff",
        "𝒳",
        "\0",
        "ok",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 6))) for _ in range(200)
    ] + [None] * 9
    roles = ["user", "assistant", "assistant", "system", None, "</s>\\"]
    rows = [
        (
            rng.choice([*range(30), None]),
            rng.choice([*range(9), None]),
            rng.choice(roles),
            text,
        )
        for text in random_texts
    ]
    rows += [
        *rows[:5],
        (40, 0, "assistant", "long </s> " * 100_000),
        *((41, n, "assistant", "é") for n in range(3000)),
    ]
    report = chat_report(make_turn_records(spark, rows), part_turns)
    assert_built_in_only(report)
    actual = {row.conv_id: row[1:5] for row in report.collect()}
    assert set(actual) == {row[0] for row in rows}
    for conv_id, summary in actual.items():
        turns = sorted(
            (pos is None, pos or 0, role or "", text or "")
            for n, pos, role, text in rows
            if n == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        transcript_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        assert summary == (len(turns), transcript_digest, len(loss_text), loss_digest)


def test_parts_concatenate_to_full_chat_and_empty_input_returns_no_rows(spark):
    turns_df = normalize_turns(
        make_turn_records(spark, [(1, n, "user", str(n)) for n in range(10)]),
        position_col="turn",
    )
    parts = [
        row.formatted
        for row in sorted(format_chats(turns_df, part_positions=4).collect())
    ]
    assert (
        len(parts) == 3 and "".join(parts) == format_chats(turns_df).first().formatted
    )
    assert chat_report(records(spark, [])).collect() == []


@pytest.mark.parametrize("part_positions", [None, 4])
def test_turns_are_shuffled_once(spark, part_positions):
    turns_df = normalize_turns(
        make_turn_records(spark, [(1, 0, "user", "Hi")]), position_col="turn"
    )
    assert (
        get_executed_plan(format_chats(turns_df, part_positions=part_positions)).count(
            "Exchange hashpartitioning"
        )
        == 1
    )


@pytest.mark.parametrize("length, is_split", [(4, False), (5, True)])
def test_report_splits_only_long_conversations_across_partitions(
    spark, length, is_split
):
    report = chat_report(
        make_turn_records(spark, [(1, n, "user", "Hi") for n in range(length)]),
        part_turns=4,
    )
    assert (
        bool(
            re.search(
                r"hashpartitioning\(conv_id#\w+, part#", get_executed_plan(report)
            )
        )
        == is_split
    )
    assert [row.n_turns for row in report.collect()] == [length]


@pytest.mark.parametrize("reserved", ["#", "a\\b", "s>x", "<s>>", "##"])
def test_rejects_unescapable_control_strings(reserved):
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(reserved=(reserved,))
