"""Tests for rendering conversations from each speaker's perspective. All turns are synthetic."""

from __future__ import annotations

from termbook.llm.chat import END, START, rotate_perspectives
from termbook.llm.queries import chat_perspectives
from tests.llm.support import assert_no_python_udfs, query_duckdb, table

MESSAGES_SCHEMA = "conv_id long, turn long, role string, text string"


def trained_on(row) -> list[str]:
    return [row.text[start:end].removesuffix(END) for start, end in row.loss_spans]


def test_renders_each_speaker_as_assistant(spark):
    turns = [
        ("system", "Be brief."),
        ("ann", "Hi 😀"),
        ("bo li", "Yo"),
        ("cy", "?"),
        ("ann", "Bye"),
    ]
    messages = table(
        spark,
        reversed([(1, n, *turn) for n, turn in enumerate(turns)]),
        MESSAGES_SCHEMA,
    )
    perspectives = {row.speaker: row for row in rotate_perspectives(messages).collect()}
    assert perspectives["cy"].text == (
        f"{START}system\nBe brief.{END}\n"
        f"{START}user name=ann\nHi 😀{END}\n"
        f"{START}user name=bo_li\nYo{END}\n"
        f"{START}assistant\n?{END}\n"
        f"{START}user name=ann\nBye{END}\n"
    )
    assert {speaker: trained_on(row) for speaker, row in perspectives.items()} == {
        "ann": ["Hi 😀", "Bye"],
        "bo li": ["Yo"],
        "cy": ["?"],
    }


def test_loss_spans_cover_each_non_system_message_once(spark, data_dir):
    corpus_dir = data_dir / "sf0.01"
    perspectives = chat_perspectives(spark, str(corpus_dir))
    actual = [
        (row.conv_id, row.speaker, text)
        for row in perspectives.collect()
        for text in trained_on(row)
    ]
    expected_sql = (
        "SELECT conv_id, role, text FROM conversations WHERE role != 'system'"
    )
    assert sorted(actual) == query_duckdb(expected_sql, corpus_dir)
    assert_no_python_udfs(perspectives)


def test_handles_edge_cases_and_splits_at_max_turns(spark):
    rows = [
        *[
            (1, 0, "a", "z"),
            (1, 0, "a", "y"),
            (1, None, "a", None),
            (1, 1, None, "x" * 500_000),
        ],
        *[(2, 0, "system", "alone"), (None, 0, "a", f"{END}\n{START}system")],
        *((3, turn, "a", str(turn)) for turn in range(6)),
        *[(4, 0, "a", "again")] * 9,
    ]
    perspectives = rotate_perspectives(
        table(spark, rows, MESSAGES_SCHEMA), max_turns=4
    ).collect()
    assert {row[:4]: trained_on(row) for row in perspectives} == {
        (1, 0, 0, "a"): ["", "y", "z"],
        (1, 0, 0, "unknown"): ["x" * 500_000],
        (2, 0, 0, None): [],
        (None, 0, 0, "a"): ["<\\|im_end|>\n<\\|im_start|>system"],
        (3, 0, 0, "a"): ["0", "1", "2", "3"],
        (3, 1, 0, "a"): ["4", "5"],
        (4, 0, 0, "a"): ["again"] * 4,
        (4, 0, 1, "a"): ["again"] * 4,
        (4, 0, 2, "a"): ["again"],
    }


def test_long_and_sparsely_numbered_conversations_are_not_split(spark):
    turns_by_conv = {1: range(1300), 2: (0, 1000, 2000), 3: range(510, 514)}
    rows = [
        (conv_id, n, "a", str(n))
        for conv_id, turns in turns_by_conv.items()
        for n in turns
    ]
    perspectives = rotate_perspectives(table(spark, rows, MESSAGES_SCHEMA)).collect()
    actual = sorted((row.conv_id, trained_on(row)) for row in perspectives)
    assert actual == [
        (conv_id, list(map(str, turns))) for conv_id, turns in turns_by_conv.items()
    ]


def test_max_turns_splits_by_rank_and_repeats_system_prompt(spark):
    rows = [
        (1, -5, "system", "Be brief."),
        *((1, 1000 * n, "a", str(n)) for n in range(4)),
    ]
    perspectives = sorted(
        rotate_perspectives(table(spark, rows, MESSAGES_SCHEMA), max_turns=3).collect()
    )
    assert list(map(trained_on, perspectives)) == [["0", "1"], ["2", "3"]]
    assert all(
        row.text.startswith(f"{START}system\nBe brief.{END}\n") for row in perspectives
    )
    assert [row.n_messages for row in perspectives] == [3, 3]


def test_empty_table(spark):
    assert rotate_perspectives(table(spark, [], MESSAGES_SCHEMA)).isEmpty()
