"""Tests for preference pair formatting. All chat turns are synthetic."""

from functools import reduce
from itertools import compress
from operator import add

import pytest

from payrisk.llm.preferences import format_preferences
from tests.llm.corpora import table

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
OPENING_TURNS = [
    ("system", "Be brief."),
    ("user", "Hi"),
    ("assistant", "Hello"),
    ("user", "2 + 2?"),
]
LONG_TEXT = "very long " * 20_000


def make_turn_rows(conv_id: int, *turns: tuple) -> list[tuple]:
    return [(conv_id, turn_index, *turn) for turn_index, turn in enumerate(turns)]


@pytest.fixture(scope="module")
def sides(spark):
    chosen = [
        *make_turn_rows(
            1,
            *OPENING_TURNS,
            ("assistant", "4"),
            ("user", "Thanks"),
            ("assistant", "Bye"),
        )
        * 2,
        *make_turn_rows(2, *OPENING_TURNS),
        *make_turn_rows(3, ("assistant", LONG_TEXT)),
        *make_turn_rows(4, ("user", "Alone"), ("assistant", "Yes")),
        *[
            (5, None, "assistant", "last"),
            (5, 1, "user", "b"),
            (5, 1, "user", "a"),
            (5, 0, None, None),
        ],
        (None, 0, "user", "lost"),
    ]
    rejected = [
        *make_turn_rows(1, *OPENING_TURNS, ("assistant", "5"), ("user", "Thanks")),
        *make_turn_rows(2, *OPENING_TURNS),
        *make_turn_rows(3, ("user", LONG_TEXT), ("assistant", "")),
        *make_turn_rows(
            5, (None, ""), ("user", "a"), ("user", "b"), ("assistant", None)
        ),
    ]
    return table(spark, chosen, TURNS_SCHEMA), table(
        spark, rejected[::-1], TURNS_SCHEMA
    )


@pytest.fixture(scope="module")
def examples(sides, ranks_path):
    return {
        row.conv_id: row for row in format_preferences(*sides, ranks_path).collect()
    }


def test_shared_turns_form_prompt_and_loss_mask_covers_only_assistant_responses(
    examples, library_bpe
):
    example = examples[1]
    assert example.prompt == "".join(
        f"<|{role}|>\n{text}<|end|>\n" for role, text in OPENING_TURNS
    )
    assert example.rejected == "<|assistant|>\n5<|end|>\n<|user|>\nThanks<|end|>\n"
    assert (
        library_bpe.decode(list(compress(example.chosen_ids, example.chosen_mask)))
        == "4<|end|>\nBye<|end|>\n"
    )
    assert (
        library_bpe.decode(list(compress(example.rejected_ids, example.rejected_mask)))
        == "5<|end|>\n"
    )


def test_token_ids_decode_to_rendered_text(examples, library_bpe):
    for row in examples.values():
        assert all(
            library_bpe.decode(row[f"{field}_ids"]) == row[field]
            for field in ("prompt", "chosen", "rejected")
        )
        assert all(
            len(row[f"{side}_ids"]) == len(row[f"{side}_mask"])
            for side in ("chosen", "rejected")
        )


def test_handles_identical_unpaired_and_malformed_conversations(examples):
    actual = {
        conv_id: (row.n_prompt_turns, row.is_usable)
        for conv_id, row in examples.items()
    }
    assert actual == {
        1: (4, True),
        2: (4, False),
        3: (0, True),
        4: (0, False),
        5: (3, True),
    }
    assert (examples[2].chosen, examples[3].prompt, examples[4].rejected_ids) == (
        "",
        "",
        [],
    )
    assert examples[5].prompt.startswith("<|unknown|>\n<|end|>\n<|user|>\na")


def test_concatenated_pages_match_unpaginated_example(sides, ranks_path, examples):
    pages = sorted(format_preferences(*sides, ranks_path, page_turns=1).collect())
    assert [row.page for row in pages if row.conv_id == 1] == list(range(7))
    for conv_id, expected in examples.items():
        conv_pages = [row for row in pages if row.conv_id == conv_id]
        assert (
            tuple(reduce(add, column) for column in zip(*conv_pages))[2:-1]
            == expected[2:-1]
        )
        assert {row.is_usable for row in conv_pages} == {expected.is_usable}


def test_empty_input_returns_no_rows(spark, ranks_path):
    assert (
        format_preferences(
            table(spark, [], TURNS_SCHEMA), table(spark, [], TURNS_SCHEMA), ranks_path
        ).collect()
        == []
    )
