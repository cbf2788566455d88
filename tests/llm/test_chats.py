"""Test chat snapshot deduplication against a brute-force reference. All turns are synthetic."""

import random
from collections import defaultdict

from tests.llm.corpus import with_clashing_columns
from tillhouse.llm.chats import ChatTemplate, format_chats

SCHEMA = "conv_id long, turn long, role string, text string"


def brute_force_chats(rows):
    chats = defaultdict(list)
    for conv_id, _, role, text in sorted(set(rows), key=lambda row: row[:2]):
        chats[conv_id].append((role or "", text or ""))
    return {
        conv_id: "".join(
            f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns
        )
        for conv_id, turns in chats.items()
        if not any(
            other_turns[: len(turns)] == turns
            and (len(other_turns) > len(turns) or other_id < conv_id)
            for other_id, other_turns in chats.items()
        )
    }


def test_prefix_dedup_matches_brute_force_across_parts(spark, as_if_large):
    rng = random.Random(0)
    turn_choices = [
        ("user", "hi"),
        ("assistant", "hi"),
        ("user", ""),
        ("user", None),
        (None, "userhi"),
    ]
    chats = [rng.choices(turn_choices, k=rng.randint(1, 5)) for _ in range(150)]
    long_chat = [("user", f"turn {n}") for n in range(40)]
    chats += [
        long_chat[:17],
        long_chat,
        long_chat[:39],
        [*long_chat[:20], *reversed(long_chat[20:22])],
        long_chat[:4],
    ]
    rows = []
    for conv_id, turns in enumerate(chats):
        turn_numbers = sorted(rng.sample(range(-5, 2 * len(turns)), len(turns)))
        rows += [
            (conv_id, turn_number, *turn)
            for turn_number, turn in zip(turn_numbers, turns)
        ]
    rows += rows[::7]

    rendered = defaultdict(str)
    turns_df = with_clashing_columns(spark.createDataFrame(rows, SCHEMA))
    for row in (
        format_chats(turns_df, part_turns=4).orderBy("conv_id", "part").collect()
    ):
        rendered[row.conv_id] += row.text
    assert rendered == brute_force_chats(rows)


def test_loss_spans_cover_assistant_turns_with_nulls_and_tied_turns(spark):
    long_text = "😀" * 200_000
    rows = [
        (1, 0, "user", "é?"),
        (1, 1, "assistant", long_text),
        (1, 2, "assistant", None),
    ]
    rows += [(None, 0, "user", "lost"), (1, None, "user", "lost")]
    rows += [
        (conv_id, 0, "user", text)
        for conv_id in (2, 3)
        for text in ("tied", "also tied")
    ]
    turns_df = spark.createDataFrame(rows, SCHEMA)
    first_chat, tied_chat = (
        format_chats(turns_df, ChatTemplate("[", "] ", "|"))
        .orderBy("conv_id")
        .collect()
    )
    assert first_chat.text == f"[user] é?|[assistant] {long_text}|[assistant] |"
    assert [first_chat.text[start:stop] for start, stop in first_chat.loss_spans] == [
        long_text + "|",
        "|",
    ]
    assert (tied_chat.conv_id, tied_chat.n_turns, tied_chat.loss_spans) == (2, 2, [])


def test_handles_empty_input(spark):
    assert format_chats(spark.createDataFrame([], SCHEMA)).collect() == []
