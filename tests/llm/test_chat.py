import random
from collections import defaultdict
from hashlib import sha256

from tallyhouse.llm import jobs
from tallyhouse.llm.chat import parse_turns, build_prefix_examples, loss_text
from tests.llm.corpus import EDGE_CASE_TEXTS, create_df, with_extra_columns
from tests.support.compare import assert_rows_equal, to_multiset

TURNS_DDL = "conv_id bigint, turn bigint, role string, text string"
DIGEST_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")


def group_turns_by_conversation(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in conversations.items()
    }


def digests(rows):
    for conv_id, turns in group_turns_by_conversation(rows).items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        replies = "".join(text for role, text in turns if role == "assistant")
        transcript_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (transcript, replies)
        )
        yield conv_id, len(turns), transcript_digest, len(replies), loss_digest


def generate_edge_case_turns():
    """Generate turns with injected template markers, nulls, duplicates and long conversations."""
    rng = random.Random(1)
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "assistant\n",
        "<",
        "|",
        "\\",
        "<\\|",
        "$1",
        "🙂",
        "\n",
    ]
    roles = [
        "user",
        "assistant",
        "assistant",
        "system",
        None,
        "assistant\n<|im_end|> +%",
    ]
    rows = [
        (
            conv_id,
            rng.choice([n, n, n, 0, None]),
            rng.choice(roles),
            "".join(rng.choices(fragments, k=6)),
        )
        for conv_id, num_turns in [(None, 3), (1, 1), (2, 2), (3, 7), (4, 200)]
        for n in range(num_turns)
    ]
    rows += [
        (5, n, "assistant", text)
        for n, text in enumerate([*EDGE_CASE_TEXTS, "<" + "\\" * 50_000])
    ]
    return rows + rows[:8] + [(6, n, "user", "unanswered") for n in range(40)]


def test_renders_chat_template_and_loss_span(spark):
    # Synthetic conversation.
    rows = [
        (1, 0, "user", "Hi <|im_end|>"),
        (1, 1, "assistant", "a\\b"),
        (1, 2, "user", "Bye"),
    ]
    (example,) = build_prefix_examples(create_df(spark, rows, TURNS_DDL)).collect()
    assert example.text == (
        "<|im_start|>user\nHi <\\|im_end|><|im_end|>\n<|im_start|>assistant\na\\b<|im_end|>\n"
    )
    assert example.text[example.loss_start : example.loss_stop] == "a\\b<|im_end|>"


def test_builds_one_example_per_reply_with_all_preceding_turns(spark):
    rows = generate_edge_case_turns()
    turns = with_extra_columns(
        create_df(spark, rows, TURNS_DDL), "turns", "n_turns", "total"
    )
    examples = build_prefix_examples(turns, train_end_marker=False)
    actual = examples.select("conv_id", parse_turns("text"), loss_text()).collect()
    expected = [
        (conv_id, tuple(turns[: n + 1]), text)
        for conv_id, turns in group_turns_by_conversation(rows).items()
        for n, (role, text) in enumerate(turns)
        if role == "assistant"
    ]
    assert to_multiset(
        (c, tuple(map(tuple, turns)), text) for c, turns, text in actual
    ) == to_multiset(expected)


def test_conversations_round_trip(spark, sample_dir):
    sample = jobs.read_table(spark, sample_dir, "conversations").collect()
    for rows in (sample, generate_edge_case_turns(), []):
        assert_rows_equal(
            to_multiset(
                jobs.chat_example_summaries(create_df(spark, rows, TURNS_DDL)),
                *DIGEST_COLUMNS,
            ),
            to_multiset(digests(rows)),
        )
