"""Convert conversations to training examples: one per reply, with all earlier turns as context.

Turns use the ChatML format: `<|im_start|>role`, a newline, the text, `<|im_end|>` and a newline.
Within the text, `<` and `|` separated by zero or more backslashes are escaped with one extra
backslash. This prevents marker injection and leaves all other text unchanged. Roles are
percent-encoded.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.tables import num_shuffle_partitions

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
ASSISTANT = "assistant"

_EXAMPLES_PER_TASK = 32


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def build_prefix_examples(
    turns: DataFrame, keep_unanswered: bool = False, train_end_marker: bool = True
) -> DataFrame:
    """Build one example per assistant turn from rows of `conv_id`, `turn`, `role` and `text`.

    Returns `conv_id`, `n_turns`, `is_whole` (whether the example is the full conversation), `text`,
    and the loss span [`loss_start`, `loss_stop`) in code points. The span covers the last reply,
    plus its end marker if `train_end_marker` is set. With `keep_unanswered`, a conversation that
    doesn't end in a reply gets an extra example with all its turns and an empty loss span.

    Turns are ordered by `turn` (nulls last), then by role and text. Duplicate rows count as
    separate turns. A null role or text is treated as empty, and rows with a null `conv_id` form one
    conversation. Other columns are ignored. A conversation must fit in one row, since its last
    example contains all of it. Output size is quadratic in conversation length, so the examples of
    long conversations are distributed across tasks.
    """
    turn = F.expr(
        "struct(turn IS NULL, turn, coalesce(role, '') AS role, coalesce(text, '') AS text)"
    )
    conversations = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )
    is_target = (
        f"turns[n - 1].role = '{ASSISTANT}' OR {keep_unanswered} AND n = size(turns)"
    )
    conversations = conversations.select(
        "conv_id",
        F.size("turns").alias("total"),
        F.transform("turns", _format_turn).alias("turns"),
        F.expr(f"filter(sequence(1, size(turns)), n -> {is_target}) AS targets"),
    )
    is_long = F.col("total") > _EXAMPLES_PER_TASK
    conversations = conversations.filter(~is_long).unionByName(
        _split_conversations(conversations.filter(is_long))
    )
    examples = conversations.selectExpr("*", "explode(targets) AS n_turns").selectExpr(
        "conv_id",
        "bigint(n_turns) AS n_turns",
        "n_turns = total AS is_whole",
        "array_join(slice(turns, 1, n_turns), '') AS text",
        "turns[n_turns - 1] AS last",
    )
    reply_header = f"{TURN_START}{ASSISTANT}\n"
    text_length = F.length("text").cast("bigint")
    loss_stop = text_length - len("\n" if train_end_marker else f"{TURN_END}\n")
    loss_start = F.when(
        F.col("last").startswith(reply_header),
        text_length - F.length("last") + len(reply_header),
    )
    return examples.withColumns(
        {"loss_start": loss_start.otherwise(loss_stop), "loss_stop": loss_stop}
    ).drop("last")


def parse_turns(text: Column | str) -> Column:
    """Parse an example's text back into an array of `role` and `text` structs."""

    def parse_turn(turn: Column) -> Column:
        role = F.substring_index(turn, "\n", 1)
        body_length = F.length(turn) - F.length(role) - len(f"\n{TURN_END}\n")
        body = F.substr(turn, F.length(role) + 2, body_length)
        return F.struct(F.url_decode(role).alias("role"), unescape(body).alias("text"))

    return F.transform(
        F.array_remove(F.split(text, rf"\Q{TURN_START}\E"), ""), parse_turn
    )


def loss_text() -> Column:
    """Return the unescaped text of an example's loss span."""
    return unescape(F.expr("substr(text, loss_start + 1, loss_stop - loss_start)"))


def _format_turn(turn: Column) -> Column:
    role = F.url_encode(turn["role"])
    text = escape(turn["text"])
    return F.concat(F.lit(TURN_START), role, F.lit("\n"), text, F.lit(f"{TURN_END}\n"))


def _split_conversations(conversations: DataFrame) -> DataFrame:
    """Split conversations into one row per chunk of targets, and repartition to reduce skew.

    Each row keeps only the turns up to its last target.
    """
    chunk_size = _EXAMPLES_PER_TASK
    starts_sql = f"sequence(1, greatest(size(targets), 1), {chunk_size})"
    chunks_sql = f"explode(transform({starts_sql}, first -> slice(targets, first, {chunk_size}))) AS targets"
    conversations = conversations.selectExpr("conv_id", "total", "turns", chunks_sql)
    conversations = conversations.withColumn(
        "turns", F.expr("slice(turns, 1, array_max(targets))")
    )
    return conversations.repartition(
        num_shuffle_partitions(conversations), "conv_id", "targets"
    )
