"""Render conversations as training windows within a token budget.

Each turn is rendered as `<turn><role>ROLE</role>TEXT</turn>` followed by a newline. If a role or
text contains one of these four tags, a backslash is inserted after its `<`, and existing
backslashes are doubled. This prevents turn injection and lets `parse_turns` recover every text.

Windows are placed at a fixed stride over a conversation's cumulative token count. A turn is new in
the window where it ends. Each window starts with the system turn and as much recent history as
fits, and the loss mask covers only its new assistant turns.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spreadscout.llm.expressions import let, null_to_empty

_OPEN_TURN = "<turn><role>"
_OPEN_TEXT = "</role>"
_CLOSE_TURN = "</turn>\n"
# Template overhead: one token for each of the four tags and one for the role.
_TOKENS_PER_TURN = 5


def estimate_tokens(text: Column) -> Column:
    """Estimate the subword token count as one token per four bytes."""
    return F.ceil(F.octet_length(text) / 4)


@dataclass(frozen=True)
class TokenBudget:
    """Size limits for a training window.

    `max_tokens` limits the whole window. Every window after the first reserves `history_tokens` of
    that limit for repeating up to `history_turns` earlier turns. `count_tokens` returns a text's
    token count. Turn numbers are bucketed into sections of `section_turns` so that separate tasks
    can format them, and each section starts a new window.
    """

    max_tokens: int = 2048
    history_tokens: int = 512
    history_turns: int = 2
    section_turns: int = 512
    count_tokens: Callable[[Column], Column] = estimate_tokens

    def __post_init__(self) -> None:
        if not 0 <= self.history_tokens < self.max_tokens:
            raise ValueError("history_tokens must be at least 0 and below max_tokens")
        if not 0 <= self.history_turns < self.section_turns:
            raise ValueError("history_turns must be at least 0 and below section_turns")


def format_windows(
    conversations: DataFrame, budget: TokenBudget = TokenBudget()
) -> DataFrame:
    """Format `conversations` (`conv_id`, `turn`, `role`, `text`) as one row per training window.

    The output columns are `conv_id`; `window`, the sort key within a conversation; `text`;
    `n_repeated`, the number of leading turns repeated from earlier windows; `loss_spans`, the
    `start` and `end` code point offsets of each new assistant text; `n_tokens`; `over_budget`;
    `section`, the partition key; and `n_sections`, the conversation's section count. Turns are
    never truncated or dropped: an oversized turn gets its own window with the system turn and is
    flagged `over_budget`.

    Turns are ordered by `turn` with nulls last, and ties are broken by role and text. Duplicate
    rows are kept as separate turns. A null role or text is treated as empty, and null ids form one
    conversation. The first turn is the system turn if its role is `system`. Other columns are
    ignored, and empty input produces no windows.
    """
    spans = _collect_spans(
        _assign_spans(_assign_sections(conversations, budget), budget)
    )
    windows = spans.withColumn("context", _context_turns(budget)).filter(
        F.col("span") >= 0
    )
    turns = F.concat("context", "turns")
    n_tokens = F.aggregate(
        turns["tokens"], F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    return windows.select(
        "section.conv_id",
        F.struct("section.unnumbered", "section.number", "span").alias("window"),
        F.array_join(F.transform(turns, _render_turn), "").alias("text"),
        F.size("context").alias("n_repeated"),
        _loss_spans(F.col("context"), F.col("turns")).alias("loss_spans"),
        n_tokens.alias("n_tokens"),
        (n_tokens > budget.max_tokens).alias("over_budget"),
        "section",
        "n_sections",
    )


def escape(text: Column) -> Column:
    """Escape template tags and backslashes in `text`."""
    return F.regexp_replace(text, r"\\|<(?=/?(?:turn|role)>)", r"$0\\")


def unescape(text: Column) -> Column:
    """Reverse the escaping applied by `escape`."""
    return F.regexp_replace(text, r"\\(.)", "$1")


def parse_turns(text: Column) -> Column:
    """Parse a formatted window into an array of (`role`, `text`) structs."""

    def parse_turn(rendered: Column) -> Column:
        parts = F.split(F.substr(rendered, F.lit(len(_OPEN_TURN) + 1)), _OPEN_TEXT)
        return let(
            F.transform(parts, unescape),
            lambda fields: F.struct(fields[0].alias("role"), fields[1].alias("text")),
        )

    return F.transform(F.array_remove(F.split(text, _CLOSE_TURN), ""), parse_turn)


def extract_targets(text: Column, loss_spans: Column) -> Column:
    """Extract the unescaped texts covered by a window's loss mask."""
    return F.transform(
        loss_spans,
        lambda span: unescape(
            F.substr(text, span["start"] + 1, span["end"] - span["start"])
        ),
    )


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Compute per-conversation checksums from only the rendered text and loss masks.

    `turns_sha256` covers the role and text of each turn, each followed by a newline, and
    `loss_sha256` covers all text under the loss mask. SHA-256 does not support partial aggregation,
    so unlike formatting, this audit requires each conversation to fit in one task. Single-section
    conversations are hashed in their existing partition, so only multi-section text is reshuffled.
    """

    def compute_checksums(parts: Column) -> Column:
        turns, targets = (
            F.array_join(parts[name], "") for name in ("turns", "targets")
        )
        return F.struct(
            F.sha2(turns, 256).alias("turns_sha256"),
            F.length(targets).cast("long").alias("loss_chars"),
            F.sha2(targets, 256).alias("loss_sha256"),
        )

    is_single_section = F.col("n_sections") == 1
    parts = F.col("parts")
    all_parts = F.sort_array(
        F.flatten(F.collect_list(F.when(~is_single_section, parts)))
    )
    precomputed = F.first(F.when(is_single_section, compute_checksums(parts)))
    totals = (
        F.sum(name).alias(name) for name in ("n_turns", "formatted_chars", "n_windows")
    )
    return (
        _parse_sections(windows)
        .groupBy(F.col("section.conv_id").alias("conv_id"))
        .agg(
            F.coalesce(precomputed, let(all_parts, compute_checksums)).alias(
                "checksums"
            ),
            *totals,
        )
        .select("conv_id", "n_turns", "checksums.*", "formatted_chars", "n_windows")
    )


def _parse_sections(windows: DataFrame) -> DataFrame:
    """Aggregate each section into counts and `parts`, the new turns and targets of each window."""
    text = F.col("text")
    new_turns = F.filter(
        parse_turns(text), lambda _, index: index >= F.col("n_repeated")
    )
    lines = F.transform(
        "new_turns", lambda turn: F.format_string("%s\n%s\n", turn.role, turn.text)
    )
    part = F.struct(
        "window",
        F.array_join(lines, "").alias("turns"),
        F.array_join(extract_targets(text, F.col("loss_spans")), "").alias("targets"),
    )
    return (
        windows.withColumn("new_turns", new_turns)
        .groupBy("section", "n_sections")
        .agg(
            F.sum(F.size("new_turns")).alias("n_turns"),
            F.sort_array(F.collect_list(part)).alias("parts"),
            F.sum(F.length(text)).alias("formatted_chars"),
            F.count("*").alias("n_windows"),
        )
    )


def _assign_sections(conversations: DataFrame, budget: TokenBudget) -> DataFrame:
    """Add `section`, `first_section`, `n_sections` and the `system` prompt to each turn.

    The last turns of each section are copied to the next as history and flagged `lent`. This join
    is the only shuffle of the turn texts, because all later steps operate within a section.
    """
    turn = F.col("turn").cast("long")

    def section_key(offset: Column) -> Column:
        number = F.floor(turn / budget.section_turns) + offset
        return F.struct(
            "conv_id", turn.isNull().alias("unnumbered"), number.alias("number")
        )

    turns = conversations.select(
        "conv_id",
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    system_text = F.when(F.col("role") == "system", F.col("text"))
    sortable_turn = F.struct("turn", "role", system_text.alias("text"))
    conversation_window = Window.partitionBy("section.conv_id")
    ordered_window = conversation_window.orderBy("section")
    section_metadata = (
        turns.groupBy(section_key(F.lit(0)).alias("section"))
        .agg(F.min(sortable_turn)["text"].alias("system"))
        .select(
            "section",
            F.first("system").over(ordered_window).alias("system"),
            (F.row_number().over(ordered_window) == 1).alias("first_section"),
            F.count("*").over(conversation_window).alias("n_sections"),
        )
    )
    is_tail = (
        F.pmod(turn, budget.section_turns)
        >= budget.section_turns - budget.history_turns
    )
    is_carryover = F.explode(
        F.when(is_tail, F.lit([False, True])).otherwise(F.lit([False]))
    )
    return (
        turns.withColumn("lent", is_carryover)
        .withColumn("section", section_key(F.col("lent").cast("int")))
        .join(section_metadata, "section")
    )


def _assign_spans(turns: DataFrame, budget: TokenBudget) -> DataFrame:
    """Add a `span` id shared by turns that are new in the same window; `lent` turns get -1.

    Window k starts at token offset k * stride and holds up to `room` tokens, the budget left after
    the system turn. Regular windows get even ids. A turn that does not fit entirely in any window
    gets the odd id between two of them.
    """
    turn_window = Window.partitionBy("section").orderBy("turn", "role", "text")
    running = turn_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    system = F.col("system")
    is_carryover = F.col("lent")
    capacity = F.col("room")
    is_system = F.col("first_section") & system.isNotNull() & (F.col("position") == 1)
    new_tokens = F.when(is_carryover | F.col("is_system"), 0).otherwise(F.col("tokens"))
    end = F.col("grid_end")
    stride = F.greatest(capacity - budget.history_tokens, F.lit(1))
    window_index = F.ceil((end - capacity) / stride)
    span = (
        F.when(is_carryover, -1)
        .when((end <= capacity) | (end == new_tokens), 0)
        .otherwise(
            2 * window_index - (end - new_tokens < window_index * stride).cast("int")
        )
    )
    system_tokens = F.when(
        system.isNotNull(), _count_turn_tokens(system, budget)
    ).otherwise(0)
    return (
        turns.withColumns(
            {
                "position": F.row_number().over(turn_window),
                "tokens": _count_turn_tokens(F.col("text"), budget),
                "room": budget.max_tokens - system_tokens,
            }
        )
        .withColumn("is_system", is_system)
        .withColumns(
            {
                "end": F.sum("tokens").over(running),
                "grid_end": F.sum(new_tokens).over(running),
            }
        )
        .withColumn("span", span)
    )


def _collect_spans(turns: DataFrame) -> DataFrame:
    """Collect the `turns` of each span. Every turn costs tokens, so the budget bounds the list."""
    turn = _turn_struct(F.col("role"), F.col("text"), F.col("tokens"))
    positioned_turn = F.struct("position", "end", "is_system", turn.alias("turn"))
    return (
        turns.groupBy("section", "span")
        .agg(
            F.sort_array(F.collect_list(positioned_turn)).alias("placed"),
            *(F.first(name).alias(name) for name in ("system", "room", "n_sections")),
        )
        .withColumn("turns", F.col("placed.turn"))
    )


def _context_turns(budget: TokenBudget) -> Column:
    """Return a window's context: the system turn and the most recent earlier turns that fit."""
    lookback = budget.history_turns
    prior_spans = (
        Window.partitionBy("section").orderBy("span").rowsBetween(-max(lookback, 1), -1)
    )
    first = F.element_at("placed", 1)
    last = F.element_at("placed", -1)

    def fits_context(candidate: Column) -> Column:
        required_tokens = last["end"] - candidate["end"] + candidate["turn"]["tokens"]
        is_recent = candidate["position"] >= first["position"] - lookback
        return is_recent & ~candidate["is_system"] & (required_tokens <= F.col("room"))

    history = F.filter(
        F.flatten(F.collect_list("placed").over(prior_spans)), fits_context
    )["turn"]
    system = F.col("system")
    system_turn = _turn_struct(
        F.lit("system"), system, _count_turn_tokens(system, budget)
    )
    needs_system = system.isNotNull() & ~first["is_system"]
    return F.concat(F.filter(F.array(system_turn), lambda _: needs_system), history)


def _count_turn_tokens(text: Column, budget: TokenBudget) -> Column:
    return (
        F.greatest(budget.count_tokens(escape(text)).cast("long"), F.lit(0))
        + _TOKENS_PER_TURN
    )


def _turn_struct(role: Column, text: Column, tokens: Column) -> Column:
    return F.struct(
        escape(role).alias("role"), escape(text).alias("text"), tokens.alias("tokens")
    )


def _render_turn(turn: Column) -> Column:
    return F.concat(
        F.lit(_OPEN_TURN), turn.role, F.lit(_OPEN_TEXT), turn.text, F.lit(_CLOSE_TURN)
    )


def _loss_spans(context: Column, new_turns: Column) -> Column:
    def add_turn(acc: Column, turn: Column) -> Column:
        start = acc["offset"] + len(_OPEN_TURN) + F.length(turn.role) + len(_OPEN_TEXT)
        end = start + F.length(turn.text)
        span = F.struct(start.alias("start"), end.alias("end"))
        with_span = F.array_append(acc["spans"], span)
        spans = F.when(turn.role == "assistant", with_span).otherwise(acc["spans"])
        return F.struct((end + len(_CLOSE_TURN)).alias("offset"), spans.alias("spans"))

    initial_state = F.struct(
        F.length(F.array_join(F.transform(context, _render_turn), "")).alias("offset"),
        F.array().cast("array<struct<start: int, end: int>>").alias("spans"),
    )
    return F.aggregate(new_turns, initial_state, add_turn)["spans"]
