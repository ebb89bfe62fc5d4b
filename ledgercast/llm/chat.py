r"""Formatting conversations into training windows under a token budget, with built-in functions only.

A turn is written ``<turn>role<text>text</turn>`` and a line break. Where one of these three marks occurs inside a role
or text, with any number of backslashes after its ``<``, it gets one more: ``</turn>`` becomes ``<\/turn>``.

Prefix sums of the turns' tokens lay a grid over a conversation, and the turns that start in one cell are the new turns
of one window. A turn that would overrun the budget gets a window of its own. Every window begins with the system turn
and as many of the preceding turns as fit. Only new assistant texts lie under the loss mask.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgercast.llm.arrays import let, exclusive_scan, make_struct
from ledgercast.llm.frames import broadcast_if_small, materialize, text_or_empty
from ledgercast.operators.ordering import with_running_total

OPEN = "<turn>"
SEPARATOR = "<text>"
CLOSE = "</turn>\n"
# The three marks and the role.
TEMPLATE_OVERHEAD_TOKENS = 4

_TAG_LOOKAHEAD = r"(?=\\*+(?:turn|text|/turn)>)"


@dataclass(frozen=True)
class TokenBudget:
    """A window has at most ``tokens``, of which at most ``history`` repeat earlier turns.

    Conversations of more than ``task_turns`` are divided among tasks, which does not change their windows.
    """

    tokens: int = 1024
    history: int = 256
    task_turns: int = 1000

    def __post_init__(self) -> None:
        if not 0 <= 2 * self.history <= self.tokens:
            raise ValueError("The history may take at most half of the tokens.")


def escape(text: Column) -> Column:
    return F.regexp_replace(text, f"<{_TAG_LOOKAHEAD}", r"<\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"<\\{_TAG_LOOKAHEAD}", "<")


def format_windows(
    turns: DataFrame,
    budget: TokenBudget = TokenBudget(),
    text_tokens: Column | None = None,
) -> DataFrame:
    """From rows of ``conv_id``, ``turn``, ``role`` and ``text``, one row per window. Other columns are not used.

    A window has ``conv_id``, a rising ``window`` number, ``text``, ``n_tokens``, ``n_repeated`` (its leading turns that
    an earlier window had), and ``loss``, the ranges of code points to train on. ``text_tokens`` gives a turn's tokens;
    by default its words and punctuation marks are counted.

    Turns are never cut: one that does not fit beside the system turn stands alone with it, over the budget. A null
    text or role is empty, rows without ``conv_id`` form one conversation, and rows without ``turn`` come last. Ties
    are ordered by role and text, and repeated rows are repeated turns. Only a first turn counts as the system turn.
    """
    if text_tokens is None:
        text_tokens = F.regexp_count(text_or_empty(), F.lit(r"(?U)\w+|[^\w\s]"))
    rows = turns.select(
        F.struct("conv_id").alias("key"),
        F.isnull("turn").alias("unnumbered"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
        (
            F.greatest(text_tokens.cast("bigint"), F.lit(0)) + TEMPLATE_OVERHEAD_TOKENS
        ).alias("tokens"),
    )
    order = ["unnumbered", "turn", "role", "text"]
    is_system = (F.col("running") == F.col("tokens")) & (F.col("role") == "system")
    system = F.when(is_system, F.struct("role", "text", "tokens"))

    def in_one_task(part: DataFrame) -> DataFrame:
        so_far = (
            Window.partitionBy("key")
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        summed = part.withColumn("running", F.sum("tokens").over(so_far))
        return _build_windows(
            _assign_candidate_windows(
                summed.withColumn("system", F.first(system).over(so_far)), budget
            )
        )

    def in_many_tasks(part: DataFrame) -> DataFrame:
        summed = materialize(
            with_running_total(part, ["key"], order, F.col("tokens")),
            "long-conversations",
        )
        systems = summed.filter(is_system).select("key", system.alias("system"))
        return _build_windows(
            _assign_candidate_windows(
                summed.join(systems, "key", "left"), budget
            ).repartition("key", "window")
        )

    long = materialize(
        rows.groupBy("key")
        .count()
        .filter(F.col("count") > budget.task_turns)
        .select("key"),
        "long-ids",
    )
    if long.isEmpty():
        return in_one_task(rows)
    long = broadcast_if_small(long)
    return in_one_task(rows.join(long, "key", "left_anti")).union(
        in_many_tasks(rows.join(long, "key", "left_semi"))
    )


def parse_windows(windows: DataFrame) -> DataFrame:
    """Add ``turns``, the ``role`` and ``text`` of a window's new turns, and ``targets``, its texts under the mask."""

    def parse(turn: Column) -> Column:
        role = F.substr(F.substring_index(turn, SEPARATOR, 1), F.lit(len(OPEN) + 1))
        return make_struct(
            role=unescape(role), text=unescape(F.substring_index(turn, SEPARATOR, -1))
        )

    new = F.filter(
        F.split("text", CLOSE),
        lambda turn, place: (place >= F.col("n_repeated")) & (turn != ""),
    )
    targets = F.transform(
        "loss",
        lambda span: unescape(
            F.substring("text", span.start + 1, span.end - span.start)
        ),
    )
    return windows.withColumns({"turns": F.transform(new, parse), "targets": targets})


def _assign_candidate_windows(summed: DataFrame, budget: TokenBudget) -> DataFrame:
    """Offer each turn to its ``own`` window and to the next few, which may want it as history.

    Cell ``c`` of the grid gives window ``2 * c``, and window ``2 * c + 1`` if its last turn overruns.
    """
    reserved = F.coalesce("system.tokens", F.lit(0))
    room = F.greatest(budget.tokens - reserved, F.lit(1))
    history = F.least(F.lit(budget.history), F.floor(room / 2))
    end = F.col("running") - reserved
    start = end - F.col("tokens")

    def cell(position: Column) -> Column:
        """The first cell needs no history and is longer by that much."""
        return F.greatest(F.floor((position - history) / (room - history)), F.lit(0))

    cell_start = F.when(
        cell(start) > 0, history + cell(start) * (room - history)
    ).otherwise(0)
    own = 2 * cell(start) + ((start > 0) & (end - cell_start > room)).cast("int")
    turn = make_struct(
        start=start,
        own=own,
        role=F.col("role"),
        text=F.col("text"),
        tokens=F.col("tokens"),
    )
    window = F.explode(F.sequence(own, 2 * cell(start + history) + 1)).alias("window")
    return summed.select(
        "key",
        "system",
        room.alias("room"),
        history.alias("history"),
        turn.alias("turn"),
        window,
    )


def _build_windows(offers: DataFrame) -> DataFrame:
    is_new = F.col("turn.own") == F.col("window")
    gathered = offers.groupBy("key", "window", "room", "history").agg(
        F.first("system").alias("system"),
        F.min(F.when(is_new, F.col("turn.start"))).alias("first"),
        F.max(F.col("turn.start") + F.col("turn.tokens")).alias("last"),
        F.sort_array(F.collect_list("turn")).alias("offered"),
    )

    earliest = F.greatest(
        F.col("first") - F.col("history"), F.col("last") - F.col("room"), F.lit(0)
    )
    chosen = F.filter(
        "offered", lambda offer: offer.start >= F.least("first", earliest)
    )
    retained = F.filter(
        F.array("system"), lambda system: system.isNotNull() & (F.col("window") > 0)
    )
    pieces = F.concat(
        F.transform(retained, lambda system: _render_turn(system, F.lit(False))),
        F.transform(
            chosen, lambda offer: _render_turn(offer, offer.own == F.col("window"))
        ),
    )
    assembled = F.inline(F.array(let(pieces, _assemble_window)))
    return gathered.filter("first IS NOT NULL").select(
        "key.conv_id", "window", assembled
    )


def _render_turn(turn: Column, is_new: Column) -> Column:
    head = F.concat(F.lit(OPEN), escape(turn.role), F.lit(SEPARATOR))
    is_target = is_new & (turn.role == "assistant")
    return make_struct(
        head=head,
        body=escape(turn.text),
        tokens=turn.tokens,
        is_new=is_new,
        is_target=is_target,
    )


def _assemble_window(pieces: Column) -> Column:
    def masked(piece: Column, offset: Column) -> Column:
        start = offset + F.length(piece.head)
        return F.when(
            piece.is_target, make_struct(start=start, end=start + F.length(piece.body))
        )

    offsets = exclusive_scan(
        F.transform(
            pieces,
            lambda piece: F.length(piece.head) + F.length(piece.body) + len(CLOSE),
        )
    )
    return make_struct(
        text=F.array_join(
            F.transform(
                pieces, lambda piece: F.concat(piece.head, piece.body, F.lit(CLOSE))
            ),
            "",
        ),
        n_tokens=F.aggregate(
            pieces, F.lit(0).cast("bigint"), lambda total, piece: total + piece.tokens
        ),
        n_repeated=F.size(F.array_remove(pieces.is_new, True)),
        loss=F.array_compact(F.zip_with(pieces, offsets, masked)),
    )
