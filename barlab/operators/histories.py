"""Find trade exits by searching forward through a symbol's bars.

A trade has no holding limit, so a join would test every entry against every later bar. Instead a
symbol's bars are packed into one row with per-block statistics, and a search skips blocks that
cannot contain a match. The search is exact, runs in the JVM and needs no additional shuffle.

A packed row has one bar per date, which bounds its size: about 400 KB for twenty years.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    expr,
    greatest,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from barlab.functions.numbers import is_at_least, is_at_most
from barlab.settings import BUY

BLOCK_SIZE = 16

# Most trades exit within this many blocks, so these are searched first.
_NEAR_BLOCKS = 16

# Binary search step sizes, enough to cover one bar for every possible date.
_BINARY_SEARCH_STEPS = "array({})".format(
    ", ".join(str(2**power) for power in reversed(range(22)))
)


def pack_bars(
    bars: DataFrame,
    extra: Sequence[Column | str] = (),
    keys: Sequence[str] = ("symbol",),
) -> DataFrame:
    """Collect a date-sorted ``bars`` array per key, with date, high, low, close and ``extra`` fields."""
    bar = struct("date", "high", "low", "close", *extra)
    return bars.groupBy(*keys).agg(sort_array(collect_list(bar)).alias("bars"))


def pack_analysis(
    analysis: DataFrame, extra: Sequence[str] = (), keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Pack analysed bars with ``buy`` and ``atr`` fields, and list the buy bars in ``buy_numbers``."""
    packed = pack_bars(
        analysis, [(col("signal") == BUY).alias("buy"), "atr", *extra], keys
    )
    buy_numbers = F.filter(
        sequence(lit(1), size("bars")), lambda bar_number: bar_at(bar_number)["buy"]
    )
    return packed.withColumn("buy_numbers", buy_numbers)


def bar_at(bar_number: Column) -> Column:
    """Return the packed bar at the given 1-based position."""
    return element_at("bars", bar_number)


def with_blocks(histories: DataFrame) -> DataFrame:
    """Add the ``blocks`` required by :func:`find_first_touch`, each with its start, high and low."""

    def summarise_block(start: Column) -> Column:
        bars = _slice_block(start)
        high = array_max(bars["high"])
        low = array_min(bars["low"])
        return struct(start.alias("start"), high.alias("high"), low.alias("low"))

    return histories.withColumn("blocks", transform(_block_starts(), summarise_block))


def count_bars_through(date: Column) -> Column:
    """Count the packed bars dated on or before ``date``. Returns 0 if ``date`` is null."""

    def advance(count: Column, step: Column) -> Column:
        is_on_or_before = try_element_at("bars", count + step)["date"] <= date
        return when(is_on_or_before, count + step).otherwise(count)

    return aggregate(expr(_BINARY_SEARCH_STEPS), lit(0), advance)


def find_first_touch(
    after_bar: Column, target: Column, stop_loss: Column, last_bar: Column | None = None
) -> Column:
    """Return the number of the first bar after ``after_bar`` to hit the target or stop loss, or null.

    If ``last_bar`` is given, the search may stop at any point beyond it.
    """

    def hits_level(span: Column) -> Column:
        return is_at_least(span["high"], target) | is_at_most(span["low"], stop_loss)

    def find_hit_bar(start: Column) -> Column:
        bar_numbers = sequence(start, least(start + (BLOCK_SIZE - 1), size("bars")))
        return _first(
            bar_numbers,
            lambda bar_number: when(hits_level(bar_at(bar_number)), bar_number),
        )

    def find_hit_block(blocks: Column) -> Column:
        return _first(
            blocks,
            lambda block: when(
                (block["start"] > after_bar) & hits_level(block), block["start"]
            ),
        )

    near_blocks = F.slice(
        "blocks", ceil(after_bar / BLOCK_SIZE).cast("int") + 1, _NEAR_BLOCKS
    )
    fallback_blocks = (
        col("blocks")
        if last_bar is None
        else F.slice("blocks", 1, ceil(last_bar / BLOCK_SIZE).cast("int"))
    )
    hit_block_start = coalesce(
        find_hit_block(near_blocks), find_hit_block(fallback_blocks)
    )
    return coalesce(find_hit_bar(after_bar + 1), find_hit_bar(hit_block_start))


def with_trailing_blocks(histories: DataFrame) -> DataFrame:
    """Add the ``blocks`` required by :func:`find_trailing_stop_hit`.

    Each has its start, highest close, lowest low and ``fall``, the maximum drawdown from a close to
    a later low.
    """

    def extend_span(span: Column, bar: Column) -> Column:
        return _span_struct(
            span["start"],
            greatest(span["peak"], bar["close"]),
            least(span["low"], bar["low"]),
            greatest(span["fall"], span["peak"] - bar["low"]),
        )

    def summarise_block(start: Column) -> Column:
        return aggregate(
            _slice_block(start),
            _span_struct(start, _null_double(), _null_double(), _null_double()),
            extend_span,
        )

    return histories.withColumn("blocks", transform(_block_starts(), summarise_block))


def find_trailing_stop_hit(
    after_bar: Column, initial_peak: Column, stop_distance: Column
) -> Column:
    """Find the first bar after ``after_bar`` whose low is at least ``stop_distance`` below the peak.

    The peak is the highest preceding close, starting from ``initial_peak``. Returns a struct of the
    bar's ``number`` (null if the stop is never hit) and the ``peak`` the drawdown is measured from.
    """

    def make_state(bar_number: Column, peak: Column) -> Column:
        return struct(bar_number.cast("int").alias("number"), peak.alias("peak"))

    def update_state(state: Column, span: Column) -> Column:
        hits_stop = is_at_least(
            greatest(state["peak"] - span["low"], span["fall"]), stop_distance
        )
        return (
            when(state["number"].isNotNull(), state)
            .when(hits_stop, make_state(span["start"], state["peak"]))
            .otherwise(make_state(lit(None), greatest(state["peak"], span["peak"])))
        )

    def single_bar_spans(start: Column) -> Column:
        """Return one span per bar from ``start`` to the end of its block."""
        remaining_bars = F.slice("bars", start, BLOCK_SIZE - (start - 1) % BLOCK_SIZE)
        return transform(
            remaining_bars,
            lambda bar, offset: _span_struct(
                start + offset, bar["close"], bar["low"], _null_double()
            ),
        )

    def find_hit_bar(hit: Column) -> Column:
        return aggregate(
            single_bar_spans(hit["number"]),
            make_state(lit(None), hit["peak"]),
            update_state,
        )

    later_blocks = F.filter("blocks", lambda block: block["start"] > after_bar + 1)
    spans = concat(single_bar_spans(after_bar + 1), later_blocks)
    return aggregate(
        spans, make_state(lit(None), initial_peak), update_state, find_hit_bar
    )


def _first(items: Column, get_number: Callable[[Column], Column]) -> Column:
    """Return the first non-null ``get_number(item)``. Unlike a filter, this short-circuits."""
    null_int = lit(None).cast("int")
    return aggregate(items, null_int, lambda acc, item: coalesce(acc, get_number(item)))


def _slice_block(start: Column) -> Column:
    return F.slice("bars", start, BLOCK_SIZE)


def _block_starts() -> Column:
    return sequence(lit(1), size("bars"), lit(BLOCK_SIZE))


def _span_struct(start: Column, peak: Column, low: Column, drawdown: Column) -> Column:
    return struct(
        start.alias("start"),
        peak.alias("peak"),
        low.alias("low"),
        drawdown.alias("fall"),
    )


def _null_double() -> Column:
    return lit(None).cast("double")
