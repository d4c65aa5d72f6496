"""Parse raw text rows into typed bars, deduplicate by symbol and date, and track changes."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    hour,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    to_date,
    unix_date,
    when,
)

from barlab import schemas
from barlab.functions.numbers import zero_if_null
from barlab.functions.parsing import parse_date, parse_decimal, parse_integer
from barlab.scaling.ranking import get_first_per_group
from barlab.scaling.skew import find_skewed_groups
from barlab.scaling.tasks import repartition_by_symbol, repartition_if_oversized
from barlab.schemas import BAR_KEY, BAR_VALUES, PRICES

# Deduplication keeps the latest delivery of a bar, with the fetch ID as a tiebreaker.
DELIVERY_ORDER = ("fetched_at", "fetch_id")

# The number of days in a century. A symbol with more rows than this is mostly duplicates.
SKEW_DELIVERY_THRESHOLD = 36_525

INSERTED = "inserted"
UPDATED = "updated"
CONFIRMED = "confirmed"
KEPT = "kept"


def coerce_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the columns to doubles. Values that are not finite numbers become null."""
    return df.withColumns(
        {name: parse_decimal(col(name).cast("string")) for name in columns}
    )


def coerce_date(df: DataFrame, column: str = "date") -> DataFrame:
    """Cast the column to dates. Values that are not valid ``yyyy-MM-dd`` dates become null."""
    return df.withColumn(column, parse_date(col(column).cast("string")))


def parse_bars(raw: DataFrame) -> DataFrame:
    """Add typed date, price and volume columns alongside the ``*_text`` columns, keeping all rows."""
    untyped = raw.withColumns({name: col(f"{name}_text") for name in ("date", *PRICES)})
    typed = coerce_numeric(coerce_date(untyped), PRICES)
    return typed.withColumn("volume", parse_integer(col("volume_text")))


def deduplicate_with_lineage(
    raw: DataFrame,
    order_by: Sequence[str] = DELIVERY_ORDER,
    tasks: int | None = None,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Return the latest delivery of each bar with a valid date, typed and with response lineage.

    This removes repeated downloads of skewed symbols: the shuffle key is symbol and date, and each
    task sends only its latest delivery per key. Each date has a single valid string form, so rows
    can be deduplicated on the text and only the remaining rows need parsing.

    If ``tasks`` or ``hot`` (from :func:`find_skewed_symbols`) is given, only skewed symbols go
    through that shuffle, and all bars are then repartitioned by symbol. This reads the raw rows up
    to three times.
    """
    latest_first = [desc(name) for name in order_by]

    def get_latest_deliveries(df: DataFrame) -> DataFrame:
        return get_first_per_group(df, ["symbol", "date_text"], latest_first)

    def parse_and_drop_invalid_dates(df: DataFrame) -> DataFrame:
        return parse_bars(df).filter(col("date").isNotNull())

    if tasks is None and hot is None:
        return parse_and_drop_invalid_dates(get_latest_deliveries(raw)).select(
            *schemas.TRACKED_BARS.names
        )
    hot = find_skewed_symbols(raw) if hot is None else hot
    is_skewed = col("symbol").eqNullSafe(col("hot"))
    deduped_skewed = get_latest_deliveries(raw.join(hot, is_skewed, "left_semi"))
    repartitioned = repartition_by_symbol(
        parse_and_drop_invalid_dates(
            raw.join(hot, is_skewed, "left_anti").unionByName(deduped_skewed)
        ),
        tasks,
    )
    return get_first_per_group(repartitioned, BAR_KEY, latest_first).select(
        *schemas.TRACKED_BARS.names
    )


def find_skewed_symbols(
    df: DataFrame, max_rows: int = SKEW_DELIVERY_THRESHOLD
) -> DataFrame:
    """Return the symbols with more than ``max_rows`` rows, in a column named ``hot``."""
    return find_skewed_groups(
        df.select(col("symbol").alias("hot")), ["hot"], max_rows, "parts"
    )


def clean_bars(raw: DataFrame, tasks: int | None = None) -> DataFrame:
    """Return one typed bar per symbol and date. Zero, negative and inconsistent values are kept."""
    return deduplicate_with_lineage(raw, tasks=tasks).select(*schemas.BARS.names)


def clean_stored_bars(scan: DataFrame) -> DataFrame:
    """Apply :func:`clean_bars` to a stored table, keeping task memory independent of table size.

    Deduplication sorts all rows in a partition. If the scan's partitions are too large, they are
    first repartitioned by symbol and date. That shuffle includes duplicates but is still the only one.
    """
    return clean_bars(repartition_if_oversized(scan, "symbol", "date_text"))


def get_as_of_and_latest_bars(raw: DataFrame, as_of_condition: Column) -> DataFrame:
    """Return each bar's as-of and latest values as two structs, in one pass over the deliveries.

    ``now`` comes from the latest delivery. ``then`` comes from the latest delivery that satisfies
    ``as_of_condition``, and is null if none does.
    """
    text_cols = [f"{name}_text" for name in BAR_VALUES]
    delivery_order = struct(*DELIVERY_ORDER)
    snapshot_orders = {
        "then": when(as_of_condition, delivery_order),
        "now": delivery_order,
    }
    bars = raw.groupBy("symbol", "date_text").agg(
        *(
            max_by(struct(*text_cols), order).alias(snapshot)
            for snapshot, order in snapshot_orders.items()
        )
    )
    for snapshot in snapshot_orders:
        typed = parse_bars(
            bars.withColumns({name: col(snapshot)[name] for name in text_cols})
        )
        bars = typed.withColumn(
            snapshot, when(isnotnull(snapshot), struct(*BAR_VALUES))
        )
    return bars.filter(isnotnull("date")).select(*BAR_KEY, *snapshot_orders)


def select_bar_dates(raw: DataFrame) -> DataFrame:
    """Select the symbol and date of each delivery with a valid date, without parsing bar values."""
    return raw.select("symbol", parse_date(col("date_text")).alias("date")).dropna(
        subset="date"
    )


def tag_symbol(df: DataFrame, symbol: str) -> DataFrame:
    """Label the rows of a single-symbol feed with their ticker."""
    return df.withColumn("symbol", lit(symbol))


def union_bars(*dfs: DataFrame) -> DataFrame:
    """Union a few feeds by column name, keeping duplicates. Missing columns become null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def detect_bar_changes(
    stored: DataFrame,
    incoming: DataFrame,
    order_by: Sequence[str] = DELIVERY_ORDER,
    tasks: int | None = None,
) -> DataFrame:
    """Return incoming tracked bars that are new or strictly later by ``order_by`` than stored ones.

    ``action`` classifies each as inserted, updated, or confirmed if its values are unchanged.
    If ``tasks`` is given, the output is partitioned by symbol into that many partitions.
    """
    values = struct(*BAR_VALUES)
    delivery_order = struct(*order_by)
    stored_version = struct(values.alias("values"), delivery_order.alias("delivery"))
    is_new = col("old").isNull()
    action = (
        when(is_new, INSERTED)
        .when(values == col("old.values"), CONFIRMED)
        .otherwise(UPDATED)
    )
    if tasks is None:
        paired = incoming.join(
            stored.select(*BAR_KEY, stored_version.alias("old")), list(BAR_KEY), "left"
        )
    else:
        prev_version = when(
            _has_same_key(1), lag(stored_version).over(_stored_first_window())
        )
        paired = (
            _union_and_repartition(stored, incoming, tasks)
            .withColumn("old", prev_version)
            .filter("incoming")
        )
    changes = paired.filter(is_new | (delivery_order > col("old.delivery")))
    return changes.select(*incoming.columns, action.alias("action"))


def apply_changes(
    stored: DataFrame, changes: DataFrame, tasks: int | None = None
) -> DataFrame:
    """Return the stored bars with the changes upserted, partitioned by symbol."""
    combined = _union_and_repartition(stored, changes.select(*stored.columns), tasks)
    flagged = combined.withColumn("replaced", ~col("incoming") & _has_same_key(-1))
    return flagged.filter(~col("replaced")).select(*stored.columns)


def build_bar_versions(raw: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each bar, with a validity interval for every version.

    A version is a run of consecutive deliveries with equal values. Runs are collapsed per hour first
    and then merged, so the deliveries of a frequently fetched bar are not all sent to one task.
    """
    epoch_hour = unix_date(to_date("fetched_at")) * 24 + hour("fetched_at")
    deliveries = (
        parse_bars(raw)
        .filter(col("date").isNotNull())
        .select(*schemas.TRACKED_BARS.names)
        .distinct()
        .withColumns({"deliveries": lit(1), "hour": epoch_hour})
    )
    versions = _collapse_consecutive_duplicates(
        _collapse_consecutive_duplicates(deliveries, [*BAR_KEY, "hour"]), BAR_KEY
    )
    delivery_window = Window.partitionBy(*BAR_KEY).orderBy(*DELIVERY_ORDER)
    return versions.select(
        *BAR_KEY,
        row_number().over(delivery_window).cast("long").alias("version"),
        *BAR_VALUES,
        "deliveries",
        col("fetched_at").alias("valid_from"),
        lead("fetched_at").over(delivery_window).alias("valid_to"),
    )


def _union_and_repartition(
    stored: DataFrame, incoming: DataFrame, tasks: int | None
) -> DataFrame:
    """Union stored and incoming bars and repartition by symbol.

    Unlike a join on the bar key, this keeps each symbol's full history in one partition.
    """
    tagged_dfs = stored.withColumn("incoming", lit(False)), incoming.withColumn(
        "incoming", lit(True)
    )
    return repartition_by_symbol(union_bars(*tagged_dfs), tasks)


def _stored_first_window() -> WindowSpec:
    return Window.partitionBy("symbol").orderBy("date", "incoming")


def _has_same_key(offset: int) -> Column:
    """Check whether the unioned row at lag ``offset`` has this row's key. Null keys never match."""
    same_date = lag("date", offset).over(_stored_first_window()) == col("date")
    return isnotnull("symbol") & same_date.eqNullSafe(True)


def _collapse_consecutive_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row of each run of equal values, summing ``deliveries`` over the run."""
    delivery_window = Window.partitionBy(*keys).orderBy(*DELIVERY_ORDER)
    unbounded_window = delivery_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    values = struct(*BAR_VALUES)
    temp_cols = {
        "differs": ~values.eqNullSafe(lag(values).over(delivery_window)),
        "earlier": F.sum("deliveries").over(
            delivery_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        "total": F.sum("deliveries").over(unbounded_window),
    }
    run_deliveries = coalesce(
        lead("earlier").over(delivery_window), "total"
    ) - zero_if_null("earlier")
    run_starts = df.withColumns(temp_cols).filter("differs")
    return run_starts.withColumn("deliveries", run_deliveries).drop(*temp_cols)
