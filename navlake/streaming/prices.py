"""Streaming jobs that maintain views of incoming prices: a live NAV board, a deduplicated feed, and alerts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    inline,
    struct,
    when,
)

from navlake.functions.percent import price_change_pct, to_ticks
from navlake.operators import feeds
from navlake.operators.ordering import dedupe_keep_last
from navlake.operators.series import (
    latest_price_change,
    last_two_prices,
    lookup_previous_price,
    price_series,
    prune_skewed_versions,
)
from navlake.operators.skew import broadcast_if_small
from navlake.session import checkpoint_with_metrics
from navlake.sources.store import Store
from navlake.sources.text import with_line_positions
from navlake.streaming.runner import (
    FeedFormat,
    read_batch_lines,
    feed_line_stream,
    feed_stream,
    run_batches,
)
from navlake.tables import (
    DISTINCT_NAVS,
    LAST_STORED_PRICES,
    MOVE_ALERTS,
    NAV_BOARD,
    NAV_HISTORY,
    NAV_KEY,
)


def keep_nav_board(store: Store, folder: str, feed_format: FeedFormat = "text") -> None:
    """Maintain each scheme's latest positive price and price change, regardless of feed arrival order.

    The board table stores its own state: ``versions`` holds a scheme's two latest prices with their download and line.
    """
    columns = [*NAV_KEY, "nav", *feeds.FEED_ORDER]

    def update_board(micro_batch: DataFrame) -> None:
        incoming = feeds.parse_quoted_feed(
            read_batch_lines(micro_batch, feed_format)
        ).filter(col("nav") > 0)
        combined = (
            store.read(NAV_BOARD)
            .select(inline("versions"))
            .unionByName(incoming.select(*columns))
        )
        deduplicated = dedupe_keep_last(
            combined, NAV_KEY, feeds.FEED_ORDER, ["nav", *feeds.FEED_ORDER]
        )
        versions = collect_list(struct(*columns)).alias("versions")
        store.replace(
            NAV_BOARD, latest_price_change(last_two_prices(deduplicated), versions)
        )

    run_batches(
        feed_stream(store.spark, folder, feed_format),
        store,
        NAV_BOARD.name,
        update_board,
    )


def _pre_deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate within each Arrow batch, because Spark's streaming deduplication shuffles every input row."""
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()


def pass_distinct_navs(
    store: Store, folder: str, feed_format: FeedFormat = "text"
) -> None:
    """Deduplicate records across all feeds by scheme, date and prices, and append each first occurrence."""
    lines = feed_line_stream(store.spark, folder, feed_format)
    records = feeds.parse_nav_strict(lines, columns=list(DISTINCT_NAVS.columns))
    deduplicated = records.mapInArrow(_pre_deduplicate, records.schema).dropDuplicates()
    run_batches(
        deduplicated,
        store,
        DISTINCT_NAVS.name,
        lambda micro_batch: store.append(DISTINCT_NAVS, micro_batch),
    )


def _get_latest_stored_prices(store: Store) -> DataFrame:
    """Return each scheme's last two prices in history, recomputing the cached result only if history has changed."""
    if store.marks.get(LAST_STORED_PRICES.name) != store.writes(NAV_HISTORY):
        store.replace(
            LAST_STORED_PRICES,
            latest_price_change(last_two_prices(price_series(store.read(NAV_HISTORY)))),
        )
        store.marks[LAST_STORED_PRICES.name] = store.writes(NAV_HISTORY)
    return store.read(LAST_STORED_PRICES)


def with_base_prices(store: Store, records: DataFrame) -> DataFrame:
    """Add ``base_date`` and ``base_nav``, the last stored price before each record. Records without one are dropped.

    History is read only for records older than their scheme's last two prices, and only those schemes are shuffled.
    """
    latest_prices = _get_latest_stored_prices(store).select(
        "scheme_code",
        struct(col("nav_date").alias("base_date"), col("nav").alias("base_nav")).alias(
            "last"
        ),
        struct(
            col("previous_date").alias("base_date"),
            col("previous_nav").alias("base_nav"),
        ).alias("previous"),
    )
    nav_date = col("nav_date")
    base_price = coalesce(
        *(
            when(nav_date > col(name).base_date, col(name))
            for name in ("last", "previous")
        )
    )
    is_late = nav_date <= col("previous.base_date")
    joined, (late_count,) = checkpoint_with_metrics(
        records.join(latest_prices, "scheme_code"), count(when(is_late, True))
    )
    records_with_base = (
        joined.withColumn("base", base_price)
        .filter(col("base").isNotNull())
        .select(*records.columns, "base.*")
    )
    if not late_count:
        return records_with_base
    late_records = joined.filter(is_late).select(*records.columns)
    schemes = broadcast_if_small(
        late_records.select("scheme_code").distinct(), late_count
    )
    scheme_history = prune_skewed_versions(store.read(NAV_HISTORY)).join(
        schemes, "scheme_code", "left_semi"
    )
    return records_with_base.unionByName(
        late_records.join(lookup_previous_price(late_records, scheme_history), NAV_KEY)
    )


def move_alerts(records_with_base: DataFrame, limit_pct: int = 2) -> DataFrame:
    """Return the records from :func:`with_base_prices` that moved more than ``limit_pct`` percent from their base."""
    nav, base_nav = col("nav"), col("base_nav")
    exceeds_limit = (
        F.abs(to_ticks(nav) - to_ticks(base_nav)) * 100 > to_ticks(base_nav) * limit_pct
    )
    return (
        records_with_base.filter(exceeds_limit)
        .withColumn("move_pct", price_change_pct(nav, base_nav))
        .select(*MOVE_ALERTS.columns)
    )


def raise_move_alerts(
    store: Store, folder: str, feed_format: FeedFormat = "text", limit_pct: int = 2
) -> None:
    """Append an alert for each incoming price over ``limit_pct`` percent from its scheme's previous stored price."""

    def append_alerts(micro_batch: DataFrame) -> None:
        lines = read_batch_lines(micro_batch, feed_format)
        if feed_format == "text":
            # Users look up alerts in the source file, so report the line number that an editor would show.
            lines = with_line_positions(lines).withColumn(
                "line_no", col("line_position")
            )
        records = feeds.parse_nav_strict(lines, columns=[*NAV_KEY, "nav"]).dropna(
            subset="nav"
        )
        store.append(
            MOVE_ALERTS, move_alerts(with_base_prices(store, records), limit_pct)
        )

    run_batches(
        feed_stream(store.spark, folder, feed_format),
        store,
        MOVE_ALERTS.name,
        append_alerts,
    )
