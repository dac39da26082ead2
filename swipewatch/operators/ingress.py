"""Six-hour window totals of all ingested transactions, including high spend."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.functions import money, utc
from swipewatch.operators.dedupe import last_per_key
from swipewatch.policy import INGRESS_WINDOW
from swipewatch.schemas import WINDOW_BOUNDS

# When a window has multiple metric rows, the last in this order is the current version.
METRIC_ORDER = ("updated_at", "metric_id")


def window_start(time_col: str = "event_time") -> Column:
    return utc.window_start(time_col, INGRESS_WINDOW).alias("window_start")


def window_end() -> Column:
    """Return the end of the ingress window that begins at ``window_start``."""
    return utc.shift_timestamp("window_start", INGRESS_WINDOW).alias("window_end")


def is_aligned_window() -> Column:
    """True if a metric row's bounds match an ingress window."""
    is_start_aligned = F.col("window_start") == window_start("window_start")
    return is_start_aligned & (F.col("window_end") == window_end())


def month() -> Column:
    """Return the month of ``window_start``, which partitions window tables to keep upserts small."""
    return F.trunc(utc.utc_date("window_start"), "month").alias("month")


def totals(txns: DataFrame) -> DataFrame:
    """Compute the total amount and transaction count per window. Null amounts are counted too."""
    return (
        txns.groupBy(window_start())
        .agg(
            money.total("amount").alias("total_amount"), F.count("*").alias("txn_count")
        )
        .select("window_start", window_end(), "total_amount", "txn_count")
    )


def current(metrics: DataFrame) -> DataFrame:
    """Return the latest row per window of the append-only metrics table, with ``version_count``."""
    return last_per_key(metrics, WINDOW_BOUNDS, METRIC_ORDER, count_as="version_count")
