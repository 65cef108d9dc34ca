"""Event-time windows that are emitted once and then evicted to keep state bounded."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import window


def deduplicate_per_window(
    df: DataFrame, event_time: str, duration: str, delay: str
) -> DataFrame:
    """Deduplicate a stream per tumbling ``window``, emitting rows when their window closes.

    ``dropDuplicates`` would drop any row behind the watermark. Grouping by the window instead
    accepts late rows for as long as their window is open, which is until ``delay`` after its end.
    """
    key_columns = [name for name in df.columns if name != event_time]
    watermarked = df.withWatermark(event_time, delay)
    return (
        watermarked.groupBy(window(event_time, duration), *key_columns)
        .count()
        .drop("count")
    )
