"""The nearest event before and after each row, per key: an as-of join in both directions.

Sorting all rows of a key in one task stops a join like this on its first hot key. Here a key's
time line is cut into slots. Inside a slot, a window finds the nearest event; what lies in
earlier or later slots is summed up by one row per key and slot, and only those rows are ordered
per key. There is no limit on how far away an event may be.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsflow.functions.time import SECONDS_PER_DAY, floor_div

DAY = SECONDS_PER_DAY * 1_000_000


def with_nearest_events(
    rows: DataFrame,
    events: DataFrame,
    key: str,
    event: Column,
    slot: int = DAY,
    same_time_is_after: bool = False,
) -> DataFrame:
    """Add ``before`` and ``after`` to every row: the latest event up to its time, the earliest one later.

    ``rows`` and ``events`` have ``key`` and ``at``, a time in microseconds. ``event`` is the struct of ``events``
    to add; its fields must start with ``at``, then those that decide between events of one time: the greater
    comes last. An event at a row's own time counts as before it, and with ``same_time_is_after`` also as after it.
    ``slot`` is the length of a slot in microseconds. Rows without key or time get nulls.
    """
    place = [F.col(key).alias("__key"), F.col("at").alias("__at"), floor_div(F.col("at"), slot).alias("__slot")]
    usable = F.col(key).isNotNull() & F.col("at").isNotNull()
    own = F.struct(*[F.col(f"`{c}`") for c in rows.columns])
    kept = events.where(usable).select(*place, event.alias("__event"))
    nothing = F.lit(None).cast(kept.schema["__event"].dataType)
    both = rows.where(usable).select(*place, own.alias("__row"), nothing.alias("__event")).unionByName(kept, allowMissingColumns=True)

    first, last = F.min("__event"), F.max("__event")
    is_row = F.col("__row").isNotNull()
    inside = Window.partitionBy("__key", "__slot")
    near = both.withColumns(
        {
            "__before": last.over(inside.orderBy("__at", is_row).rowsBetween(Window.unboundedPreceding, 0)),
            "__after": first.over(inside.orderBy(F.desc("__at"), is_row if same_time_is_after else ~is_row).rowsBetween(Window.unboundedPreceding, 0)),
        }
    ).where(is_row)

    slots = both.groupBy("__key", "__slot").agg(first.alias("first"), last.alias("last"))
    others = Window.partitionBy("__key")
    carried = slots.select(
        "__key",
        "__slot",
        F.max("last").over(others.orderBy("__slot").rowsBetween(Window.unboundedPreceding, -1)).alias("__earlier"),
        F.min("first").over(others.orderBy(F.desc("__slot")).rowsBetween(Window.unboundedPreceding, -1)).alias("__later"),
    )
    found = near.join(carried, ["__key", "__slot"]).select(
        "__row.*", F.coalesce("__before", "__earlier").alias("before"), F.coalesce("__after", "__later").alias("after")
    )
    return found.unionByName(rows.where(~usable).select("*", nothing.alias("before"), nothing.alias("after")))
