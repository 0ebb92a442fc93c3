"""Shared streaming utilities: exactly-once writes and deduplication of redelivered rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plaudit.operators.joins import measure_bytes
from plaudit.session import cached
from plaudit.sources.stored import KeyedTable, VersionedTable

WriteBatch = Callable[[DataFrame, int], None]

# Flags the ID-only marker rows added to a batch for reviews already delivered in an earlier batch.
SEEN_BEFORE = "_seen_before"

# Broadcast a batch's redelivered IDs up to this size (about 200,000 IDs); use a shuffle join above it.
MAX_SEEN_BROADCAST_BYTES = 8 << 20

# Review IDs are kept in state indefinitely, which would outgrow the default on-heap state store.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_batch_writer(
    stream: DataFrame,
    write_batch: WriteBatch,
    result: VersionedTable,
    interval: str | None,
) -> StreamingQuery:
    """Start a query whose ``write_batch`` must finish by committing to ``result`` with the batch ID as version.

    If Spark replays an already committed batch after a restart, nothing is written. The checkpoint is
    stored inside the table directory because the two are only valid together. With an ``interval``
    such as ``"1 minute"`` the query runs until stopped; without one it terminates after processing
    all available data.
    """

    def write_idempotently(batch: DataFrame, batch_id: int) -> None:
        if batch_id >= result.next_number:
            write_batch(batch, batch_id)
        else:
            # Stateful operators commit their state only when the batch is computed.
            batch.write.format("noop").mode("append").save()

    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    writer = (
        stream.writeStream.foreachBatch(write_idempotently)
        .outputMode("update")
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", f"{result.path}/_checkpoint").start()


def start_deduplicated_writer(
    reviews: DataFrame,
    transform_batch: Callable[[DataFrame], DataFrame],
    write_batch: WriteBatch,
    result: VersionedTable,
    interval: str | None,
) -> StreamingQuery:
    """Like ``start_batch_writer``, but pass each review to ``write_batch`` once, however late duplicates arrive.

    ``transform_batch`` reduces a batch of reviews to narrow rows that include ``review_id``. Only IDs enter the
    state store, so no text is shuffled or kept in state. Previously seen IDs are added to the batch as marker
    rows with ``SEEN_BEFORE`` set to true; ``transform_batch`` must preserve that column and those rows. State is
    stored in RocksDB unless the session configures another provider. Reviews with a null ID are dropped.
    """

    def write_deduplicated(batch: DataFrame, batch_id: int) -> None:
        with cached(transform_batch(batch)) as transformed:
            distinct_rows = (
                transformed.filter(f"NOT {SEEN_BEFORE}").drop(SEEN_BEFORE).distinct()
            )
            seen_ids = transformed.filter(SEEN_BEFORE).select("review_id")
            # Measuring the size also materializes the whole batch, which is required to commit the state.
            if measure_bytes(seen_ids) <= MAX_SEEN_BROADCAST_BYTES:
                seen_ids = F.broadcast(seen_ids)
            write_batch(
                distinct_rows.join(seen_ids, "review_id", "left_anti"), batch_id
            )

    valid_reviews = reviews.filter("review_id IS NOT NULL")
    redelivered = _deduplicate_and_flag_new(valid_reviews.select("review_id")).filter(
        "NOT _is_new"
    )
    marker_rows = redelivered.select("review_id", F.lit(True).alias(SEEN_BEFORE))
    combined = valid_reviews.withColumn(SEEN_BEFORE, F.lit(False)).unionByName(
        marker_rows, allowMissingColumns=True
    )
    # A query copies the session config at startup, so these settings can be unset afterwards.
    conf = reviews.sparkSession.conf
    missing_keys = [
        name for name in STATE_STORE_SETTINGS if conf.get(name, None) is None
    ]
    try:
        for name in missing_keys:
            conf.set(name, STATE_STORE_SETTINGS[name])
        return start_batch_writer(combined, write_deduplicated, result, interval)
    finally:
        for name in missing_keys:
            conf.unset(name)


def _deduplicate_and_flag_new(stream: DataFrame) -> DataFrame:
    """Return each batch's distinct rows, with ``_is_new`` true for rows not seen in an earlier batch.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so a hot key does not
    overload one task. In a stream, ``current_timestamp`` identifies the batch and is stable across replays.
    """
    grouped = stream.withColumn("_batch", F.current_timestamp()).groupBy(stream.columns)
    is_new = (F.min("_batch") == F.max("_batch")).alias("_is_new")
    return grouped.agg(is_new)


def apply_count_deltas(table: KeyedTable, deltas: DataFrame, version: int) -> DataFrame:
    """For each key in ``deltas``, return the counts stored before ``version`` plus the signed deltas."""
    stored_counts = table.look_up(deltas.select(table.key), before=version)
    sum_exprs = (
        F.sum(name).alias(name) for name in table.columns if name not in table.key
    )
    return stored_counts.unionByName(deltas).groupBy(table.key).agg(*sum_exprs)
