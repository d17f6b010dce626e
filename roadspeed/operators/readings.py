"""From raw messages to typed readings, and the feed-quality views around it.

A message is identified by its source position (partition_id, msg_offset).
Re-delivered copies are identical rows, so de-duplicating the narrow projection
of every column a job keeps is the same as keeping one row per position.  Such
a ``distinct`` plans as a hash aggregate with a map-side partial step, so
copies inside a partition never reach the shuffle, and the shuffle carries only
the few columns the job needs, never the raw JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadspeed.functions import messages as M

SENSOR = "sensor"
ARRIVAL = "arrival"


def reading_time(df: DataFrame) -> Column:
    """The sensor's own stamp, else the time the message reached the source."""
    return F.coalesce(df["event_time"], df["arrival_time"])


def reading_time_between(lo, hi) -> Column:
    """Messages whose reading time lies in ``[lo, hi)``.

    Written over the stored columns rather than over ``coalesce`` so Spark can
    push both ranges into the Parquet scan and skip row groups.
    """
    sensor = F.col("event_time").isNotNull() & (F.col("event_time") >= lo) & (F.col("event_time") < hi)
    arrival = (
        F.col("event_time").isNull() & (F.col("arrival_time") >= lo) & (F.col("arrival_time") < hi)
    )
    return sensor | arrival


def classify(messages: DataFrame) -> DataFrame:
    """Every message row with its outcome: ``valid`` or why it has no reading.

    Adds ``monitor_id``, ``speed`` (null unless valid), ``outcome`` and the
    reading time as ``reading_time``.  Rows are not de-duplicated.

    The parse result and its parts are produced by one-element generators.
    Catalyst substitutes projected expressions into every later use and
    pushes filters through projections, which would parse each message once
    per reference; a generator's output is an attribute that neither rule can
    inline, so each message is parsed exactly once.
    """
    cols = ["partition_id", "msg_offset", "arrival_time", "event_time", "value"]
    value, standard = F.col("value"), F.length("digits") > 0
    parsed = (
        messages.select(*cols, F.explode(F.array(M.standard_digits(value))).alias("digits"))
        .select(*cols, "digits", F.explode(F.array(F.when(~F.coalesce(standard, F.lit(False)), M.parse_document(value)))).alias("doc"))
        .select(*cols, "digits", F.explode(F.array(M.document_members(F.col("doc"), value))).alias("members"))
        .select(*cols, F.inline(F.array(
            F.when(standard, M.standard_member_parts(M.standard_id(value, F.col("digits")), F.col("digits"))).otherwise(M.member_parts(F.col("members"))))))
        .select("*", F.explode(F.array(M.outcome(*map(F.col, ("is_object", "monitor_id", "has_speed", "speed"))))).alias("outcome"))
    )
    valid = F.col("outcome") == M.VALID
    return parsed.select(
        *cols,
        reading_time(parsed).alias("reading_time"),
        F.when(valid, F.col("monitor_id")).alias("monitor_id"),
        F.when(valid, F.col("speed")).alias("speed"),
        "outcome",
    )


def staged(messages: DataFrame) -> DataFrame:
    """Decoded messages in a narrow, storable form: one decode serves many jobs.

    Columns: partition_id, msg_offset, arrival_time, reading_time, monitor_id,
    speed, outcome, and value (the raw text, kept only for rejected messages,
    which need it for inspection and replay).  Written partitioned by outcome,
    it lets readings and quarantine each read only their own part.
    """
    return classify(messages).select(
        "partition_id",
        "msg_offset",
        "arrival_time",
        "reading_time",
        "monitor_id",
        "speed",
        "outcome",
        F.when(F.col("outcome") != M.VALID, F.col("value")).alias("value"),
    )


def readings_from_staged(staged_rows: DataFrame) -> DataFrame:
    """Typed readings from staged messages (the same rows as :func:`to_readings`)."""
    return (
        staged_rows.where(F.col("outcome") == M.VALID)
        .select("partition_id", "msg_offset", "monitor_id", "speed",
                F.col("reading_time").alias("event_time"))
        .distinct()
    )


def quarantine_from_staged(staged_rows: DataFrame) -> DataFrame:
    """Rejected distinct messages from staged messages (as :func:`quarantine`)."""
    return (
        staged_rows.where(F.col("outcome") != M.VALID)
        .select("partition_id", "msg_offset", "arrival_time", "value",
                F.col("outcome").alias("reason"))
        .distinct()
    )


def to_readings(messages: DataFrame, on_error: str = "drop") -> DataFrame:
    """Typed readings, one per valid distinct message.

    Columns: partition_id, msg_offset, monitor_id, speed, event_time (the
    reading time).  ``on_error="fail"`` raises on the first invalid message,
    for feeds that must be clean; the default drops it.
    """
    classified = classify(messages)
    if on_error == "fail":
        classified = classified.withColumn(
            "outcome",
            F.when(F.col("outcome") == M.VALID, F.col("outcome")).otherwise(
                F.raise_error(F.concat(F.lit("invalid speed message: "), F.col("outcome")))
            ),
        )
    elif on_error != "drop":
        raise ValueError(f"on_error must be 'drop' or 'fail', not {on_error!r}")
    return (
        classified.where(F.col("outcome") == M.VALID)
        .select(
            "partition_id",
            "msg_offset",
            "monitor_id",
            "speed",
            F.col("reading_time").alias("event_time"),
        )
        .distinct()
    )


def quarantine(messages: DataFrame) -> DataFrame:
    """Distinct messages that yield no reading, with the first reason why.

    Columns: partition_id, msg_offset, arrival_time, value, reason.  Together
    with :func:`to_readings` this covers every distinct message exactly once.
    """
    return (
        classify(messages)
        .where(F.col("outcome") != M.VALID)
        .select(
            "partition_id",
            "msg_offset",
            "arrival_time",
            "value",
            F.col("outcome").alias("reason"),
        )
        .distinct()
    )


def stamp_event_time(messages: DataFrame) -> DataFrame:
    """One row per distinct message with its reading time and where it came from."""
    return (
        messages.select(
            "partition_id",
            "msg_offset",
            reading_time(messages).alias("event_time"),
            F.when(F.col("event_time").isNotNull(), F.lit(SENSOR))
            .otherwise(F.lit(ARRIVAL))
            .alias("stamped_from"),
        )
        .distinct()
    )


def dedup_messages(messages: DataFrame) -> DataFrame:
    """One row per source position with all its columns; nothing else dropped."""
    return messages.select(
        "partition_id", "msg_offset", "arrival_time", "event_time", "value"
    ).distinct()


def parse_messages(messages: DataFrame) -> DataFrame:
    """Every row, repeats kept, with the map of its JSON object's members."""
    cols, value = ["partition_id", "msg_offset", "value"], F.col("value")
    other = ~F.coalesce(F.length("digits") > 0, F.lit(False))
    # Generators keep each step to one run per message, as in classify.
    steps = F.struct(F.when(other, M.mark_numbers(value)).alias("marked"), F.when(other, M.parse_document(value)).alias("doc"))
    parsed = messages.select(*cols, F.inline(F.array(M.standard_parts(value)))).select(
        *cols, "id", "digits", F.inline(F.array(steps)))
    found = M.fields(value, *map(F.col, ("id", "digits", "marked", "doc")))
    return parsed.select("partition_id", "msg_offset", found.alias("fields"))


def error_counts(messages: DataFrame) -> DataFrame:
    """Per source partition and outcome: distinct messages and extra copies.

    The first aggregate collapses copies of each message (partially, before
    the shuffle); the second is over one narrow row per distinct message.
    """
    per_message = (
        classify(messages)
        .groupBy("partition_id", "msg_offset", "outcome")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    return per_message.groupBy("partition_id", "outcome").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.col("copies") - 1).alias("redelivered"),
    )


def offset_gaps(messages: DataFrame, block: int = 1 << 20) -> DataFrame:
    """Runs of offsets missing strictly inside each source partition.

    One partition may hold a large share of the feed, so offsets are never
    ordered per partition in one task.  They are cut into blocks of ``block``
    consecutive offsets: gaps inside a block come from ordering that block
    alone, gaps between blocks from ordering one summary row per non-empty
    block.  The result is exact.
    """
    offsets = (
        messages.select("partition_id", "msg_offset")
        .distinct()
        .withColumn("block", F.floor(F.col("msg_offset") / F.lit(block)))
    )
    in_block = Window.partitionBy("partition_id", "block").orderBy("msg_offset")
    inside = (
        offsets.withColumn("next_offset", F.lead("msg_offset").over(in_block))
        .where(F.col("next_offset") > F.col("msg_offset") + 1)
        .select(
            "partition_id",
            (F.col("msg_offset") + 1).alias("gap_start"),
            (F.col("next_offset") - 1).alias("gap_end"),
        )
    )
    blocks = offsets.groupBy("partition_id", "block").agg(
        F.min("msg_offset").alias("first_offset"), F.max("msg_offset").alias("last_offset")
    )
    across = Window.partitionBy("partition_id").orderBy("block")
    between = (
        blocks.withColumn("next_first", F.lead("first_offset").over(across))
        .where(F.col("next_first") > F.col("last_offset") + 1)
        .select(
            "partition_id",
            (F.col("last_offset") + 1).alias("gap_start"),
            (F.col("next_first") - 1).alias("gap_end"),
        )
    )
    return inside.unionByName(between).withColumn(
        "missing", F.col("gap_end") - F.col("gap_start") + 1
    )


def lateness(messages: DataFrame) -> DataFrame:
    """Valid distinct readings that carry a sensor stamp, with their lateness.

    Columns: partition_id, msg_offset, monitor_id, lateness_s, the last being
    arrival_time minus event_time in seconds (negative when clocks disagree).
    Only these narrow columns are de-duplicated and shuffled.
    """
    valid = classify(messages).where(
        (F.col("outcome") == M.VALID) & F.col("event_time").isNotNull()
    )
    return valid.select(
        "partition_id",
        "msg_offset",
        "monitor_id",
        (
            (F.unix_micros("arrival_time") - F.unix_micros("event_time")).cast("double")
            / F.lit(1_000_000.0)
        ).alias("lateness_s"),
    ).distinct()


def lateness_stats(messages: DataFrame, allowance_s: float = 20.0) -> DataFrame:
    """Per monitor: readings with a sensor stamp, worst lateness, share late."""
    return (
        lateness(messages)
        .groupBy("monitor_id")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.max("lateness_s").alias("max_lateness_s"),
            F.count_if(F.col("lateness_s") > allowance_s).alias("late_readings"),
        )
        .withColumn("share_late", F.col("late_readings") / F.col("readings"))
    )
