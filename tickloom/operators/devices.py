"""Up and down times of devices, from the status messages that they send."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.messages import MESSAGE_KEY, topic_matches
from tickloom.operators.ordered import previous_in_bucketed_order

STATUS_TOPICS = "fleet/+/status/+"


def device_statuses(messages: DataFrame) -> DataFrame:
    """``topic, partition, offset, timestamp, up, reason`` of messages that say online or offline."""
    text = F.try_validate_utf8(F.col("value").cast("string"))
    up = F.when(text == "online", True).when(text.startswith("offline"), False)
    reason = F.when(~up, F.nullif(F.trim(F.substr(text, F.lit(len("offline") + 1))), F.lit("")))
    return messages.where(topic_matches(F.col("topic"), STATUS_TOPICS)) \
        .select(*MESSAGE_KEY, "timestamp", up.alias("up"), reason.alias("reason")).where("up is not null")


def outages(statuses: DataFrame) -> DataFrame:
    """One row per outage: from a device's first message that it is down to the next that it is up.

    Repeated messages count once. ``ended`` is null while the device is down.
    """
    order = [F.col(c) for c in ("timestamp", "partition", "offset")]
    known = previous_in_bucketed_order(statuses.dropDuplicates(MESSAGE_KEY), ["topic"], F.to_date("timestamp"),
                                       order, "up", "_was_up")
    changes = known.where("_was_up is null or _was_up != up")
    following = F.lead("timestamp").over(Window.partitionBy("topic").orderBy(*order))
    return changes.withColumn("ended", following).where("not up") \
        .select(*MESSAGE_KEY, F.col("timestamp").alias("started"), "ended", "reason")
