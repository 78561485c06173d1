"""Streaming jobs over the status messages of a device fleet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import devices
from tickloom.session import run_dir
from tickloom.streaming import runner

STATUS = "topic string, partition int, offset bigint, timestamp timestamp_ntz, up boolean, reason string"

# Reference SQL (DuckDB) over the broker_messages table.
DEVICE_OUTAGES_SQL = """
WITH m AS (SELECT DISTINCT topic, partition, "offset", timestamp, try(decode(value)) AS t
           FROM broker_messages WHERE regexp_full_match(topic, 'fleet/[^/]*/status/[^/]*')),
s AS (SELECT *, t = 'online' AS up FROM m WHERE t = 'online' OR starts_with(t, 'offline')),
c AS (SELECT *, lag(up) OVER w AS was_up,
             min(timestamp) FILTER (WHERE up) OVER (
                 PARTITION BY topic ORDER BY timestamp, partition, "offset"
                 ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS ended
      FROM s WINDOW w AS (PARTITION BY topic ORDER BY timestamp, partition, "offset"))
SELECT topic, partition, "offset", timestamp AS started, ended, nullif(trim(substr(t, 8)), '') AS reason
FROM c WHERE NOT up AND coalesce(was_up, true)
"""


def device_outages(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Outages of every device, from a stream of status messages in any order.

    All status messages are kept, because a late one may split an outage or end it
    earlier. With the same ``target``, a later call goes on where the last one stopped.
    """
    out = target or run_dir(spark, "device_outages")
    statuses = devices.device_statuses(runner.stream_table(spark, base_dir, "broker_messages"))
    runner.run_available_now(statuses, runner.batch_sink(f"{out}/statuses"), f"{out}/checkpoint")
    return devices.outages(runner.read_sink(spark, f"{out}/statuses", STATUS))
