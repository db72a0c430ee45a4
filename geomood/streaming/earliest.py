"""The earliest delivery of every status in a stream, remembered only as long as repeats may come."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
#: Parts of the ids, each with one state.  A stream must go on with the number that it began with.
PARTS = 256
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def earliest_deliveries(statuses: DataFrame, delay: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Drop deliveries that come up to ``delay`` after the kept one of the same id.

    A batch keeps the earliest of its own deliveries of an id.  The ends of
    the delays are the only state; a timer removes them once the stream has
    moved past them, so state follows the rate of arrival and not the
    stream's length.  Ids are looked up and stored by the part, as a call to
    the state store for each id takes far longer than the comparison; the
    columns that play no role pass as one text.  Needs the RocksDB state store.
    """
    micros = int(delay.total_seconds() * 1_000_000)
    others = statuses.drop("id", "received_at")
    timed = (statuses.withWatermark("received_at", f"{int(delay.total_seconds())} seconds")
             .select(F.pmod(F.xxhash64("id"), F.lit(PARTS)).cast("int").alias("part"), "id", "received_at",
                     F.unix_micros("received_at").alias("arrived_micros"),
                     F.to_json(F.struct(*others.columns), {"ignoreNullFields": "false"}).alias("others")))
    id_at, arrived_at = timed.columns.index("id"), timed.columns.index("arrived_micros")

    # Defined here so that it is sent to the executors with the query.
    class Earliest(StatefulProcessor):
        def init(self, handle):
            self.handle = handle
            self.ends = handle.getValueState("ends", "ids array<long>, micros array<long>")

        def current(self, since):
            """End of the delay of every id, without those before ``since``."""
            return {name: end for name, end in zip(*self.ends.get(), strict=True) if end >= since}

        def remember(self, ends, timed):
            self.ends.update((list(ends), list(ends.values())))
            if timed:
                self.handle.registerTimer(max(ends.values()) // 1000 + 1)

        def handleInputRows(self, key, rows, timerValues):
            first = {}
            for row in rows:
                if row[id_at] not in first or row[arrived_at] < first[row[id_at]][arrived_at]:
                    first[row[id_at]] = row
            known = self.ends.exists()
            ends = self.current(timerValues.getCurrentWatermarkInMs() * 1000) if known else {}
            kept = [row for name, row in first.items() if name not in ends or row[arrived_at] > ends[name]]
            if kept:
                ends.update((row[id_at], row[arrived_at] + micros) for row in kept)
                self.remember(ends, timed=not known)
            return iter(kept)

        def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
            ends = self.current(expiredTimerInfo.getExpiryTimeInMs() * 1000)
            if ends:
                self.remember(ends, timed=True)
            else:
                self.ends.clear()
            return iter([])

        def close(self):
            pass

    kept = timed.groupBy("part").transformWithState(Earliest(), timed.schema, "append", "eventtime")
    return (kept.select("id", "received_at", F.from_json("others", others.schema).alias("others"))
            .select("id", "received_at", "others.*").select(*statuses.columns))
