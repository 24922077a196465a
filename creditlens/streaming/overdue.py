"""Alerts for datasets whose next snapshot doesn't land in time.

Every dataset is a group with state: the days on which it landed. An event-time timer waits for the day by
which it should have landed again. It fires when the watermark passes that day, so when objects of any kind have
landed later. Objects may therefore arrive in any order, as long as none is later than the watermark allows.

The watermark stays behind the newest object. A scheduled run would leave the last days open, so it ends with a
marker that moves the watermark up to the newest object seen.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from creditlens.functions import keys as K
from creditlens.session import path_exists, ship_package, sized_broadcast
from creditlens.streaming.ingest import _batch_writer, parquet_stream, read_table

#: Days within which each source should land again: weekly pulls, and quarterly loan releases.
MAX_GAP_DAYS = {"fred": 7, "bls": 7, "census": 7, "sba": 92}
#: How much later than newer ones an object may still arrive.
LATENESS_DAYS = 30
EVENTS = "object_key string, last_modified timestamp"
ALERTS = "source string, dataset string, last_landed date, due_date date, landed_again date"
DAY_MS = 86_400_000


def _snapshot_id(source: Column, dataset: Column) -> Column:
    """What tells datasets apart; series ids ignore case."""
    return F.concat_ws("/", source, F.when(source.isin("fred", "bls"), F.lower(dataset)).otherwise(dataset))


def open_cases(days: list[int], told: tuple, gap: int, now: int) -> tuple[list[tuple], list[int], tuple]:
    """Alerts due when no object from before the moment ``now`` (in ms) can arrive any more.

    ``days`` are landing days, counted from 1970; ``told`` is the last alert. Returns new alerts (landing day, next
    landing day or None), the days still needed, and the last alert. An alert is told again if its next landing becomes
    known, or turns out to be earlier.
    """
    alerts, days = [], sorted(set(days))
    while days:
        day, after = days[0], days[1] if len(days) > 1 else None
        overdue = now >= (day + gap + 1) * DAY_MS and (after is None or after > day + gap)
        if overdue and (day, after) != told:
            told = (day, after)
            alerts.append(told)
        if after is None or now < after * DAY_MS:
            break  # an object between the two may still arrive
        days = days[1:]
    return alerts, days, told


def _watch(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    source, dataset, gap = *key[:2], int(key[2])
    days, *told = state.get if state.exists else ([], -1, -1)
    told = tuple(None if x < 0 else x for x in told)
    days = [int(day) for day in days] + [day for batch in batches for day in batch["day"].tolist()]
    now = max(0, state.getCurrentWatermarkMs())
    alerts, days, told = open_cases(days, told, gap, now)
    state.update((days, *(-1 if x is None else x for x in told)))
    # next, the first day becomes overdue, or nothing can land any more between it and the second
    waits = [day * DAY_MS - 1 for day in (days[0] + gap + 1, *days[1:2])]
    later = [moment for moment in waits if moment > now]
    if later:
        state.setTimeoutTimestamp(min(later))
    if alerts:
        start = dt.date(1970, 1, 1)
        yield pd.DataFrame([(source, dataset, *(None if d is None else start + dt.timedelta(d) for d in (day, day + gap, after)))
                            for day, after in alerts], columns=[c.split()[0] for c in ALERTS.split(", ")])


def overdue_snapshots(spark: SparkSession, series_docs: str, landed_objects: str, catalog: DataFrame, folder: str,
                      max_gap_days: dict[str, int] | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Watch two tables of landed objects, given by path, and return all alerts so far, each once.

    A dataset that landed on some day is overdue if it doesn't land again within its source's ``max_gap_days``,
    although other objects landed later. One row for each case: source, dataset, last_landed, due_date, and
    landed_again, null as long as it hasn't. Objects of no catalog dataset only show that time went on.

    ``folder`` holds the alerts and the stream's state. A later run with the same folder goes on from there.
    """
    ship_package(spark)
    gaps = MAX_GAP_DAYS | (max_gap_days or {})
    gap = F.create_map(*[F.lit(x) for pair in gaps.items() for x in pair])[F.col("source")]
    known = sized_broadcast(catalog.groupBy("source", "dataset").agg(gap.alias("gap")).filter("gap is not null").select(
        "source", "dataset", "gap", _snapshot_id(F.col("source"), F.col("dataset")).alias("id")))
    markers = f"{folder}/markers"

    def run() -> None:
        objects = None
        for path in (series_docs, landed_objects, markers):
            stream = parquet_stream(spark, path, EVENTS, files_per_batch)
            objects = stream if objects is None else objects.unionByName(stream)
        # the dictionary is no dataset; objects without one keep an id, so that they aren't dropped before the watermark
        named = F.when(~F.col("object_key").startswith("sba-data-dictionary/"), _snapshot_id(K.key_source(), K.key_dataset()))
        events = (objects.withWatermark("last_modified", f"{LATENESS_DAYS} days")
                  .select("last_modified", F.coalesce(named, F.lit("")).alias("id"),
                          F.datediff(K.utc_date("last_modified"), F.lit("1970-01-01")).alias("day")))
        alerts = events.join(known, "id").groupBy("source", "dataset", "gap").applyInPandasWithState(
            _watch, ALERTS, "days array<int>, told int, told_after int", "append", GroupStateTimeout.EventTimeTimeout)
        query = (alerts.writeStream.outputMode("append").foreachBatch(_batch_writer(f"{folder}/alerts"))
                 .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start())
        query.awaitTermination()

    if not path_exists(spark, markers):
        spark.createDataFrame([], EVENTS).write.parquet(markers)
    run()
    latest = F.max("last_modified").alias("at")
    seen = [spark.read.schema(EVENTS).parquet(path).agg(latest) for path in (series_docs, landed_objects)]
    marker = seen[0].unionByName(seen[1]).agg(F.max("at").alias("at")).select(
        F.lit("").alias("object_key"), (F.col("at") + F.expr(f"interval {LATENESS_DAYS} days")).alias("last_modified"))
    last = spark.read.parquet(markers).agg(latest)
    new = marker.join(last, F.coalesce(F.col("last_modified") <= F.col("at"), F.col("last_modified").isNull()), "left_anti")
    if not new.isEmpty():
        new.write.mode("append").parquet(markers)
        run()
    told = read_table(spark, f"{folder}/alerts")
    return told.groupBy("source", "dataset", "last_landed", "due_date").agg(F.min("landed_again").alias("landed_again"))
