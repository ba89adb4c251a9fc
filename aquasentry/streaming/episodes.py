"""One alert per attack episode on the live stream.

An episode is a run of one scenario's anomaly verdicts that follow each other
within a few minutes.  The state kept between micro-batches is one number per
scenario, the time of its last anomaly, so an episode that goes on in the next
batch or after a restart raises no second alert.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from aquasentry.operators.verdicts import ANOMALY_TOPIC
from aquasentry.profiles import PLANT_ID

ALERTS_TOPIC = "attackEpisodes"
GAP_MINUTES = 10
_ORDER = ["first", "partition", "offset"]


def episode_alerts(verdicts: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """One ``(topic, value)`` message per new episode, with ``partition``, ``offset``, ``Treat_ScenarioID`` and ``started_at``.

    ``verdicts`` is a stream with ``partition``, ``offset``, ``timestamp``,
    ``Treat_ScenarioID`` and ``topic``.  An anomaly more than ``gap_minutes``
    after the last one of its scenario starts an episode; it is the first by
    timestamp, then partition and offset, where several arrive at once.  One
    that comes late, before the last one seen, starts none.  Anomalies without
    a scenario form one scenario.
    """
    gap = gap_minutes * 60_000_000

    def shorten(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # All anomalies of a scenario in one time slot as wide as the gap belong together; the first
        # and last time say all about them, so a busy scenario sends few rows to its state.
        for frame in frames:
            found = frame[frame["anomaly"]].sort_values(_ORDER)
            slot = [PLANT_ID, found["first"] // gap]
            found["last"] = found.groupby(slot, dropna=False)["first"].transform("max")
            yield found.loc[~found.assign(slot=slot[1]).duplicated([PLANT_ID, "slot"]), ["partition", "offset", PLANT_ID, "first", "last"]]

    def start(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        slots = pd.concat(frames).sort_values(_ORDER)
        seen = slots["last"].cummax().shift()
        if state.exists:
            seen = seen.fillna(state.get[0]).clip(lower=state.get[0])
        state.update((int(max(slots["last"].max(), state.get[0] if state.exists else 0)),))
        yield slots.loc[seen.isna() | (slots["first"] - seen > gap), ["partition", "offset", PLANT_ID, "first"]]

    # Marked, not filtered: a filter on the topic would be moved below the parse and repeat it.
    anomaly = F.coalesce(F.col("topic") == ANOMALY_TOPIC, F.lit(False))
    rows = verdicts.select("partition", "offset", PLANT_ID, F.unix_micros("timestamp").alias("first"), anomaly.alias("anomaly"))
    columns = f"partition int, offset long, {PLANT_ID} double, first long"
    slots = rows.mapInPandas(shorten, f"{columns}, last long")
    alerts = slots.groupBy(PLANT_ID).applyInPandasWithState(start, columns, "last long", "append", GroupStateTimeout.NoTimeout)
    alerts = alerts.select("partition", "offset", PLANT_ID, F.timestamp_micros("first").alias("started_at"))
    return alerts.select(F.lit(ALERTS_TOPIC).alias("topic"), F.to_json(F.struct(*alerts.columns)).alias("value"), *alerts.columns)
