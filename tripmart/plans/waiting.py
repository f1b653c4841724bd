"""How soon a taxi finds its next passenger where it dropped the last one.

Trips name no taxi, so each zone has a queue: a dropoff leaves an empty taxi there, a pickup takes
the one that has waited longest, and a taxi drives off after a while.  Taxis are numbered in order
of arrival, so a queue is one number: how many have gone, taken or driven off.  What a stretch
of time does to that number is a shift between two bounds.  So all stretches are summed up side by
side, the number at the start of each follows from these few sums, and no task walks through a
zone's whole history.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.plans.fleet import DAY, distinct_trips
from tripmart.plans.warehouse import warehouse_for

UNBOUNDED = 1 << 62


class Stretch:
    """One zone's dropoffs and pickups by second over a stretch of time, with the dropoffs just before it.

    Taxis are numbered from the first dropoff of the stretch; earlier ones have numbers up to 0.
    """

    def __init__(self, events: pd.DataFrame, wait: int):
        events = events.sort_values("at")
        drops, picks = events[events["drops"] > 0], events[events["picks"] > 0]
        self.dropped_at, counts = drops["at"].to_numpy(), drops["drops"].to_numpy()
        self.upto = np.concatenate(([0], np.cumsum(counts))) - counts[drops["early"].to_numpy(bool)].sum()
        self.seconds = np.concatenate(([0], np.cumsum(counts * self.dropped_at)))
        self.picked_at, self.picks = picks["at"].to_numpy(), picks["picks"].to_numpy()
        self.arrived = self.upto[np.searchsorted(self.dropped_at, self.picked_at, "right")]
        self.left = self.upto[np.searchsorted(self.dropped_at, self.picked_at - wait, "left")]

    def steps(self):
        """Taxis arrived, those that have waited too long, and passengers, at each second with a pickup."""
        return zip(self.arrived.tolist(), self.left.tolist(), self.picks.tolist())

    def effect(self) -> tuple[int, int, int]:
        """``low, high, shift``: x taxis gone before the stretch become x + shift, at least low and at most high."""
        low, high, shift = -UNBOUNDED, UNBOUNDED, 0
        for arrived, left, picks in self.steps():
            low, high, shift = min(max(low, left) + picks, arrived), min(max(high, left) + picks, arrived), shift + picks
        return low, high, shift

    def arrival_seconds(self, taxis: np.ndarray) -> np.ndarray:
        """The sum of the dropoff seconds of all taxis up to each number."""
        full = np.searchsorted(self.upto, taxis, "right") - 1
        over = taxis - self.upto[full]
        return self.seconds[full] + over * np.append(self.dropped_at, 0)[full]

    def served(self, gone: int) -> tuple[int, int]:
        """Pickups that took a waiting taxi, and the seconds that those taxis waited."""
        first, last = np.zeros((2, len(self.picks)), np.int64)
        for i, (arrived, left, picks) in enumerate(self.steps()):
            first[i] = max(gone, left)
            last[i] = gone = min(int(first[i]) + picks, arrived)
        taken = last - first
        waited = taken * self.picked_at - (self.arrival_seconds(last) - self.arrival_seconds(first))
        return int(taken.sum()), int(waited.sum())


def taxi_waits(silver: DataFrame, wait: int = 1800, stretch: int = DAY) -> DataFrame:
    """Per zone with a dropoff or pickup: both counts, the pickups served by a waiting taxi, and the mean wait.

    A taxi waits at most ``wait`` seconds.  Dropoffs come before pickups of the same second.  Repeated lines count
    once; trips that take no time or more than a day, and sides without a zone, don't count.  ``stretch`` is
    how many seconds of a zone one task looks at together; it doesn't change the result.
    """
    stretch = max(stretch, wait, 1)
    trips = distinct_trips(silver).where((F.col("ends") - F.col("begins")).between(1, DAY))
    side = lambda zone, at, drops: F.struct(F.col(zone).cast("int").alias("location_id"), F.col(at).alias("at"), F.lit(drops).alias("drops"), F.lit(1 - drops).alias("picks"))
    events = trips.select(F.inline(F.array(side("dropoff_location_id", "ends", 1), side("pickup_location_id", "begins", 0)))).where("location_id is not null")
    seconds = events.groupBy("location_id", "at").agg(F.sum("drops").alias("drops"), F.sum("picks").alias("picks")).withColumn("part", F.floor(F.col("at") / stretch)).withColumn("early", F.lit(False))
    # Taxis that may still wait when the next stretch begins are shown to it too.
    waiting = seconds.where((F.col("drops") > 0) & (F.col("at") >= (F.col("part") + 1) * stretch - wait))
    seconds = seconds.unionByName(waiting.withColumns({"part": F.col("part") + 1, "early": F.lit(True), "picks": F.lit(0).cast("long")}))
    zone_part = ["location_id", "part"]

    def effects(key: tuple, events: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([(*key, *Stretch(events, wait).effect(), events.loc[~events["early"], "drops"].sum())])

    def starts(effects: pd.DataFrame) -> pd.DataFrame:
        effects, gone, out = effects.sort_values("part"), 0, []
        for row in effects.itertuples():
            out.append(gone)
            gone = min(max(gone + row.shift, row.low), row.high) - row.drops
        return effects[zone_part].assign(gone=out)

    def results(key: tuple, events: pd.DataFrame) -> pd.DataFrame:
        own = events[~events["early"]]
        return pd.DataFrame([(key[0], own["drops"].sum(), own["picks"].sum(), *Stretch(events, wait).served(int(events["gone"].iloc[0])))])

    parts = seconds.groupBy(*zone_part).applyInPandas(effects, "location_id int, part long, low long, high long, shift long, drops long")
    opened = parts.groupBy("location_id").applyInPandas(starts, "location_id int, part long, gone long")
    each = seconds.join(opened, zone_part).groupBy(*zone_part).applyInPandas(results, "location_id int, dropoffs long, pickups long, served long, waited long")
    zones = each.groupBy("location_id").agg(*[F.sum(c).alias(c) for c in ("dropoffs", "pickups", "served", "waited")])
    return zones.select("location_id", "dropoffs", "pickups", "served", F.expr("try_divide(served, dropoffs)").alias("served_share"), F.expr("try_divide(waited, served)").alias("avg_wait_s"))


def taxi_wait_by_zone(spark: SparkSession, source_dir: str, wait: int = 1800) -> DataFrame:
    """Per zone, how often and how soon a taxi gets its next passenger where it dropped the last one."""
    return taxi_waits(warehouse_for(spark, source_dir).table("silver_zoned"), wait)
