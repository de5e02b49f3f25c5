"""Watermark tracking for jobs with multiple sources that progress at different rates."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridops.streaming.job import StreamOptions
from gridops.streaming.lateness import CLOCK_SKEW_TOLERANCE
from gridops.timeframe import MICROSECOND

MIN_FRONTIER = -(2**60)


@dataclass(frozen=True)
class Frontiers:
    """The latest arrival time per source (`arrived`) and the global watermark (`settled`), in microseconds.

    Ordering is guaranteed only within a source: once it has delivered a message, none of its later on-time messages
    precedes that one by more than the clock skew tolerance. The watermark therefore follows the slowest source, and
    does not advance until every source has sent data. With `idle_after`, each source's lag behind the fastest is
    capped at that duration. The watermark never decreases.
    """

    arrived: Mapping[str, int]
    settled: int = MIN_FRONTIER

    @classmethod
    def at_start(cls, sources: Iterable[str]) -> "Frontiers":
        return cls(dict.fromkeys(sources, MIN_FRONTIER))

    def advanced(
        self, arrival_times: Mapping[str, int], options: StreamOptions
    ) -> "Frontiers":
        """Return the frontiers updated with new `arrival_times` for some or all of the sources."""
        arrived = {
            source: max(time, arrival_times.get(source, time))
            for source, time in self.arrived.items()
        }
        min_arrival = min(arrived.values())
        if options.idle_after is not None:
            min_arrival = max(
                min_arrival, max(arrived.values()) - options.idle_after // MICROSECOND
            )
        return Frontiers(
            arrived,
            max(
                self.settled,
                min_arrival
                - (CLOCK_SKEW_TOLERANCE + options.max_disorder) // MICROSECOND,
            ),
        )

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return each source's `arrived_until` and `lag_seconds` behind the fastest, both null until it sends data."""

        def none_if_unset(time: int) -> int | None:
            return None if time == MIN_FRONTIER else time

        rows = [
            (source, none_if_unset(time), none_if_unset(self.settled))
            for source, time in self.arrived.items()
        ]
        return spark.createDataFrame(
            rows, "source string, arrived long, settled long"
        ).select(
            "source",
            F.timestamp_micros("arrived").alias("arrived_until"),
            ((max(self.arrived.values(), default=0) - F.col("arrived")) / 1e6).alias(
                "lag_seconds"
            ),
            F.timestamp_micros("settled").alias("settled_until"),
        )
