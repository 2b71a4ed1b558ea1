"""Filtering of large tables to the areas affected by a batch."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import broadcast, expr

from macroseries.operators.saved import salted_join
from macroseries.warehouse.scratch import write_through

# A hash table of this many 64-bit ids takes well under 100 MB on each executor.
_MAX_BROADCAST_AREAS = 1_000_000

# Skew threshold. One task easily handles this many rows of an area, even if all share a key.
_CROWD_ROWS = 100_000


class AreaSet:
    """The distinct areas in ``rows``, materialized once, under the ``inside`` directory if given.

    Areas are counted during the write and broadcast if there are at most ``max_broadcast``. Larger
    sets use a shuffle join, in which the observations of a skewed area are salted by date.

    ``crowded`` holds the few areas with very high row counts, with a broadcast hint applied, or is
    None if there are no such areas.
    """

    def __init__(
        self,
        rows: DataFrame,
        inside: str | None = None,
        max_broadcast: int = _MAX_BROADCAST_AREAS,
    ) -> None:
        observation = Observation()
        metric_exprs = ("count(*) AS areas", "max(count) AS most")
        observed_df = (
            rows.groupBy("area_id")
            .count()
            .observe(observation, *map(expr, metric_exprs))
        )
        area_counts = write_through(observed_df, inside)
        self.ids = area_counts.select("area_id")
        self.crowded: DataFrame | None = None
        if (observation.get["most"] or 0) > _CROWD_ROWS:
            self.crowded = broadcast(
                area_counts.filter(f"count > {_CROWD_ROWS}").select("area_id")
            )
        self.fits_broadcast = observation.get["areas"] <= max_broadcast
        self._inside = inside

    def restrict(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose area is in this set."""
        return self._join(rows, "left_semi")

    def exclude(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose area is not in this set."""
        return self._join(rows, "left_anti")

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        if self.fits_broadcast:
            return rows.join(broadcast(self.ids), "area_id", how)
        if "period_date" in rows.columns:
            return salted_join(
                rows, self.ids, ["area_id"], how, "period_date", self._inside
            )
        return rows.join(self.ids.hint("merge"), "area_id", how)
