"""The eight tables used by reports and checks: two raw, two staging and four marts."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from macroseries.plans import marts, staging
from macroseries.sources.tables import read_table

STAGING_VIEWS = ("stg_economic_indicators", "stg_ofw_remittances")
TABLE_NAMES = ("raw_indicators", "raw_remittances", *STAGING_VIEWS, *marts.MART_SCHEMAS)


class Tables:
    """The raw tables and their lazily derived views and marts. ``prebuilt_marts`` are used as is."""

    def __init__(
        self,
        raw_indicators: DataFrame,
        raw_remittances: DataFrame,
        **prebuilt_marts: DataFrame,
    ) -> None:
        self._stored_indicators = raw_indicators
        self.raw_indicators = raw_indicators.drop(staging.CLEAN_CODE_COLUMN)
        self.raw_remittances = raw_remittances
        self._built = prebuilt_marts
        for name, mart_df in prebuilt_marts.items():
            setattr(self, name, mart_df)

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Tables":
        """Create an instance from the raw tables in ``data_dir``."""
        return cls(
            read_table(spark, data_dir, "raw_indicators"),
            read_table(spark, data_dir, "raw_remittances"),
        )

    def using(self, **prebuilt_marts: DataFrame) -> "Tables":
        """Return a copy that also uses the given prebuilt marts."""
        return Tables(
            self._stored_indicators,
            self.raw_remittances,
            **{**self._built, **prebuilt_marts},
        )

    @cached_property
    def stg_economic_indicators(self) -> DataFrame:
        """Cleaned and classified indicators with calendar columns."""
        return staging.stage_indicators(self._stored_indicators)

    @cached_property
    def stg_ofw_remittances(self) -> DataFrame:
        """Cleaned remittances with calendar columns and amounts in billions."""
        return staging.stage_remittances(self.raw_remittances)

    @cached_property
    def gdp_trend(self) -> DataFrame:
        """The annual GDP mart."""
        return marts.gdp_trend(self.stg_economic_indicators)

    @cached_property
    def cpi_trend(self) -> DataFrame:
        """The monthly price mart."""
        return marts.cpi_trend(self.stg_economic_indicators)

    @cached_property
    def remittance_trend(self) -> DataFrame:
        """The annual remittance mart."""
        return marts.remittance_trend(self.stg_ofw_remittances)

    @cached_property
    def economic_dashboard(self) -> DataFrame:
        """The wide annual mart."""
        return marts.economic_dashboard(
            self.gdp_trend, self.cpi_trend, self.remittance_trend
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in TABLE_NAMES:
            raise KeyError(
                f"Unknown table {name!r}. Choose from {', '.join(TABLE_NAMES)}."
            )
        return getattr(self, name)

    def create_views(self, names: tuple[str, ...] = TABLE_NAMES) -> None:
        """Register the named tables as temporary views in the current session."""
        for name in names:
            self[name].createOrReplaceTempView(name)


def read_staged_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw indicators from ``data_dir`` and return their staging view."""
    return staging.stage_indicators(read_table(spark, data_dir, "raw_indicators"))


def read_staged_remittances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw remittances from ``data_dir`` and return their staging view."""
    return staging.stage_remittances(read_table(spark, data_dir, "raw_remittances"))
