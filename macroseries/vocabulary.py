"""Shared constants: publishers, frequencies, series codes and job defaults."""

from typing import NamedTuple

# Values of the ``source`` column: the statistics office, the central bank and the publisher of
# annual series.
PSA = "PSA"
BSP = "BSP"
WORLD_BANK = "WORLD_BANK"
PUBLISHERS = (PSA, BSP, WORLD_BANK)

MONTHLY = "MONTHLY"
QUARTERLY = "QUARTERLY"
ANNUAL = "ANNUAL"
FREQUENCIES = (MONTHLY, QUARTERLY, ANNUAL)


class Series(NamedTuple):
    """A series identifier. Codes are unique only within a source."""

    source: str
    code: str


# Publisher-assigned codes of the series used by marts and reports.
PRICE_INDEX = Series(PSA, "CPI_ALL_ITEMS")
INFLATION = Series(PSA, "CPI_YOY_CHANGE")
GDP = Series(WORLD_BANK, "NY.GDP.MKTP.CD")
GDP_GROWTH = Series(WORLD_BANK, "NY.GDP.MKTP.KD.ZG")
GDP_PER_CAPITA = Series(WORLD_BANK, "NY.GDP.PCAP.CD")
ANNUAL_INFLATION = Series(WORLD_BANK, "FP.CPI.TOTL.ZG")
UNEMPLOYMENT = Series(WORLD_BANK, "SL.UEM.TOTL.ZS")
REMITTANCE_AMOUNT = Series(WORLD_BANK, "BX.TRF.PWKR.CD.DT")
REMITTANCE_SHARE = Series(WORLD_BANK, "BX.TRF.PWKR.DT.GD.ZS")

# Defaults for a missing country or work destination. ALL is the total across destinations.
DEFAULT_COUNTRY = "PH"
ALL_DESTINATIONS = "ALL"

# The earliest year loaded from pages and sheets.
START_YEAR = 2000

# The default year range for reports, inclusive.
FIRST_REPORT_YEAR = 2005
LAST_REPORT_YEAR = 2024

# The upper bound of the inflation target, in percent.
INFLATION_TARGET = 4
