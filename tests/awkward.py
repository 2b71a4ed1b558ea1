"""Small synthetic input tables made up mostly of edge cases.

Values are sampled from short lists, so duplicate keys and ties are common. Area 1 is the hot key.
"""

from datetime import UTC, date, datetime, timedelta
from random import Random

from macroseries import vocabulary as v
from macroseries.operators.upsert import INDICATOR_MERGE_RULE, REMITTANCE_MERGE_RULE
from tests import support

AREAS = (1, 1, 1, 2, 3, 4, -5)
YEARS = (1999, 2004, 2005, 2020, 2021, 2022, 2022, 2023, 2023, 2024, 2025)
INDICATOR_SERIES = (
    *(v.PRICE_INDEX, v.INFLATION) * 3,
    *(v.GDP, v.GDP, v.GDP_GROWTH, v.GDP_PER_CAPITA, v.ANNUAL_INFLATION, v.UNEMPLOYMENT),
    v.Series(v.PSA, "CPI_FOOD"),
    v.Series(v.PSA, "UNEMP_RATE"),
)
INDICATOR_VALUES = (
    None,
    0,
    4,
    4,
    "4.000001",
    "-0.04",
    "0.25",
    "8.85",
    200,
    "202.01",
    1000,
    -3,
    "0.000001",
)
AMOUNTS = (
    None,
    0,
    -5,
    "0.01",
    500_000,
    1_500_000,
    2 * 10**9,
    2 * 10**9,
    "37200000000.55",
)
VALUE_TEXTS = (
    *(
        "4",
        "4.0",
        "4.5",
        "3.9",
        "120",
        "0",
        "-1.5",
        "5000000000",
        "+.5",
        "7.",
        "1.2345675",
    ),
    *(
        " 2\xa0",
        "1_000.5",
        "1.2e+03",
        None,
        "",
        "..",
        "1,234",
        "NaN",
        "-inf",
        "1e14",
        "1e19",
    ),
)
JSON_VALUES = (*VALUE_TEXTS, 4, 120.5, 36142000000, 1e15, True, [1], {"value": 1})
SHEET_AMOUNTS = (
    "12.5",
    '"2,800.5"',
    "3 100",
    "-5",
    "0",
    "1e-9",
    "N/A",
    "",
    "1e12",
    "7 r",
)
MALFORMED_BODIES = (
    None,
    "",
    "<html>busy</html>",
    '{"error": 1}',
    "[1]",
    "[{}, null]",
    "[{}, []]",
)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all eight input tables, keyed by table name."""
    rng = Random(seed)
    catalog = [
        support.make_catalog_row(series)
        for series in dict.fromkeys(INDICATOR_SERIES[:-1])
    ]
    catalog.append(support.make_catalog_row(v.REMITTANCE_AMOUNT, "remittance_usd"))
    catalog.append(support.make_catalog_row(v.REMITTANCE_SHARE, "remittance_pct_gdp"))
    indicators = [_random_indicator(rng) for _ in range(900)]
    remittances = [
        _random_remittance(rng) for _ in range(500)
    ] + _random_consecutive_months(rng)
    return {
        "series_catalog": catalog,
        "raw_indicators": _deduplicate_by_key(indicators, INDICATOR_MERGE_RULE.key),
        "raw_remittances": _deduplicate_by_key(remittances, REMITTANCE_MERGE_RULE.key),
        "indicator_records": _with_duplicates(
            [_random_indicator_record(rng, n) for n in range(700)]
        ),
        "remittance_records": _with_duplicates(
            [_random_remittance_record(rng, n) for n in range(400)]
        ),
        "indicator_pages": [_random_page(rng, n) for n in range(90)],
        "stat_cubes": [_random_cube(rng, n) for n in range(70)],
        "remittance_sheets": [_random_sheet(rng, n) for n in range(25)],
    }


def _deduplicate_by_key(rows: list[dict], key: tuple[str, ...]) -> list[dict]:
    return list({tuple(row[name] for name in key): row for row in rows}.values())


def _with_duplicates(records: list[dict]) -> list[dict]:
    return records + records[::7] + records[:1] * 50


def _weighted_choice(rng: Random, default: object, *alternatives: object) -> object:
    return default if rng.random() < 0.85 else rng.choice(alternatives)


def _random_period_date(rng: Random) -> date:
    month = rng.choice((1, 1, 1, 2, 3, 4, 7, 12))
    return date(rng.choice(YEARS), month, _weighted_choice(rng, 1, 15))


def _random_period_text(rng: Random) -> str | None:
    suffix = rng.choice(
        ("", "", "Q1", "q3", "-01", "M02", "m12", "-03-01", "-01-15", "\t")
    )
    return _weighted_choice(
        rng, f"{rng.choice(YEARS)}{suffix}", None, "2023Q5", "2025-02-30", "0000"
    )


def _random_landed_at(rng: Random) -> datetime:
    day = datetime(2026, rng.choice((3, 4, 5, 6)), 1, tzinfo=UTC)
    return day + timedelta(hours=rng.choice((-13, -1e-6, 0, 13, 23.9)))


def _random_loaded_at(rng: Random) -> datetime:
    return support.STORED_AT + timedelta(days=rng.choice((0, 0, 1, 60)))


def _random_indicator(rng: Random) -> dict:
    series = rng.choice(INDICATOR_SERIES)
    row = support.make_indicator_row(
        series,
        _random_period_date(rng),
        rng.choice(AMOUNTS if series == v.GDP else INDICATOR_VALUES),
        area_id=rng.choice(AREAS),
        source=_weighted_choice(rng, series.source, v.BSP, "psa"),
        series_code=rng.choice(
            (*[series.code] * 2, series.code.lower(), f" {series.code}")
        ),
        series_name=_weighted_choice(rng, "A series", " padded ", "\ttabbed"),
        unit=_weighted_choice(rng, "%", "", "  "),
        country_code=_weighted_choice(rng, "PH ", "   "),
        notes=_weighted_choice(rng, None, 'a "note",\nover two lines'),
        loaded_at=_random_loaded_at(rng),
    )
    return {
        **row,
        "frequency": _weighted_choice(rng, row["frequency"], v.QUARTERLY, "weekly"),
    }


def _random_remittance(rng: Random) -> dict:
    return support.make_remittance_row(
        _random_period_date(rng),
        rng.choice(AMOUNTS),
        area_id=rng.choice(AREAS),
        source=rng.choice(v.PUBLISHERS),
        frequency=rng.choice((v.ANNUAL, v.ANNUAL, v.MONTHLY, v.QUARTERLY)),
        remittance_pct_gdp=rng.choice((None, 0, "8.85", "-0.04", "0.25")),
        country_destination=rng.choice(
            ("ALL", "ALL", "", " ALL", "all", *"ABCDÉ", " A")
        ),
        ofw_count=(worker_count := rng.choice((None, 0, -1, 3))),
        notes="counted" if worker_count else None,
        loaded_at=_random_loaded_at(rng),
    )


def _random_consecutive_months(rng: Random) -> list[dict]:
    monthly_fields = {"area_id": 6, "source": v.BSP, "frequency": v.MONTHLY}
    return [
        support.make_remittance_row(
            date(year, month, 1), rng.randint(900, 1100), **monthly_fields
        )
        for year in range(2020, 2024)
        for month in range(1, 13)
    ] + [
        support.make_remittance_row(
            "2021-01-01", 12_000, area_id=6, country_destination=destination
        )
        for destination in ("ALL", "", " ")
    ]


def _random_indicator_record(rng: Random, seq: int) -> dict:
    series = rng.choice(INDICATOR_SERIES)
    return support.make_incoming_record(
        seq,
        series,
        _random_period_text(rng) if seq % 3 else "2023",
        rng.choice(VALUE_TEXTS),
        area_id=rng.choice(AREAS),
        source=_weighted_choice(rng, series.source, v.BSP, "psa", None),
        series_code=_weighted_choice(
            rng, series.code, f"\xa0{series.code.lower()}\t", "", None
        ),
        series_name=_weighted_choice(rng, "Renamed", "", "Other", None),
        frequency=_weighted_choice(
            rng, rng.choice(v.FREQUENCIES), v.ANNUAL, "annual", None
        ),
        unit=_weighted_choice(rng, "%", None),
        country_code=_weighted_choice(rng, "XX", None, "YYY", "PH  "),
        notes=_weighted_choice(rng, None, "revised"),
        landed_at=_random_landed_at(rng),
    )


def _random_remittance_record(rng: Random, seq: int) -> dict:
    return {
        "seq": seq,
        "area_id": rng.choice(AREAS),
        "source": _weighted_choice(rng, v.WORLD_BANK, v.BSP, "IMF", None),
        "period_date": _random_period_text(rng),
        "frequency": _weighted_choice(rng, rng.choice((v.ANNUAL, v.MONTHLY)), "", None),
        "remittance_usd": rng.choice(VALUE_TEXTS),
        "remittance_pct_gdp": rng.choice(VALUE_TEXTS),
        "country_destination": _weighted_choice(rng, "ALL", None, "", " ALL"),
        "ofw_count": _weighted_choice(
            rng, None, " +7 ", "-2147483648", "2147483648", "1.0", ""
        ),
        "notes": None if seq % 2 else "revised",
        "landed_at": _random_landed_at(rng),
    }


def _random_landed_file(
    rng: Random, file_id: int, body: str, series_code: str, **columns: object
) -> dict:
    body = _weighted_choice(rng, body, body[:-9], f"{body} x", *MALFORMED_BODIES)
    area_id = rng.choice(AREAS)
    landed_at = _random_landed_at(rng)
    return support.make_landed_file_row(
        file_id, body, series_code, area_id=area_id, landed_at=landed_at, **columns
    )


def _random_page(rng: Random, file_id: int) -> dict:
    points = [
        (
            _weighted_choice(rng, str(y), y, f" {y}", None, "", "2023Q1"),
            rng.choice(JSON_VALUES),
        )
        for y in rng.choices(YEARS, k=6)
    ]
    body = support.make_page_body(
        points, pages=rng.choice((1, 1, 2, 3, 0, None, "2", 1.5))
    )
    series = rng.choice(
        (v.GDP, v.INFLATION, *(v.REMITTANCE_AMOUNT, v.REMITTANCE_SHARE) * 2)
    )
    page_fields = {"fetch_id": rng.randint(1, 2), "page_no": rng.choice((1, 1, 2, 3))}
    return _random_landed_file(rng, file_id, body, series.code, **page_fields)


def _random_cube(rng: Random, file_id: int) -> dict:
    dimensions = [
        (rng.choice(("GEO", "Survey location", "Households")), ["whole", "part"]),
        (
            _weighted_choice(rng, "Time", "By month", "Fecha"),
            [_random_period_text(rng) for _ in range(4)],
        ),
    ]
    layout = dict(
        _weighted_choice(
            rng, dimensions, dimensions[::-1], [dimensions[0], ("Year", [])]
        )
    )
    doc_kind = _weighted_choice(rng, "data", "metadata")
    values = (
        rng.choices(JSON_VALUES, k=_weighted_choice(rng, 8, 0, 3))
        if doc_kind == "data"
        else None
    )
    body = support.make_cube_body(layout, values, wrap=rng.random() < 0.5)
    series = _weighted_choice(rng, rng.choice((v.PRICE_INDEX, v.INFLATION)), v.GDP)
    return _random_landed_file(rng, file_id, body, series.code, doc_kind=doc_kind)


def _random_sheet(rng: Random, file_id: int) -> dict:
    lines = ['"Money sent, by month"', "Year,Month,Total", ""][rng.randint(0, 3) :]
    for _ in range(15):
        year = _weighted_choice(
            rng, rng.choice(YEARS), "", " 2023 ", "2023r", '"02023"', 0, 10000
        )
        month = _weighted_choice(
            rng, rng.choice((1, "01", "JAN", "february")), "Sept", 13, "0jan"
        )
        extra_fields = _weighted_choice(rng, "", ",1,2", ',"said ""was:\n2023,5,9"""')
        lines.append(
            _weighted_choice(
                rng, f"{year},{month},{rng.choice(SHEET_AMOUNTS)}{extra_fields}", " "
            )
        )
    body = rng.choice(("", "\N{BYTE ORDER MARK}")) + rng.choice(("\n", "\r\n")).join(
        lines
    )
    return _random_landed_file(rng, file_id, f"{body}\nprovisional figures", "")
