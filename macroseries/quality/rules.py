"""Data quality rule definitions and evaluation."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from macroseries.functions.text import sql_string
from macroseries.operators.frames import union_all
from macroseries.plans.staging import (
    HAS_MEASURE,
    HAS_VALUE,
    INDICATOR_TYPES,
    stage_indicators,
    stage_remittances,
)
from macroseries.plans.tables import Tables

NOT_NULL = "not_null"
UNIQUE = "unique"
ACCEPTED_VALUES = "accepted_values"

QUALITY_REPORT_SCHEMA = {
    "table_name": "string",
    "column_name": "string",
    "rule": "string",
    "failures": "bigint",
    "passed": "boolean",
}
RULE_KEY = ("table_name", "column_name", "rule")

# Staging view -> (raw table, staging function, row filter). Both are checked in a single scan.
_STAGING_VIEW_SPECS = {
    "stg_economic_indicators": ("raw_indicators", stage_indicators, HAS_VALUE),
    "stg_ofw_remittances": ("raw_remittances", stage_remittances, HAS_MEASURE),
}
_VIEW_BY_RAW_TABLE = {
    raw_table: view for view, (raw_table, *_) in _STAGING_VIEW_SPECS.items()
}


@dataclass(frozen=True)
class Rule:
    """A column constraint: not null, unique within an area, or limited to ``allowed`` values."""

    table: str
    column: str
    kind: str
    allowed: tuple[str, ...] = ()

    @property
    def cell(self) -> str:
        """The SQL reference to the checked column. Raw columns are nested in the ``raw`` struct."""
        return f"raw.{self.column}" if self.table in _VIEW_BY_RAW_TABLE else self.column

    @property
    def suspects(self) -> str:
        """The SQL predicate that selects candidate violations of this rule."""
        allowed_sql = ", ".join(map(sql_string, self.allowed))
        predicates = {
            NOT_NULL: "IS NULL",
            UNIQUE: "IS NOT NULL",
            ACCEPTED_VALUES: f"NOT IN ({allowed_sql})",
        }
        row_filter = (
            _STAGING_VIEW_SPECS[self.table][-1]
            if self.table in _STAGING_VIEW_SPECS
            else "true"
        )
        return f"({row_filter}) AND {self.cell} {predicates[self.kind]}"


def _not_null_rules(table: str, *columns: str) -> list[Rule]:
    return [Rule(table, column, NOT_NULL) for column in columns]


RULES = (
    *_not_null_rules("raw_indicators", "source", "series_code", "period_date"),
    *_not_null_rules("raw_remittances", "source", "period_date", "country_destination"),
    *_not_null_rules(
        "stg_economic_indicators",
        "series_code",
        "period_date",
        "value",
        "indicator_type",
        "country_code",
    ),
    Rule("stg_economic_indicators", "indicator_type", ACCEPTED_VALUES, INDICATOR_TYPES),
    *_not_null_rules(
        "stg_ofw_remittances", "source", "period_date", "country_destination"
    ),
    *_not_null_rules("gdp_trend", "period_year", "gdp_usd_bn"),
    Rule("gdp_trend", "period_year", UNIQUE),
    *_not_null_rules("cpi_trend", "period_date", "period_year"),
    Rule("cpi_trend", "period_date", UNIQUE),
    *_not_null_rules("remittance_trend", "period_year", "remittance_usd"),
    Rule("remittance_trend", "period_year", UNIQUE),
    *_not_null_rules("economic_dashboard", "period_year"),
    Rule("economic_dashboard", "period_year", UNIQUE),
)


def quality_report(tables: Tables, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Evaluate the rules and return one row per rule.

    Depending on the rule, ``failures`` counts null rows, duplicate keys or distinct invalid values.
    """
    rule_numbers_df = tables.raw_indicators.sparkSession.range(
        0, len(rules), 1, 1
    ).toDF("rule_no")
    failures_expr = f"""CASE rule WHEN '{NOT_NULL}' THEN bad_rows
                             WHEN '{UNIQUE}' THEN bad_keys
                             ELSE bad_values END AS failures"""
    counts_df = (
        union_all([_count_violations(tables, rules), rule_numbers_df])
        .groupBy("rule_no")
        .agg(
            expr("coalesce(sum(failing_rows), 0) AS bad_rows"),
            expr("count(failing_rows) AS bad_keys"),
            expr("count(DISTINCT cell) AS bad_values"),
        )
    )
    return _with_rule_key_columns(counts_df, rules).selectExpr(
        *RULE_KEY, failures_expr, "failures = 0 AS passed"
    )


def quality_failures(tables: Tables, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Count failing rows per failed rule, area and year."""
    counts_df = (
        _count_violations(tables, rules)
        .groupBy("rule_no", "area_id", "period_year")
        .agg(expr("sum(failing_rows) AS failing_rows"))
    )
    return _with_rule_key_columns(counts_df, rules).select(
        *RULE_KEY, "area_id", "period_year", "failing_rows"
    )


def _count_violations(tables: Tables, rules: Sequence[Rule]) -> DataFrame:
    """Count failing rows by rule, area, year and value.

    Each table is scanned once, a raw table shares its scan with its staging view, and all rules
    share one shuffle. A duplicate value is reported under the earliest year in which it appears.
    """
    rules_by_table: dict[str, dict[int, Rule]] = {}
    for rule_no, rule in enumerate(rules):
        rules_by_table.setdefault(_VIEW_BY_RAW_TABLE.get(rule.table, rule.table), {})[
            rule_no
        ] = rule
    is_unique_rule = col("rule_no").isin(
        [i for i, rule in enumerate(rules) if rule.kind == UNIQUE]
    )
    return (
        union_all(
            _find_candidate_violations(_scan(tables, name), table_rules)
            for name, table_rules in rules_by_table.items()
        )
        .groupBy(
            "rule_no", "area_id", "cell", when(~is_unique_rule, col("period_year"))
        )
        .agg(expr("min(period_year) AS period_year"), expr("count(*) AS failing_rows"))
        .filter(~is_unique_rule | expr("failing_rows > 1"))
        .select("rule_no", "area_id", "period_year", "cell", "failing_rows")
    )


def _scan(tables: Tables, table_name: str) -> DataFrame:
    if table_name not in _STAGING_VIEW_SPECS:
        return tables[table_name]
    raw_table, stage_fn, _ = _STAGING_VIEW_SPECS[table_name]
    return stage_fn(
        tables[raw_table].selectExpr("*", "struct(*) AS raw"), wanted="true"
    )


def _find_candidate_violations(df: DataFrame, rules: Mapping[int, Rule]) -> DataFrame:
    """Return one row per rule and failing value. Uniqueness rules emit every non-null value."""
    year_expr = (
        "period_year"
        if "period_year" in df.columns
        else "year(period_date) AS period_year"
    )
    candidates_sql = ", ".join(
        f"IF({rule.suspects}, struct({rule_no} AS rule_no, string({rule.cell}) AS cell), NULL)"
        for rule_no, rule in rules.items()
    )
    return (
        df.filter(" OR ".join(rule.suspects for rule in rules.values()))
        .selectExpr("area_id", year_expr, f"inline(array({candidates_sql}))")
        .filter("rule_no IS NOT NULL")
    )


def _with_rule_key_columns(counts_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    rule_keys_sql = ", ".join(
        f"array('{rule.table}', '{rule.column}', '{rule.kind}')" for rule in rules
    )
    return counts_df.selectExpr(
        "*",
        f"array({rule_keys_sql})[rule_no] AS names",
        *(f"names[{i}] AS {name}" for i, name in enumerate(RULE_KEY)),
    )
