"""Independent DuckDB SQL reference implementations, used to cross-check query results.

Each package stores them in its ``sql`` directory, one file per table. A statement can select from
the input tables or from any other statement by file name, and can use the macros below.
``rebuilt(cpi_trend, FROM a, FROM b)`` expands to ``cpi_trend`` with ``a`` and ``b`` as raw tables.
"""

import re
from functools import cache
from pathlib import Path

# Macros expand in order, so each can use those defined after it. DuckDB divides decimals as
# doubles, so ``ratio`` rounds its quotient using integer arithmetic.
_SQL_MACROS = {
    "percent": "CAST(ratio({0}, {1}, 4) * 100 AS DECIMAL(30,2))",
    "ratio": """CAST(CAST(sign({0}) * sign({1})
        * ((2 * billionths({0}) * (10 ** {2})::HUGEINT + billionths({1}))
           // nullif(2 * billionths({1}), 0)) AS DECIMAL(30,0))
        * (0.1 ** {2})::DECIMAL(5,4) AS DECIMAL(30,{2}))""",
    "billionths": "(abs({0})::DECIMAL(38,9) * 1000000000)::HUGEINT",
    "number": r"""CASE WHEN regexp_full_match(bare({0}), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        THEN try_cast(bare({0}) AS DECIMAL({1},{2})) END""",
    "is_numeric": r"""coalesce(regexp_full_match(lower(bare({0})),
        '[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)'), false)""",
    "bare": "replace(stripped({0}), '_', '')",
    "period": r"""try_cast(CASE
        WHEN stripped({0}) LIKE '0000%' THEN NULL
        WHEN stripped({0}) SIMILAR TO '\d\d\d\d' THEN stripped({0}) || '-01-01'
        WHEN stripped({0}) SIMILAR TO '\d\d\d\d[Qq][1-4]'
            THEN left(stripped({0}), 4) || '-' || (right(stripped({0}), 1)::INT * 3 - 2) || '-01'
        WHEN stripped({0}) SIMILAR TO '\d\d\d\d[Mm-]\d\d'
            THEN left(stripped({0}), 4) || '-' || right(stripped({0}), 2) || '-01'
        WHEN stripped({0}) SIMILAR TO '\d\d\d\d-\d\d-\d\d' THEN stripped({0}) END AS DATE)""",
    "stripped": r"""regexp_replace({0},
        '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')""",
}

_MACRO_ARGS_PATTERN = r"\(((?:[^()]|\([^()]*\))*)\)"
_REBUILT_MACRO_PATTERN = re.compile(r"\brebuilt\((\w+),\s+FROM (\w+),\s+FROM (\w+)\)")
_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+([a-z_]+)\b")


def has_statement(name: str) -> bool:
    """Return whether reference SQL exists for the named query."""
    return name in _files()


def statement(name: str) -> str:
    """Build a self-contained SELECT for the named statement, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _files()[cte_name].read_text(encoding="utf-8")
        for table in _TABLE_NAME_PATTERN.findall(sql):
            if has_statement(table) and table not in ctes:
                add_cte(table)
        ctes[cte_name] = _expand_macros(sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _expand_macros(sql: str) -> str:
    for name, template in _SQL_MACROS.items():

        def expand_call(call: re.Match[str], template: str = template) -> str:
            return template.format(
                *(argument.strip() for argument in call[1].split(","))
            )

        sql = re.sub(rf"\b{name}{_MACRO_ARGS_PATTERN}", expand_call, sql)
    return _REBUILT_MACRO_PATTERN.sub(_expand_rebuilt_macro, sql)


def _expand_rebuilt_macro(call: re.Match[str]) -> str:
    name, indicators_table, remittances_table = call.groups()
    sql = statement(name).replace("FROM raw_indicators", f"FROM {indicators_table}")
    return "(" + sql.replace("FROM raw_remittances", f"FROM {remittances_table}") + ")"


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
