"""Tests for running totals (prefix sums)."""

from macroseries.llm.running_totals import with_running_total
from tests.support import collect_sorted_rows


def test_running_totals_carry_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "7")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = session.range(200).selectExpr("id", "id % 10 = 0 AS rare", "id AS amount")
    expected = [
        (row_id, sum(n for n in range(row_id) if (n % 10 == 0) == (row_id % 10 == 0)))
        for row_id in range(200)
    ]
    assert (
        collect_sorted_rows(
            with_running_total(df, ["rare"], ["id"], "amount"), "id", "before"
        )
        == expected
    )
