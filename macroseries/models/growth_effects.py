"""Two-way fixed effects model of GDP growth: an area effect plus a year effect."""

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from macroseries.plans.series import pivot_series
from macroseries.vocabulary import GDP_GROWTH
from macroseries.warehouse.scratch import write_through


def estimate_expected_growth(indicators: DataFrame) -> DataFrame:
    """Return each published growth rate with its least-squares fit as an index (prior year = 100).

    Eliminating the area effects leaves one normal equation per calendar year. Spark aggregates
    those equations over all areas in one pass, so the fit is exact and needs no iteration.
    """
    growth_by_area = write_through(
        pivot_series(indicators, ["period_year"], {"gdp_growth_pct": GDP_GROWTH})
        .groupBy("area_id")
        .agg(
            expr("collect_list(struct(period_year, gdp_growth_pct)) AS figures"),
            expr("avg(double(gdp_growth_pct)) AS mean_growth"),
        )
    )
    year_effects = _estimate_year_effects(growth_by_area)
    effect_sum_expr = (
        "aggregate(figures.period_year, 0D, (total, year) -> total + shocks[year])"
    )
    map_entries = ", ".join(
        f"{year}, {effect:.17e}D" for year, effect in year_effects.items()
    )
    return (
        growth_by_area.selectExpr(
            "*", f"CAST(map({map_entries}) AS map<int, double>) AS shocks"
        )
        .selectExpr("*", f"mean_growth - {effect_sum_expr} / size(figures) AS pace")
        .selectExpr("area_id", "pace", "shocks", "inline(figures)")
        .selectExpr(
            "area_id",
            "period_year",
            "gdp_growth_pct",
            "100 + pace + shocks[period_year] AS expected_index",
        )
    )


def _estimate_year_effects(growth_by_area: DataFrame) -> dict[int, float]:
    """Return one solution for the year effects, collecting only one row per year to the driver."""
    distinct_years = growth_by_area.selectExpr(
        "explode(figures.period_year)"
    ).distinct()
    years = sorted(year for (year,) in distinct_years.collect())
    if not years:
        return {}
    coverage_weights = expr(
        f"""transform(array({", ".join(map(str, years))}),
                      year -> IF(array_contains(covered, year), 1D / size(covered), 0D))"""
    )
    equations = sorted(
        growth_by_area.selectExpr("*", "figures.period_year AS covered")
        .withColumn("coverage", array_to_vector(coverage_weights))
        .selectExpr("coverage", "mean_growth", "inline(figures)")
        .groupBy("period_year")
        .agg(
            expr("sum(gdp_growth_pct - mean_growth) AS excess"),
            Summarizer.sum(col("coverage")).alias("overlap"),
        )
        .collect(),
        key=lambda equation: equation.period_year,
    )
    overlap = np.array([equation.overlap.toArray() for equation in equations])
    rhs = np.array([equation.excess for equation in equations])
    return dict(
        zip(
            years,
            _solve_year_equations((overlap + overlap.T) / 2, rhs).tolist(),
            strict=True,
        )
    )


def _solve_year_equations(overlap: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve the normal equations, which have one free constant per connected component of years."""
    areas_per_year = overlap.sum(axis=1)
    # Normalize so that a year with few areas is not mistaken for part of the null space.
    scale = areas_per_year**-0.5
    laplacian = (np.diag(areas_per_year) - overlap) * np.outer(scale, scale)
    eigenvalues, eigenvectors = np.linalg.eigh(laplacian)
    is_nonzero = eigenvalues > 1e-12
    basis = eigenvectors[:, is_nonzero]
    return scale * (basis @ (basis.T @ (scale * rhs) / eigenvalues[is_nonzero]))
