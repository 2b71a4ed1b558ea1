"""Clustering of areas into peer groups by income, growth, inflation and remittance dependence."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from macroseries.reports.views import REPORT_YEARS, YearRange
from macroseries.warehouse.scratch import write_through

# Each median covers only one area's years, so the exact aggregate needs little state.
FEATURES = {
    "growth": "median(gdp_growth_pct)",
    "inflation": "median(avg_inflation_pct)",
    "remittance_share": "median(remittance_pct_gdp)",
    "log_income": "ln(median(IF(gdp_per_capita_usd > 0, gdp_per_capita_usd, NULL)))",
}

_SEEDS = (1, 2, 3)


def build_area_profiles(
    dashboard: DataFrame, years: YearRange = REPORT_YEARS
) -> DataFrame:
    """Compute the median features per area, dropping areas that lack any of the four."""
    medians = (F.expr(f"{expr} AS {name}") for name, expr in FEATURES.items())
    return years.cut(dashboard).groupBy("area_id").agg(*medians).dropna()


def cluster_peer_groups(
    dashboard: DataFrame, num_clusters: int = 5, years: YearRange = REPORT_YEARS
) -> DataFrame:
    """Return the area profiles with a ``cluster_no`` from k-means on standardized features."""
    profiles = write_through(build_area_profiles(dashboard, years))
    feature_stats = profiles.selectExpr(
        *(
            f"IF(min({f}) < max({f}), array(avg({f}), stddev_pop({f})), NULL)"
            for f in FEATURES
        )
    ).first()
    non_constant_stats = {
        name: stats
        for name, stats in zip(FEATURES, feature_stats, strict=True)
        if stats
    }
    if not non_constant_stats:
        return profiles.withColumn("cluster_no", lit(0))
    scaled_cols = (
        (col(name) - mean) / stddev
        for name, (mean, stddev) in non_constant_stats.items()
    )
    features_df = profiles.withColumn("features", array_to_vector(array(*scaled_cols)))
    return (
        _fit_kmeans(features_df, num_clusters).transform(features_df).drop("features")
    )


def _fit_kmeans(features_df: DataFrame, num_clusters: int) -> KMeansModel:
    """Try each seed until no cluster is empty. Return the last model if areas are too similar."""
    for seed in _SEEDS:
        kmeans = KMeans(
            k=num_clusters, seed=seed, maxIter=50, tol=0.01, predictionCol="cluster_no"
        )
        model = kmeans.fit(features_df)
        if all(model.summary.clusterSizes):
            break
    return model
