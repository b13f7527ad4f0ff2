"""Grouping cities with like weather."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, lit, stddev_pop

from skyledger.functions.measures import finite_or_null, measured
from skyledger.operators.enrich import filter_with_city
from skyledger.runtime import materialize

_MEAN_FEATURES = {
    "mean_temperature_c": "temperature_c",
    "mean_humidity_pct": "humidity_pct",
    "mean_wind_kmh": "wind_speed_kmh",
}
_CITIES_PER_TASK = 200_000
_MIN_TASKS = 4
_NUM_INITIALIZATIONS = 4


def cluster_cities_by_climate(
    readings: DataFrame, groups: int = 6, seed: int = 1
) -> DataFrame:
    """Each city's mean temperature, humidity and wind, and its k-means `cluster_no` after scaling the three.

    The same readings give the same groups on any cluster. The seeded start depends on how rows are laid
    out, so the layout is fixed here, and the last digits of the means, which depend on the order of
    summing, are left out.
    """
    means = [
        avg(measured(source)).alias(name) for name, source in _MEAN_FEATURES.items()
    ]
    cities = materialize(
        filter_with_city(readings)
        .groupBy("city")
        .agg(*means)
        .dropna(subset=list(_MEAN_FEATURES))
    )
    values = [finite_or_null(name) for name in _MEAN_FEATURES]
    count, centres, spreads = cities.agg(
        F.count("*"), array(*map(avg, values)), array(*map(stddev_pop, values))
    ).first()
    scaled = [
        coalesce(F.round((value - centre) / spread, 7), lit(0.0))
        for value, centre, spread in zip(values, centres, spreads)
        if spread and spread > 1e-9
    ]
    if not scaled:
        return cities.withColumn("cluster_no", lit(0))
    points = cities.withColumn("features", array_to_vector(array(*scaled)))
    laid_out = points.repartition(
        max(_MIN_TASKS, count // _CITIES_PER_TASK), "city"
    ).sortWithinPartitions("city")
    # A group can end up empty, which another start usually mends.
    for start in range(seed, seed + _NUM_INITIALIZATIONS):
        model = KMeans(
            k=groups, seed=start, initSteps=3, maxIter=200, predictionCol="cluster_no"
        ).fit(laid_out)
        if sum(map(bool, model.summary.clusterSizes)) == min(groups, count):
            break
    return model.transform(points).drop("features")
