"""Cluster products into market segments by price, rating, reviews and purchases."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, expr, floor, lit

from shelflake.plans.offers import PRODUCT_KEY, filter_rated_offers
from shelflake.sources.scratch import materialize

NUM_SEGMENTS = 8

FEATURES = {
    "price_level": "ln(price)",
    "rating_level": "rating",
    "review_level": "log1p(reviews)",
    "sales_level": "log1p(bought)",
}

# Products are aggregated into grid cells this many standard deviations wide before clustering.
CELL_WIDTH = 0.25
_CELL_PARTITIONS = 4


def segment_offers(
    offers: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = 0
) -> DataFrame:
    """Assign each rated offer with a purchase count to one of ``num_segments`` k-means clusters.

    K-means runs on weighted grid cells rather than individual offers, so the cost per iteration is
    independent of the number of offers. Each offer is then assigned to its nearest centre.
    """
    feature_exprs = [f"{expression} AS {name}" for name, expression in FEATURES.items()]
    points = _standardise(
        materialize(
            filter_rated_offers(offers)
            .filter("bought IS NOT NULL")
            .selectExpr(*PRODUCT_KEY, *feature_exprs)
        )
    )
    distances_sql = ", ".join(
        " + ".join(
            f"pow({name} - {float(value)!r}D, 2)"
            for name, value in zip(FEATURES, centre)
        )
        for centre in _fit_cluster_centres(points, num_segments, seed)
    )
    return points.withColumn("distances", expr(f"array({distances_sql})")).selectExpr(
        *PRODUCT_KEY, "int(array_position(distances, array_min(distances))) AS segment"
    )


def _standardise(points: DataFrame) -> DataFrame:
    # Detect constant features with min and max, since rounding error can give a nonzero stddev.
    moments = points.selectExpr(
        *(
            f"struct(avg({name}), if(min({name}) < max({name}), stddev_pop({name}), NULL))"
            for name in FEATURES
        )
    ).first()
    return points.withColumns(
        {
            name: (col(name) - mean) / stddev if stddev else lit(0.0)
            for name, (mean, stddev) in zip(FEATURES, moments)
        }
    )


def _fit_cluster_centres(
    points: DataFrame, num_segments: int, seed: int
) -> list[Sequence[float]]:
    """Fit the cluster centres and return them in ascending order of price."""
    cell = array(*(floor(col(name) / CELL_WIDTH) for name in FEATURES)).alias("cell")
    mean = array_to_vector(array(*map(avg, FEATURES)))
    cells = points.groupBy(cell).agg(mean.alias("features"), count("*").alias("offers"))
    # Seeded k-means initialisation depends on partitioning and row order, so pin both.
    cells = materialize(
        cells.repartition(_CELL_PARTITIONS, "cell").sortWithinPartitions("cell")
    )
    first_cells = cells.take(num_segments + 1)
    if len(first_cells) <= num_segments:
        return sorted(tuple(cell.features) for cell in first_cells) or [
            (0.0,) * len(FEATURES)
        ]
    model = KMeans(k=num_segments, seed=seed, weightCol="offers").fit(cells)
    return sorted(map(tuple, model.clusterCenters()))
