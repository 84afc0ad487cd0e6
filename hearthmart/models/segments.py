"""Market segmentation by list price, home size and days on market."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmart.models import is_finite_positive
from hearthmart.plans.listings import read_listings, aggregate_yearly_listings
from hearthmart.runtime.workspace import stage

FEATURE_COLUMNS = ("median_list_price", "median_square_feet", "median_DOM")


def segment_markets(markets_df: DataFrame, num_segments: int = 5) -> DataFrame:
    """Cluster ZIPs by k-means on standardized log ``FEATURE_COLUMNS``. Segments are numbered by their lowest ZIP."""
    valid_df = markets_df.filter(
        " AND ".join(map(is_finite_positive, FEATURE_COLUMNS))
    ).select("zip", *FEATURE_COLUMNS)
    stat_exprs = {
        f"{stat}_{name}": f"{stat}(ln({name}))"
        for name in FEATURE_COLUMNS
        for stat in ("avg", "stddev_pop")
    }
    staged = stage(valid_df, **stat_exprs)
    feature_exprs = [
        f"(ln({name}) - {staged.metrics[f'avg_{name}']}D) / {stddev}D"
        for name in FEATURE_COLUMNS
        if (stddev := staged.metrics[f"stddev_pop_{name}"] or 0) > 1e-12
    ]
    if not feature_exprs:
        return staged.rows.withColumn("segment", F.lit(1))
    features_df = staged.rows.withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(feature_exprs)})"))
    )
    clustered_df = (
        KMeans(k=num_segments, seed=0, maxIter=100, tol=0.005)
        .fit(features_df)
        .transform(features_df)
    )
    min_zip_by_cluster = dict(clustered_df.groupBy("prediction").min("zip").collect())
    segment_id = F.array_position(
        F.lit(sorted(min_zip_by_cluster, key=min_zip_by_cluster.get)),
        F.col("prediction"),
    )
    return clustered_df.select(
        "zip", *FEATURE_COLUMNS, segment_id.cast("int").alias("segment")
    )


def market_segments(spark: SparkSession, data_dir: str, year: int = 2022) -> DataFrame:
    """Cluster ZIPs into five market segments using one year of listings."""
    return segment_markets(
        aggregate_yearly_listings(read_listings(spark, data_dir)).filter(
            F.col("year") == year
        )
    )
