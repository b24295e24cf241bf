"""Install-year imputation for assets with a random forest (Spark MLlib).

An asset is an ``asset_id``; its known install year is the most frequent
non-NULL value of its rows (ties to the smallest).  Features per asset are
its category, coordinates, mean quantity, mean cost and cleaned region;
missing numeric features are imputed with medians.  The model trains on
assets with a known year and predicts the rest, clamped to [1950, 2025].
A held-out fifth of the known assets measures mean absolute error against
the baseline of each category's median known year.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import Imputer, StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import clean_code
from ..operators.layout import TableStore
from ..sources.tables import read_table

YEAR_RANGE = (1950, 2025)
NUMERIC = ["latitude", "longitude", "mean_quantity", "mean_cost"]


def asset_features(costs: DataFrame) -> DataFrame:
    """One row per asset: features and the known install year (NULL when unknown)."""
    years = (costs.where(F.col("install_year").isNotNull()).groupBy("asset_id", "install_year")
             .agg(F.count(F.lit(1)).alias("_n"))
             .groupBy("asset_id").agg(F.min(F.struct(-F.col("_n"), F.col("install_year")))["install_year"]
                                      .alias("known_year")))
    feats = costs.groupBy("asset_id").agg(
        F.min("asset_category").alias("asset_category"),
        F.first("latitude", ignorenulls=True).alias("latitude"),
        F.first("longitude", ignorenulls=True).alias("longitude"),
        F.avg("quantity").alias("mean_quantity"),
        F.avg("cost_amount").alias("mean_cost"),
        F.min(clean_code("region")).alias("region"))
    return feats.join(years, "asset_id", "left")


def forest_pipeline(seed: int = 42) -> Pipeline:
    cats = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in ("asset_category", "region")]
    imputer = Imputer(inputCols=NUMERIC, outputCols=[f"{c}_f" for c in NUMERIC], strategy="median")
    assembler = VectorAssembler(inputCols=[f"{c}_f" for c in NUMERIC] + ["asset_category_ix", "region_ix"],
                                outputCol="features", handleInvalid="keep")
    forest = RandomForestRegressor(featuresCol="features", labelCol="known_year", numTrees=60, maxDepth=8,
                                   maxBins=64, seed=seed)
    return Pipeline(stages=[*cats, imputer, assembler, forest])


def _prepared(df: DataFrame) -> DataFrame:
    return df.withColumn("asset_category", F.coalesce("asset_category", F.lit("UNKNOWN"))).withColumn(
        "region", F.coalesce("region", F.lit("UNKNOWN"))).withColumn("known_year", F.col("known_year").cast("double"))


def clamp_year(c):
    return F.least(F.greatest(F.round(c), F.lit(float(YEAR_RANGE[0]))), F.lit(float(YEAR_RANGE[1]))).cast("int")


def holdout_report(features: DataFrame, seed: int = 42) -> DataFrame:
    """Held-out mean absolute error of the forest and of the per-category median baseline."""
    known = _prepared(features.where(F.col("known_year").isNotNull()))
    train, test = known.randomSplit([0.8, 0.2], seed=seed)
    model = forest_pipeline(seed).fit(train)
    pred = model.transform(test).withColumn("predicted", clamp_year("prediction"))
    medians = train.groupBy("asset_category").agg(F.percentile("known_year", 0.5).alias("_median"))
    base = test.join(medians, "asset_category", "left")
    forest_mae = pred.agg(F.avg(F.abs(F.col("predicted") - F.col("known_year"))).alias("model_mae"))
    base_mae = base.agg(F.avg(F.abs(F.col("_median") - F.col("known_year"))).alias("baseline_mae"))
    return forest_mae.unionByName(base_mae, allowMissingColumns=True).agg(
        F.max("model_mae").alias("model_mae"), F.max("baseline_mae").alias("baseline_mae"))


def impute_install_years(features: DataFrame, seed: int = 42) -> DataFrame:
    """Predicted install year of each asset without a known year."""
    known = _prepared(features.where(F.col("known_year").isNotNull()))
    unknown = _prepared(features.where(F.col("known_year").isNull()))
    model = forest_pipeline(seed).fit(known)
    return model.transform(unknown).select("asset_id", "asset_category",
                                           clamp_year("prediction").alias("predicted_install_year"))


def asset_attribute_impute(spark: SparkSession, root: str) -> DataFrame:
    store = TableStore(spark, root)
    feats = asset_features(read_table(spark, root, "asset_costs")).cache()
    store.write("impute_holdout_report", holdout_report(feats))
    out = store.write("asset_install_year_imputed", impute_install_years(feats))
    feats.unpersist()
    return out
