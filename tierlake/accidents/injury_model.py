"""Predict whether a road user involved in an accident is killed or hospitalised."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, floor, lit, year

from tierlake.accidents.cleaning import SEVERITIES
from tierlake.plans.lineage import materialize, write_to_temp_folder

FEATURES = (
    "person_role",
    "sex",
    "age_decade",
    "safety_gear",
    "vehicle_type",
    "role_and_vehicle",
    "impact",
    "road_type",
    "surface",
    "speed_limit",
    "light",
    "weather",
)


def score_from_year(facts: DataFrame, first_scored_year: int) -> DataFrame:
    """Score each person's ``risk`` from ``first_scored_year`` onwards, training on earlier years.

    Persons with unknown severity are excluded, and the result is empty if there is no training
    data. The model is a logistic regression on categorical features. Feature hashing avoids an
    indexing pass and handles codes that were not seen during training.
    """
    severity = col("severity")
    samples = facts.filter(severity.isin(*SEVERITIES.values())).withColumns(
        {
            "is_serious": severity.isin(
                SEVERITIES["killed"], SEVERITIES["hospitalised"]
            ),
            "is_scored": year("occurred_at") >= first_scored_year,
            "age_decade": floor(col("age") / 10),
            # Interaction feature: a lorry lowers risk for occupants but raises it for pedestrians.
            "role_and_vehicle": concat_ws("/", "person_role", "vehicle_type"),
        }
    )
    samples = materialize(
        samples.select("person_id", "is_serious", "is_scored", *FEATURES)
    )
    train_df = samples.filter(~col("is_scored")).withColumn(
        "label", col("is_serious").cast("int")
    )
    if train_df.isEmpty():
        return train_df.select("person_id", "is_serious", lit(0.0).alias("risk"))

    feature_cols = list(FEATURES)
    hasher = FeatureHasher(
        numFeatures=2**12,
        inputCols=feature_cols,
        categoricalCols=feature_cols,
        outputCol="features",
    )
    estimator = LogisticRegression(
        family="binomial", regParam=0.01, maxIter=30, tol=1e-4
    )
    # Save and reload: a newly fitted model references the session, which may not be serialisable.
    fitted_model = estimator.fit(hasher.transform(train_df))
    model_path = write_to_temp_folder(
        facts.sparkSession, "injury-model", fitted_model.save
    )
    model = LogisticRegressionModel.load(model_path)
    return model.transform(hasher.transform(samples.filter("is_scored"))).select(
        "person_id", "is_serious", vector_to_array(col("probability"))[1].alias("risk")
    )
