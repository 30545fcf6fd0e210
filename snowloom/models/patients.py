"""Predict patient lapse risk and segment patients by care utilization."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    lit,
    log1p,
    make_date,
    sequence,
    when,
)

from snowloom.functions.times import utc_date
from snowloom.models.linear import round_to_multiple, with_prediction
from snowloom.sources.scratch import materialize

# Maps each care utilization measure to the column whose distinct values it counts.
CARE_MEASURES = {
    "visits": "visit_id",
    "diagnoses": "primary_diagnosis_code",
    "prescriptions": "prescription_id",
    "lab_orders": "lab_order_id",
}


def predict_lapse_risk(
    flat_df: DataFrame, year: int, training_years: int = 2
) -> DataFrame:
    """Return the lapse flag (no visits in ``year``) and predicted probability for patients seen before ``year``.

    Features are computed per patient as of January 1 of each year, using only earlier visits. The model
    is trained on the ``training_years`` years before ``year`` and scores the snapshot at the start of
    ``year``. More training years add examples, but those examples have shorter visit histories.
    """
    snapshot_date = make_date("year", lit(1), lit(1))
    days_ago = when(col("day") < snapshot_date, datediff(snapshot_date, "day"))
    features = {
        "days_since_last_visit": F.min(days_ago),
        "days_since_first_visit": F.max(days_ago),
        "visit_days": count(days_ago),
        "visit_days_last_year": count_if(days_ago <= 365),
    }
    snapshots_df = materialize(
        flat_df.where("patient_id IS NOT NULL")
        .select("patient_id", utc_date("visit_date").alias("day"))
        .distinct()
        .withColumn("year", explode(sequence(lit(year - training_years), lit(year))))
        .groupBy("patient_id", "year")
        .agg(
            (count_if(F.year("day") == col("year")) == 0).alias("lapsed"),
            *(
                round_to_multiple(log1p(feature)).alias(name)
                for name, feature in features.items()
            ),
        )
        .where("days_since_last_visit IS NOT NULL")
    )
    train_df = snapshots_df.where(col("year") < year)
    scoring_df = snapshots_df.where(col("year") == year)
    predictions_df = with_prediction(
        train_df, scoring_df, "lapsed", "binomial", numbers=list(features)
    )
    return predictions_df.selectExpr(
        "patient_id", "lapsed", "prediction AS lapse_probability"
    )


def cluster_patients_by_care(flat_df: DataFrame, segments: int) -> DataFrame:
    """Return each patient's ``CARE_MEASURES`` and ``segment``, numbered from 1 by ascending care utilization.

    k-means is fitted on the distinct vectors of log-transformed counts, weighted by number of patients.
    """
    patients_df = materialize(
        flat_df.where("patient_id IS NOT NULL")
        .groupBy("patient_id")
        .agg(
            *(
                count_distinct(column).alias(name)
                for name, column in CARE_MEASURES.items()
            )
        )
    )
    feature_vector = array_to_vector(array(*map(log1p, CARE_MEASURES)))
    weighted_df = materialize(patients_df.groupBy(*CARE_MEASURES).count()).withColumn(
        "features", feature_vector
    )
    if weighted_df.isEmpty():
        return patients_df.withColumn("segment", lit(1))
    model = KMeans(k=segments, weightCol="count", seed=0, tol=0.01, maxIter=50).fit(
        weighted_df
    )
    utilization = [center.sum() for center in model.clusterCenters()]
    clusters_by_utilization = sorted(
        range(len(utilization)), key=utilization.__getitem__
    )
    segment = array_position(lit(clusters_by_utilization), col("prediction")).cast(
        "int"
    )
    return model.transform(patients_df.withColumn("features", feature_vector)).select(
        *patients_df.columns, segment.alias("segment")
    )
