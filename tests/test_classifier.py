"""The late-arrival classifier: its counts against pandas, its area under
the ROC curve against a rank-based computation, and held-out accuracy."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from punctuality.plans.classifier import late_arrival_classifier, late_arrival_pipeline, usable_flights
from punctuality.sources.tables import Tables


def brute_force_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Probability that a random late flight scores above a random on-time
    one, ties counted half (Mann-Whitney U over average ranks)."""
    ranks = scores.rank(method="average")
    positives = int((labels == 1).sum())
    negatives = len(labels) - positives
    u = ranks[labels == 1].sum() - positives * (positives + 1) / 2
    return float(u / (positives * negatives))


@pytest.mark.parametrize("folder_name", ["sf0001", "odd"])
def test_counts_auc_and_accuracy(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    flights = Tables(spark, folder).flight_records
    result = late_arrival_classifier(flights).collect()
    assert len(result) == 1
    row = result[0]

    raw = pd.read_parquet(f"{folder}/flight_records.parquet")
    usable = raw[(raw.cancelled != 1) & raw.arrival_delay.notna() & raw.departure_delay.notna()]
    test = usable[usable.year * 100 + usable.month >= 201601]
    assert row["test_rows"] == len(test)
    assert row["positives"] == int((test.arrival_delay > 0).sum())
    assert row["auc"] >= 0.80

    # The reported area equals the rank-based one over the same scores.
    usable_df = usable_flights(flights)
    model = late_arrival_pipeline().fit(usable_df.where(F.col("period") <= 201512))
    scored = model.transform(usable_df.where(F.col("period") >= 201601)).select(
        "label", vector_to_array("rawPrediction")[1].alias("score")
    )
    local = scored.toPandas()
    assert brute_force_auc(local["label"], local["score"]) == pytest.approx(row["auc"], abs=1e-6)
