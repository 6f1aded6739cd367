"""Late-arrival classifier: predict from what is known at departure whether
a flown flight will arrive late, trained on earlier months and scored on
later ones.

Features are the carrier, route ends, month, weekday, departure delay and
scheduled duration; the elapsed time, arrival delay and delay causes are
never used, since they are only known after landing. Training and scoring
run as Spark ML jobs over the whole tables.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctuality.functions.predicates import flown, period
from punctuality.operators.spreading import in_bounded_parts

CATEGORICAL = ["airline", "origin", "dest"]
CYCLIC = ["month", "day_of_week"]
NUMERIC = ["departure_delay", "scheduled_time"]


def usable_flights(flights: DataFrame) -> DataFrame:
    """Flown rows with both delays known, labelled late (arrival_delay > 0)."""
    return flights.where(
        flown() & F.col("arrival_delay").isNotNull() & F.col("departure_delay").isNotNull()
    ).select(
        *CATEGORICAL,
        *CYCLIC,
        F.col("departure_delay").cast("double").alias("departure_delay"),
        F.coalesce(F.col("scheduled_time"), F.lit(0)).cast("double").alias("scheduled_time"),
        period().alias("period"),
        (F.col("arrival_delay") > 0).cast("double").alias("label"),
    )


def late_arrival_pipeline() -> Pipeline:
    # One indexer for all columns counts their values in one pass.
    indexer = StringIndexer(
        inputCols=CATEGORICAL + CYCLIC,
        outputCols=[f"{c}_index" for c in CATEGORICAL + CYCLIC],
        handleInvalid="keep",
    )
    encoder = OneHotEncoder(
        inputCols=[f"{c}_index" for c in CATEGORICAL + CYCLIC],
        outputCols=[f"{c}_vector" for c in CATEGORICAL + CYCLIC],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(
        inputCols=NUMERIC + [f"{c}_vector" for c in CATEGORICAL + CYCLIC], outputCol="features"
    )
    model = LogisticRegression(maxIter=50, regParam=0.001, standardization=True)
    return Pipeline(stages=[indexer, encoder, assembler, model])


def late_arrival_classifier(
    flights: DataFrame, last_training_period: int = 201512, first_test_period: int = 201601
) -> DataFrame:
    """Train on months up to last_training_period, score months from
    first_test_period; one row with the test size, its late flights and the
    area under the ROC curve (tied scores count half)."""
    # Training keeps a task's rows in memory and reads them in every iteration.
    usable = in_bounded_parts(usable_flights(flights))
    train = usable.where(F.col("period") <= last_training_period)
    test = usable.where(F.col("period") >= first_test_period)
    model = late_arrival_pipeline().fit(train)
    scored = model.transform(test)
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="rawPrediction", labelCol="label", metricName="areaUnderROC", numBins=0
    )
    auc = evaluator.evaluate(scored)
    counts = test.agg(
        F.count("*").cast("bigint").alias("test_rows"),
        F.count_if(F.col("label") == 1.0).cast("bigint").alias("positives"),
    )
    return counts.withColumn("auc", F.lit(float(auc)).cast("double"))
