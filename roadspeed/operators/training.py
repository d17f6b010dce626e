"""One 11-class next-minute speed-class model per target monitor.

A target's model is a multinomial logistic regression without intercept or
penalty.  Targets are fitted together: each gets its own copy of the features,
zero in the rows of all others, so one ``LogisticRegression`` finds the weights
of a whole group and the number of Spark jobs hardly depends on how many targets
there are.  Without a penalty the likelihood splits by target, so the joint
optimum is every target's own.

A model is a row ``(target_id, num_features, coefficients)`` with the weights
of the 11 classes stored class-major in one array.  Scoring joins examples to
that row and takes, per example, the class whose weights times the features
is largest (the lowest class on a tie); it is pure Spark SQL, so a model read
back from storage predicts exactly what the fresh one did.
"""

from __future__ import annotations

import math
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Interaction, OneHotEncoder
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadspeed.functions.speed import NUM_CLASSES
from roadspeed.operators.split import usable
from roadspeed.session import job_folder

MAX_ITER = 100
TOLERANCE = 1e-6
THRESHOLD = 0.4
# How unlikely a better score must be by chance alone for a model to replace another.
SIGNIFICANCE = 0.05
# Targets of one fit; their weights travel to the tasks in every iteration.
FIT_TOGETHER = 200
# Groups of targets that are fitted at a time.
FIT_THREADS = 4

MODEL_SCHEMA = "target_id string, num_features int, coefficients array<double>, iterations int"


def fit_models(
    train: DataFrame, num_classes: int = NUM_CLASSES, together: int = FIT_TOGETHER
) -> DataFrame:
    """Fit one model per target from its training examples (labels 0-10).

    ``train`` has target_id, label_minute, label, features.  Returns the model
    table.  The examples are stored once, sorted by target, so the fit of each
    group of ``together`` targets reads only its own row groups.
    """
    spark = train.sparkSession
    path = os.path.join(job_folder(spark, "training_examples"), "examples")
    (
        usable(train)
        .select("target_id", "label_minute", "label", "features")
        .repartitionByRange("target_id")
        .sortWithinPartitions("target_id", "label_minute")
        .write.parquet(path)
    )
    examples = spark.read.parquet(path)
    # Targets are configuration: one short id and one small matrix each.
    lengths = examples.groupBy("target_id").agg(F.max(F.size("features"))).orderBy("target_id").collect()
    groups = [lengths[i : i + together] for i in range(0, len(lengths), together)]
    with ThreadPoolExecutor(max_workers=FIT_THREADS) as pool:
        models = [m for found in pool.map(lambda group: _fit_group(examples, group, num_classes), groups) for m in found]
    return spark.createDataFrame(models, MODEL_SCHEMA)


def _fit_group(examples: DataFrame, lengths: list, num_classes: int) -> list[tuple]:
    """The model rows of some consecutive targets, given with their numbers of features."""
    targets = [target for target, _ in lengths]
    width = max(n for _, n in lengths)
    numbers = examples.sparkSession.createDataFrame([(t, float(i)) for i, t in enumerate(targets)], "target_id string, number double")
    # The label's metadata fixes the classes, however few of them occur, and that of the speeds their number.
    classes = {"ml_attr": {"type": "nominal", "name": "label", "num_vals": num_classes}}
    slots = {"ml_attr": {"attrs": {"numeric": [{"idx": i} for i in range(width)]}, "num_attrs": width}}
    padded = F.concat("features", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("features")))
    rows = (
        examples.where(F.col("target_id").between(targets[0], targets[-1]))
        .join(F.broadcast(numbers), "target_id")
        .coalesce(1)
        .sortWithinPartitions("target_id", "label_minute")
        .select(F.col("label").cast("double").alias("label", metadata=classes), "number", array_to_vector(padded).alias("speeds", metadata=slots))
    )
    own = OneHotEncoder(inputCol="number", outputCol="target", dropLast=False)
    copies = Interaction(inputCols=["target", "speeds"], outputCol="features")
    solver = LogisticRegression(
        family="multinomial", fitIntercept=False, regParam=0.0, maxIter=MAX_ITER, tol=TOLERANCE
    )
    model = Pipeline(stages=[own, copies, solver]).fit(rows).stages[-1]
    weights, iterations = model.coefficientMatrix.toArray(), model.summary.totalIterations
    return [
        (target, n, weights[:, i * width : i * width + n].ravel().tolist(), iterations)
        for i, (target, n) in enumerate(lengths)
    ]


def coefficient_rows(models: DataFrame) -> DataFrame:
    """Long form of the model table: target_id, class, slot, coefficient."""
    return models.select(
        "target_id", "num_features", F.posexplode("coefficients").alias("i", "coefficient")
    ).select(
        "target_id",
        (F.col("i") / F.col("num_features")).cast("int").alias("class"),
        (F.col("i") % F.col("num_features")).cast("int").alias("slot"),
        "coefficient",
    )


def predict(examples: DataFrame, models: DataFrame, num_classes: int = NUM_CLASSES) -> DataFrame:
    """Add ``prediction``: the class with the highest score, lowest on a tie.

    Examples of targets without a model get no row.  The model table has one
    row per target, so the join never multiplies examples.
    """
    d = F.col("num_features")
    scores = F.transform(
        F.sequence(F.lit(0), F.lit(num_classes - 1)),
        lambda c: F.aggregate(
            F.zip_with(
                F.slice(F.col("coefficients"), c * d + 1, d),
                F.col("features"),
                lambda w, x: w * x,
            ),
            F.lit(0.0),
            lambda acc, v: acc + v,
        ),
    )
    scored = examples.join(models.select("target_id", "num_features", "coefficients"), "target_id")
    return scored.withColumn("scores", scores).withColumn(
        "prediction",
        (F.array_position(F.col("scores"), F.array_max(F.col("scores"))) - 1).cast("int"),
    ).drop("scores", "num_features", "coefficients")


def accuracy(predictions: DataFrame) -> DataFrame:
    """Per target: test examples, exact matches and their share."""
    return (
        predictions.groupBy("target_id")
        .agg(
            F.count(F.lit(1)).alias("n_test"),
            F.count_if(F.col("prediction") == F.col("label")).alias("correct"),
        )
        .withColumn("accuracy", F.col("correct") / F.col("n_test"))
    )


def gate(accuracy_col, threshold: float = THRESHOLD):
    """Accepted iff accuracy is a number strictly above the threshold.

    NaN compares greater than every number in Spark SQL, so it is excluded
    explicitly, as is null.
    """
    return F.coalesce(
        (accuracy_col > F.lit(threshold)) & ~F.isnan(accuracy_col), F.lit(False)
    )


def heads_at_least(heads, tosses):
    """Chance of at least ``heads`` heads in ``tosses`` tosses of a fair coin; 1 without tosses.

    Binomial terms follow from each other as logarithms, so long series don't underflow.
    """
    start = F.struct((tosses * -math.log(2)).alias("term"), F.lit(0.0).alias("sum"))

    def add(total, k):
        following = total["term"] + F.ln(F.greatest(tosses - k, F.lit(1)) / (k + 1))
        counted = F.when(k >= heads, F.exp(total["term"])).otherwise(0.0)
        return F.struct(following.alias("term"), (total["sum"] + counted).alias("sum"))

    return F.aggregate(F.sequence(F.lit(0).cast("bigint"), tosses), start, add, lambda total: F.least(total["sum"], F.lit(1.0)))


def compare_models(
    examples: DataFrame, registered: DataFrame, candidates: DataFrame, significance: float = SIGNIFICANCE
) -> DataFrame:
    """Whether each target's candidate forecasts the examples better than its registered model, beyond chance.

    Examples that both models get right or wrong tell nothing; among the others
    a candidate no better than the registered model would win each with a chance
    of one half.  Columns: target_id, n_test, registered_correct,
    candidate_correct, registered_only, candidate_only, p_value, promoted.
    """
    first = predict(examples, registered).withColumnRenamed("prediction", "by_registered")
    both = predict(first, candidates)
    old, new = F.col("by_registered") == F.col("label"), F.col("prediction") == F.col("label")
    counts = both.groupBy("target_id").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count_if(old).alias("registered_correct"),
        F.count_if(new).alias("candidate_correct"),
        F.count_if(old & ~new).alias("registered_only"),
        F.count_if(new & ~old).alias("candidate_only"),
    )
    chance = heads_at_least(F.col("candidate_only"), F.col("registered_only") + F.col("candidate_only"))
    return counts.withColumn("p_value", chance).withColumn("promoted", F.col("p_value") < significance)
