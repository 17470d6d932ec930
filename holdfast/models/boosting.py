"""Gradient-boosted trees, used as a challenger model to show what the linear baseline misses."""

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from holdfast.config import TRAINING_PARTITIONS, SEED
from holdfast.models.churn import RECENCY_COLUMN
from holdfast.models.preprocessing import Vocabulary
from holdfast.operators.sampling import (
    compute_balanced_weights,
    lookup_by_label,
    repartition_deterministically,
    count_labels,
)
from holdfast.sources.schemas import LABEL, NUMERIC_FEATURES

# Trees split on thresholds, so the "never viewed" sentinel only has to exceed every real recency.
_NEVER_VIEWED_SENTINEL = 10**7


def with_boosted_probability(
    cohort: DataFrame,
    train_filter: Column,
    output_col: str,
    trees: int = 15,
    max_depth: int = 3,
    seed: int = SEED,
    partitions: int = TRAINING_PARTITIONS,
) -> DataFrame:
    """Fit on the rows matching ``train_filter`` and score all rows.

    Scores are null if the training rows do not contain both classes. Class weights are balanced as
    in the baseline, so the two models' probabilities are comparable.
    """
    label_counts = count_labels(cohort.where(train_filter))
    if len(label_counts) < 2:
        return cohort.withColumn(output_col, lit(None).cast("double"))
    numeric_cols = [
        "_recency" if name == RECENCY_COLUMN else name for name in NUMERIC_FEATURES
    ]
    prepared = cohort.withColumns(
        {
            "_recency": coalesce(RECENCY_COLUMN, lit(_NEVER_VIEWED_SENTINEL)),
            "_weight": lookup_by_label(compute_balanced_weights(label_counts)),
        }
    )
    vectors = Vocabulary.learn(cohort.where(train_filter)).with_vector(
        prepared, numeric_cols
    )
    model = GBTClassifier(
        labelCol=LABEL,
        weightCol="_weight",
        maxIter=trees,
        maxDepth=max_depth,
        stepSize=0.2,
        minWeightFractionPerNode=0.01,
        seed=seed,
    ).fit(repartition_deterministically(vectors.where(train_filter), partitions))
    probability = vector_to_array(col("probability"))[1]
    return model.transform(vectors).select(
        *cohort.columns, probability.alias(output_col)
    )
