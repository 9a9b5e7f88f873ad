"""Shared binary classifier: L2-regularized logistic regression on hashed features.

Feature hashing bounds the model size regardless of cardinality, and tolerates null and unseen categorical values:
they add nothing to the score. Regularization shrinks the weights of rare values towards zero, so they have little
effect without enough supporting data.
"""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, log1p

from tallyhouse.models.saving import save_model
from tallyhouse.operators.frames import summarise, union_all
from tallyhouse.storage.scratch import materialize

_NUM_HASHED_FEATURES = 1 << 12


def fit_risk_model(
    examples: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    regularization: float,
) -> PipelineModel:
    """Fit a classifier for the boolean ``label_col``. String features are categorical; keep numeric ones near unit scale.

    Duplicate examples are merged into one weighted row, so with coarse features the optimizer iterates over a
    small table. ``regularization`` is the inverse of the prior variance of the coefficients, and does not need
    to change with the dataset size.
    """
    # Add one featureless example per class so that fitting also works on single-class or empty data.
    pseudo_examples = examples.sparkSession.range(2, numPartitions=1).select(
        col("id").cast("double").alias("label")
    )
    labelled = union_all(
        examples.select(*feature_cols, col(label_col).cast("double").alias("label")),
        pseudo_examples,
    )
    weighted = materialize(
        summarise(labelled, [*feature_cols, "label"], weight=count("*"))
    )
    total_weight = weighted.agg(F.sum("weight")).first()[0]
    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=regularization / total_weight,
        standardization=False,
        maxIter=60,
        tol=1e-5,
    )
    return Pipeline(stages=[hasher, regression]).fit(weighted)


def score_risk(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``risk``, the predicted probability of the positive class."""
    return model.transform(df).select(
        *df.columns, vector_to_array(col("probability"))[1].alias("risk")
    )


def train_and_score(
    examples: DataFrame,
    is_training: Column,
    feature_cols: Sequence[str],
    label_col: str,
    regularization: float,
    output_dir: str,
) -> DataFrame:
    """Fit on the training examples, save the model, and score the remaining examples."""
    examples = materialize(examples)
    model = fit_risk_model(
        examples.filter(is_training), feature_cols, label_col, regularization
    )
    save_model(examples.sparkSession, model, output_dir)
    return score_risk(model, examples.filter(~is_training))


def log1p_feature(value: Column | str) -> Column:
    """Return ``ln(1 + x)``, treating negative and null values as zero."""
    return log1p(greatest(value, lit(0)))
