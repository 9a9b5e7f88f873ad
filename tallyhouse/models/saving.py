"""Model persistence. Each training run is saved as a new version under ``<output_dir>/model``."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.storage.versions import current_version_path, new_version


def save_model(
    spark: SparkSession,
    model: PipelineModel | None,
    output_dir: str,
    **tables: DataFrame,
) -> None:
    """Save a pipeline and its lookup ``tables``. Pass ``None`` for a model that consists only of tables."""
    with new_version(spark, f"{output_dir}/model") as version_dir:
        if model is not None:
            model.save(f"{version_dir}/pipeline")
        for name, table in tables.items():
            table.write.parquet(f"{version_dir}/tables/{name}")


def load_model(spark: SparkSession, output_dir: str) -> PipelineModel:
    return PipelineModel.load(
        current_version_path(spark, f"{output_dir}/model") + "/pipeline"
    )


def load_model_table(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(
        current_version_path(spark, f"{output_dir}/model") + f"/tables/{name}"
    )
