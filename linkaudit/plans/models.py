"""Jobs that train a model, save it, and apply it to every row."""

from pyspark.ml import PipelineModel
from pyspark.ml.regression import GeneralizedLinearRegressionModel
from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from linkaudit.errors import InputError
from linkaudit.functions.decisions import is_auto_match
from linkaudit.operators import models
from linkaudit.operators.rule_settings import RECORD_RULES
from linkaudit.operators.skew import repartition_if_small
from linkaudit.plans.providers import load_claims
from linkaudit.plans.publishing import job_folder, log, publishing
from linkaudit.plans.validation import load_records
from linkaudit.sinks.editions import latest_edition
from linkaudit.sources.catalog import InputCatalog, InputsOrFolder
from linkaudit.workspace import materialize

LINK_MODEL = "link-error-model"
KIND_MODEL = "record-kind-model"


def link_error_model(
    spark: SparkSession,
    inputs: InputsOrFolder,
    output: str | None = None,
    *,
    train: bool = True,
) -> DataFrame:
    """Predict the error probability `p_wrong` for every automatic link.

    The agency's sure links are used only as labels, so links that no provider covers are scored
    the same way. If `train` is false, the model saved under `output` is used and the agency's
    links are optional. AUC is logged on a 20% holdout of the sources.
    """
    tables = InputCatalog(spark, inputs)
    links = (
        tables["decisions"]
        .filter(is_auto_match())
        .dropna(subset=["source_id", "target_id"])
    )
    links = repartition_if_small(links).select(
        "seq",
        "source_id",
        "target_id",
        "n_candidates",
        "source_heading",
        "target_heading",
    )
    if train or "agency_links" in tables:
        labelled = models.label_links(links, load_claims(tables, ["agency"]))
    else:
        labelled = links.withColumn("is_wrong", lit(None).cast("boolean"))
    features = models.extract_link_features(
        labelled, load_records(tables, RECORD_RULES), links
    )
    dataset = features.select(
        "seq", "is_wrong", models.is_held_out().alias("held_out"), "traits"
    )
    dataset = materialize(dataset, "link-traits")
    counts = materialize(models.count_by_features(dataset), "trait-counts")
    if train:
        model = models.train_link_model(counts)
        _save_model(spark, model, output, LINK_MODEL)
    else:
        model = GeneralizedLinearRegressionModel.load(
            _saved_model_path(spark, output, LINK_MODEL)
        )
    log.info(
        "area under the ROC curve on held-out links: %.3f",
        models.held_out_auc(counts, model),
    )
    return models.score_links(dataset, model).drop("traits")


def record_kind_model(
    spark: SparkSession,
    inputs: InputsOrFolder,
    output: str | None = None,
    *,
    train: bool = True,
) -> DataFrame:
    """Classify sources as persons, corporate bodies or meetings using only their heading.

    Sources without a local record can then get the right validation rules. If `train` is false,
    the model saved under `output` is used and the local records are optional. Accuracy is logged
    on a 20% holdout of the sources.
    """
    tables = InputCatalog(spark, inputs)
    local_records = (
        tables["local_records"] if train or "local_records" in tables else None
    )
    sources = models.label_headings(tables["decisions"], local_records)
    dataset = materialize(
        sources.withColumn("held_out", models.is_held_out()), "headings"
    )
    if dataset.isEmpty():
        return dataset.withColumn("predicted_kind", col("known_kind"))
    dataset = repartition_if_small(dataset, "source_id")
    if train:
        model = models.train_kind_model(
            dataset.filter(~col("held_out")).dropna(subset="known_kind")
        )
        _save_model(spark, model, output, KIND_MODEL)
    else:
        model = PipelineModel.load(_saved_model_path(spark, output, KIND_MODEL))
    predictions = models.predict_kinds(dataset, model)
    is_correct = col("predicted_kind") == col("known_kind")
    accuracy = (
        predictions.filter("held_out")
        .agg(count_if(is_correct), count(is_correct))
        .first()
    )
    log.info("%d of %d held-out sources get their known kind", *accuracy)
    return predictions


def _save_model(
    spark: SparkSession, model: MLWritable, output: str | None, name: str
) -> None:
    with publishing(spark, output, name) as edition:
        model.save(f"{edition}/model")


def _saved_model_path(spark: SparkSession, output: str | None, name: str) -> str:
    edition = latest_edition(spark, job_folder(spark, output, name))
    if edition is None:
        raise InputError(f"no saved {name} under {output}; train one first")
    return f"{edition}/model"
