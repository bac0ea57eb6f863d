"""Train and apply models based on links and records with ground-truth labels."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    col,
    concat,
    crc32,
    lit,
    lower,
    min_by,
    regexp_extract_all,
    regexp_replace,
)

from linkaudit.errors import InputError
from linkaudit.functions.marc import RECORD_SETS
from linkaudit.functions.text import has_text
from linkaudit.operators.records import Records
from linkaudit.operators.rule_settings import RECORD_RULES
from linkaudit.operators.rules import MEETING_RULES
from linkaudit.operators.tables import union_tables
from linkaudit.operators.truth import count_support
from linkaudit.operators.validation import gather_evidence, with_records
from linkaudit.workspace import cached

_HOLDOUT_MODULUS = 5
_DISTANCE_BANDS = (0.0, 0.15, 0.35, 0.55, 0.75)
_CANDIDATE_BANDS = (1, 2, 3)
_NUM_HEADING_FEATURES = 2**14
_RIDGE_PENALTY = 1e-4


def is_held_out() -> Column:
    """Flag a deterministic 20% of sources as the holdout set for model evaluation."""
    return crc32(col("source_id").cast("binary")) % _HOLDOUT_MODULUS == 0


def label_links(links: DataFrame, claims: DataFrame) -> DataFrame:
    """Add `is_wrong`: true if none of the source's claims match the target, null if it has none."""
    with_support = count_support(links, claims).withColumn(
        "is_wrong", col("n_confirming") == 0
    )
    return with_support.drop("n_claims", "n_confirming")


def extract_link_features(
    links: DataFrame, records: Records, keys_like: DataFrame | None = None
) -> DataFrame:
    """Add `traits`, an array of binary features derived from the link's validation evidence."""
    evidence = gather_evidence(with_records(links, records, keys_like), RECORD_RULES)
    features = (feature.eqNullSafe(True) for feature in _link_features())
    return evidence.withColumn("traits", array(*features).cast("array<tinyint>"))


def _link_features() -> list[Column]:
    n_candidates = col("n_candidates").try_cast("int")
    features = [
        n_candidates.isNull(),
        *(n_candidates > threshold for threshold in _CANDIDATE_BANDS),
        col("kind").isNull(),
        col("kind") == "meeting",
        *(col(f"{rule}_ok") for rule in MEETING_RULES),
        *(col("dates_result") == result for result in ("confirmed", "conflict")),
    ]
    for distance in map(col, ("name_distance", "profession_distance")):
        features += [distance <= RECORD_RULES.limit, distance > RECORD_RULES.limit]
    # These features mean different things for persons and bodies, so they get interaction terms.
    shared_features = [
        *(col(f"{record_set}_record").isNotNull() for record_set in RECORD_SETS),
        *(col("heading_distance") > threshold for threshold in _DISTANCE_BANDS),
        col("target_term").startswith(col("source_term")),
    ]
    is_person = col("rule_set") == "person"
    return [
        *features,
        *shared_features,
        *(is_person & feature for feature in shared_features),
    ]


def count_by_features(link_features: DataFrame) -> DataFrame:
    """Count labelled links by `held_out`, `label` and `traits`.

    Training and evaluation need only these counts, and the number of groups is bounded
    regardless of the number of links.
    """
    label = col("is_wrong").cast("double").alias("label")
    return (
        link_features.dropna(subset="is_wrong")
        .groupBy("held_out", label, "traits")
        .count()
    )


def train_link_model(counts: DataFrame) -> GeneralizedLinearRegressionModel:
    """Fit a logistic regression on the feature counts, excluding the holdout set."""
    # One pseudo-observation per label keeps the fit defined when the data has only one class.
    prior = counts.sparkSession.range(2, numPartitions=1).select(
        col("id").cast("double").alias("label"),
        array_repeat(lit(0).cast("tinyint"), len(_link_features())).alias("traits"),
        lit(1).alias("count"),
    )
    training = union_tables(counts.filter(~col("held_out")), prior)
    # A single sorted partition fixes the summation order, making training deterministic.
    examples = _with_feature_vector(
        training.coalesce(1).sortWithinPartitions("traits", "label")
    )
    regression = GeneralizedLinearRegression(
        family="binomial",
        weightCol="count",
        predictionCol="p_wrong",
        regParam=_RIDGE_PENALTY,
    )
    with cached(examples):
        return regression.fit(examples)


def score_links(
    link_features: DataFrame, model: GeneralizedLinearRegressionModel
) -> DataFrame:
    """Add `p_wrong`, the predicted probability that a link is wrong given its `traits`."""
    return model.transform(_with_feature_vector(link_features)).drop("features")


def held_out_auc(counts: DataFrame, model: GeneralizedLinearRegressionModel) -> float:
    """Compute ROC AUC on the holdout set, with wrong links as the positive class."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="p_wrong", weightCol="count"
    )
    return evaluator.evaluate(score_links(counts.filter("held_out"), model))


def _with_feature_vector(link_features: DataFrame) -> DataFrame:
    return link_features.withColumn("features", array_to_vector(col("traits")))


def label_headings(decisions: DataFrame, local_records: DataFrame | None) -> DataFrame:
    """Return each source's first `heading` and the `known_kind` of its local record, if any."""
    headings = (
        decisions.filter(col("source_id").isNotNull() & has_text("source_heading"))
        .groupBy("source_id")
        .agg(min_by("source_heading", "seq").alias("heading"))
    )
    if local_records is None:
        return headings.withColumn("known_kind", lit(None).cast("string"))
    kinds = local_records.groupBy("source_id").agg(
        min_by("kind", "seq").alias("known_kind")
    )
    return headings.join(kinds, "source_id", "left")


def tokenize_heading(heading_col: str = "heading") -> Column:
    """Tokenize a heading into distinct words and word-shape bigrams, such as `A, A` or `(9 :`."""
    masked = regexp_replace(heading_col, "[0-9]", "9")
    shape = regexp_replace(masked, r"\p{Lu}[\p{L}\p{M}'-]*", "A")
    shape = regexp_replace(shape, r"[\p{L}&&[^A]][\p{L}\p{M}'-]*", "a")
    padded_shape = concat(lit("^ "), shape, lit(" $"))
    shape_bigrams = regexp_extract_all(padded_shape, lit(r"(?U)(?=(\S+\s+\S+))\S+"), 1)
    words = regexp_extract_all(lower(masked), lit(r"(?U)\w+|[^\w\s]"), 0)
    return array_distinct(concat(words, shape_bigrams))


def train_kind_model(labelled: DataFrame) -> PipelineModel:
    """Fit naive Bayes to predict `known_kind` from `heading` (count-based, so deterministic)."""
    indexer = StringIndexer(
        inputCol="known_kind", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(labelled)
    if not indexer.labels:
        raise InputError("no source with a local record to learn the kinds from")
    stages = [
        HashingTF(
            inputCol="tokens", outputCol="features", numFeatures=_NUM_HEADING_FEATURES
        ),
        NaiveBayes(smoothing=0.1, rawPredictionCol="", probabilityCol=""),
        IndexToString(
            inputCol="prediction", outputCol="predicted_kind", labels=indexer.labels
        ),
    ]
    examples = indexer.transform(labelled).withColumn("tokens", tokenize_heading())
    return Pipeline(stages=stages).fit(examples)


def predict_kinds(sources: DataFrame, model: PipelineModel) -> DataFrame:
    """Add `predicted_kind`, which depends on `heading` alone."""
    predictions = model.transform(sources.withColumn("tokens", tokenize_heading()))
    return predictions.drop("tokens", "features", "prediction")
