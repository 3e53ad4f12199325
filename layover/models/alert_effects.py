"""Predict an alert's effect code from its text, to impute the code for alerts published without one."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layover.functions.times import utc_date
from layover.functions.values import null_to_empty
from layover.models import evaluation
from layover.operators.frames import materialized
from layover.sinks.folders import HadoopPath

# Number of feature-hashing buckets per effect, which keeps the model size independent of the vocabulary.
TERM_BUCKETS = 1 << 14


def get_distinct_alert_texts(raw_alerts: DataFrame) -> DataFrame:
    """Return each distinct text with its ``known_effect``, marked ``held_out`` if first seen in the last three days."""
    daily_texts = materialized(
        raw_alerts.groupBy(
            *[null_to_empty(name).alias(name) for name in ("header", "description")],
            utc_date("ingestion_time").alias("day"),
        ).agg(F.min("effect").alias("effect"))
    )
    return (
        daily_texts.filter((F.col("header") != "") | (F.col("description") != ""))
        .groupBy("header", "description")
        .agg(F.min("effect").alias("known_effect"), F.min("day").alias("day"))
        .withColumn("held_out", evaluation.in_last_days(daily_texts, "day"))
        .drop("day")
    )


def _with_terms(alert_texts: DataFrame) -> DataFrame:
    """Add the case-folded unigrams and bigrams of the header and description as ``terms``, excluding numbers."""
    normalised_text = F.lower(F.upper(F.concat_ws(" ", "header", "description")))
    bigrams = F.zip_with(
        "words",
        F.slice("words", 2, F.size("words")),
        lambda word, next_word: F.concat_ws(" ", word, next_word),
    )
    tokenised = alert_texts.withColumn(
        "words", F.regexp_extract_all(normalised_text, F.lit(r"\p{L}+"), 0)
    )
    return tokenised.withColumn("terms", F.concat("words", bigrams))


def fit(labelled_texts: DataFrame, path: str) -> None:
    """Fit and save a naive Bayes classifier, which trains in a single pass. Nothing is saved for empty input."""
    if labelled_texts.isEmpty():
        return
    examples = _with_terms(labelled_texts).withColumn(
        "effect", F.col("known_effect").cast("string")
    )
    label_indexer = StringIndexer(
        inputCol="effect", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(examples)
    stages = [
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=TERM_BUCKETS,
            binary=True,
        ),
        NaiveBayes(
            modelType="complement" if len(label_indexer.labels) > 1 else "multinomial"
        ),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_effect",
            labels=label_indexer.labels,
        ),
    ]
    Pipeline(stages=stages).fit(label_indexer.transform(examples)).save(
        f"{path}/classifier"
    )


def predict(alert_texts: DataFrame, path: str) -> DataFrame:
    """Add ``predicted_effect`` to rows with a ``header`` and a ``description``. It is null if no model was saved."""
    if not (HadoopPath(alert_texts.sparkSession, path) / "classifier").exists():
        return alert_texts.withColumn("predicted_effect", F.lit(None).cast("long"))
    predictions = PipelineModel.load(f"{path}/classifier").transform(
        _with_terms(alert_texts)
    )
    return predictions.select(
        *alert_texts.columns, F.col("predicted_effect").cast("long")
    )


def train(raw_alerts: DataFrame, path: str) -> DataFrame:
    """Train on the earlier labelled texts, and return predictions for the held-out and unlabelled ones."""
    alert_texts = materialized(get_distinct_alert_texts(raw_alerts))
    is_training_row = ~F.col("held_out") & F.isnotnull("known_effect")
    fit(alert_texts.filter(is_training_row), path)
    predictions = materialized(predict(alert_texts.filter(~is_training_row), path))
    is_correct = (F.col("predicted_effect") == F.col("known_effect")).cast("int")
    metrics = predictions.agg(
        F.count("known_effect").alias("test_texts"), F.avg(is_correct).alias("accuracy")
    )
    evaluation.report(raw_alerts.sparkSession, path, metrics.first().asDict())
    return predictions
