"""Predict interaction results from transcript text, to suggest values for those a provider left blank."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizerModel, IndexToString
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    count,
    explode,
    flatten,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sha2,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from switchboard.functions.json_values import as_string, with_columns_evaluated_once
from switchboard.functions.literals import lookup
from switchboard.functions.text import null_if_empty, null_string, trim
from switchboard.session import stage
from switchboard.sources.landing import LandingZone
from switchboard.sources.transcripts import (
    MESSAGES_FIELD,
    read_interactions,
    extract_message_texts,
)
from switchboard.workspace import Workspace

# Number of hash buckets. Feature hashing bounds the model size without dropping any terms.
NUM_FEATURES = 1 << 18


def _hash_message_terms(message: Column, namespace: str = "") -> Column:
    """Tokenize a message and hash each token together with the speaker's role."""
    tokens = regexp_extract_all(
        lower(message["content"]), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    hashes = transform(
        tokens,
        lambda token: pmod(
            xxhash64(lit(namespace), message["role"], token), lit(NUM_FEATURES)
        ),
    )
    return hashes.cast("array<string>")


def build_labelled_examples(landing: LandingZone) -> DataFrame:
    """Return the ``label``, ``split`` and distinct ``terms`` of each file that has message text.

    The train/test split is keyed on trace id, so duplicate exports of an interaction cannot leak across splits.
    The end of a conversation is most predictive of its result, so the last message's tokens also get separate features.
    """
    files_df = read_interactions(
        landing, f"trace_id:variant, interaction_result:variant, {MESSAGES_FIELD}"
    )
    messages_df = with_columns_evaluated_once(
        files_df,
        spoken=F.filter(
            extract_message_texts(), lambda message: message["content"].isNotNull()
        ),
    )
    label = null_if_empty(trim(as_string(col("interaction_result"))))
    is_test = sha2(coalesce(trim(as_string(col("trace_id"))), "file_key"), 256) < "4"
    last_message_terms = _hash_message_terms(try_element_at("spoken", lit(-1)), "last")
    terms = concat(
        flatten(transform("spoken", lambda message: _hash_message_terms(message))),
        last_message_terms,
    )
    return messages_df.where("size(spoken) > 0").select(
        "file_key",
        when(label.isNull(), "unlabelled")
        .when(is_test, "test")
        .otherwise("train")
        .alias("split"),
        label.alias("label"),
        array_distinct(terms).alias("terms"),
    )


def _collect_by_frequency(df: DataFrame, column: Column) -> list[str]:
    counts = df.select(column.alias("value")).groupBy("value").count().collect()
    return [
        row.value for row in sorted(counts, key=lambda row: (-row["count"], row.value))
    ]


def train_model(train_df: DataFrame) -> PipelineModel | None:
    """Fit a naive Bayes model on staged examples, or return None if there are no examples.

    Training is deterministic regardless of partitioning, because labels and vocabulary are sorted and
    fitting only sums counts. The vocabulary is limited to observed features; otherwise empty hash buckets
    would absorb most of the smoothed probability mass on small training sets.
    """
    labels = _collect_by_frequency(train_df, col("label"))
    if not labels:
        return None
    vocabulary = _collect_by_frequency(train_df, explode("terms")) or [""]
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, inputCol="terms", outputCol="features"
    )
    label_index = lookup(
        {label: index for index, label in enumerate(labels)}, col("label"), "double"
    )
    classifier = NaiveBayes(labelCol="result_no").fit(
        vectorizer.transform(train_df.withColumn("result_no", label_index))
    )
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=labels
    )
    return PipelineModel([vectorizer, classifier, label_converter])


def predict(model: PipelineModel, examples_df: DataFrame) -> DataFrame:
    return model.transform(examples_df).select(
        "file_key", "split", "label", "predicted"
    )


def interaction_result_prediction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict each file's interaction result, and report test accuracy against a majority-class baseline.

    The model is loaded from ``model_dir`` if given; otherwise it is fit on the train split and saved under ``models/``.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    examples_df = stage(build_labelled_examples(workspace.landing))
    model = (
        PipelineModel.load(model_dir)
        if model_dir
        else train_model(examples_df.where("split = 'train'"))
    )
    if model is None:
        return examples_df.drop("terms").withColumn("predicted", null_string())
    predictions_df = stage(predict(model, examples_df))
    label = col("label")
    majority_label = model.stages[-1].getLabels()[0]
    accuracy_df = predictions_df.where("split = 'test'").agg(
        count("*").alias("test_files"),
        avg((label == col("predicted")).cast("int")).alias("accuracy"),
        avg((label == majority_label).cast("int")).alias("baseline_accuracy"),
    )
    save_actions = (
        []
        if model_dir
        else [lambda: model.save(workspace.own_path("models", "interaction_result"))]
    )
    workspace.write(*save_actions, prediction_accuracy=accuracy_df)
    return predictions_df
