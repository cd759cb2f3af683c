"""Identify a post's language from character n-grams, which also works for languages without a stop word list."""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    avg,
    col,
    concat,
    count,
    explode_outer,
    lit,
    regexp_extract_all,
    when,
)

from groundswell.functions.text import language_code, tokenize
from groundswell.models.quality import write_quality_report
from groundswell.plans.reuse import cached, materialize_and_measure

# Unigrams distinguish scripts, and trigrams distinguish languages that share a script.
NGRAM_LENGTHS = (1, 3)


def classify_languages(
    posts: DataFrame, train_before: datetime, model_dir: str
) -> DataFrame:
    """Train on labelled posts created before ``train_before``, and predict the language of all other posts.

    The model and its accuracy on held-out labelled posts are saved to ``model_dir``, which must be a new directory.
    """
    is_training = col("label").isNotNull() & (col("created_at") < train_before)
    with cached(
        posts.select(
            "uri", "text", "created_at", language_code("language").alias("label")
        )
    ) as examples:
        model = train_language_model(examples.filter(is_training))
        test_df = examples.filter(~is_training)
        if model is None:
            scored_df = test_df.withColumn(
                "predicted_language", lit(None).cast("string")
            )
        else:
            model.save(f"{model_dir}/model")
            scored_df = predict_languages(
                test_df, PipelineModel.load(f"{model_dir}/model")
            )
        predictions, metrics = materialize_and_measure(
            scored_df.select("uri", "label", "predicted_language"),
            held_out=count("label"),
            accuracy=avg((col("label") == col("predicted_language")).cast("double")),
        )
    write_quality_report(posts.sparkSession, model_dir, metrics)
    return predictions


def train_language_model(
    examples: DataFrame, num_features: int = 2**16
) -> PipelineModel | None:
    """Train naive Bayes on hashed character n-grams of ``text`` to predict a two-letter ``label``.

    Returns None if there are no examples. Training is count-based, so it is deterministic and tolerates some
    label noise. Words are aggregated first, so n-grams are extracted once per word and label, not per post.
    """
    labels = sorted(label for (label,) in examples.select("label").distinct().collect())
    if not labels:
        return None
    word_counts = (
        examples.select(
            "label", explode_outer(array_distinct(tokenize("text"))).alias("word")
        )
        .groupBy("label", "word")
        .count()
        .withColumn("grams", _character_ngrams(col("word")))
    )
    stages = [
        HashingTF(inputCol="grams", outputCol="features", numFeatures=num_features),
        NaiveBayes(labelCol="label_index", weightCol="count", smoothing=0.01),
        IndexToString(
            inputCol="prediction", outputCol="predicted_language", labels=labels
        ),
    ]
    return Pipeline(stages=stages).fit(
        StringIndexerModel.from_labels(labels, "label", "label_index").transform(
            word_counts
        )
    )


def predict_languages(posts: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``predicted_language`` based on text alone. Empty text gets the language with the most training words."""
    tokenized_df = posts.withColumn(
        "_words", array_join(array_distinct(tokenize("text")), " ")
    )
    scored_df = model.transform(
        tokenized_df.withColumn("grams", _character_ngrams(col("_words")))
    )
    return scored_df.select(*posts.columns, "predicted_language")


def _character_ngrams(words: Column) -> Column:
    padded = when(words != "", concat(lit(" "), words, lit(" "))).otherwise("")
    return concat(
        *(
            regexp_extract_all(padded, lit(f"(?=(.{{{length}}}))"), 1)
            for length in NGRAM_LENGTHS
        )
    )
