"""Runnable classify jobs over the scored comment records.

Each takes a session and the folder holding the input tables.  Model jobs
persist the labelled table (it is scanned once per tree level while fitting)
and save fitted pipelines under the session's shared checkpoint folder.
"""

from __future__ import annotations

import logging
import os
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import clean_lower as clean_lower_expr
from tidemark.functions.text import strip_non_alnum as strip_expr
from tidemark.functions.thresholds import is_finite, sentiment_class as class_expr
from tidemark.operators import classify as K
from tidemark.operators import comments as C
from tidemark.operators import prepare as P
from tidemark.plans.prepare_jobs import prepare_balanced_dataset
from tidemark.settings import spread_input
from tidemark.sources import files, tables


def _scored(spark: SparkSession, base: str) -> DataFrame:
    return tables.scored_comments(spark, base)


def labelled(spark: SparkSession, base: str) -> DataFrame:
    return K.load_scored_comments(_scored(spark, base))


def split_comments(spark: SparkSession, base: str) -> DataFrame:
    """The labelled comments with their ``split``, for fits.

    Each pass of a fit takes as long as its largest part, so they are dealt out evenly.
    """
    return K.split_comments(K.load_scored_comments(spread_input(_scored(spark, base))))


def load_scored_comments(spark: SparkSession, base: str) -> DataFrame:
    return labelled(spark, base)


def dropped_scored_records(spark: SparkSession, base: str) -> DataFrame:
    return K.dropped_record_counts(_scored(spark, base))


def sentiment_bin(spark: SparkSession, base: str) -> DataFrame:
    return K.score_encodings(_scored(spark, base)).select("record_id", "compound", "bin")


def sentiment_label(spark: SparkSession, base: str) -> DataFrame:
    return K.score_encodings(_scored(spark, base)).select("record_id", "compound", "label")


def sentiment_class(spark: SparkSession, base: str) -> DataFrame:
    enc = K.score_encodings(_scored(spark, base))
    return enc.select("record_id", "compound", class_expr(F.col("compound")).alias("class"))


def bin_label_crosstab(spark: SparkSession, base: str) -> DataFrame:
    return K.bin_label_crosstab(_scored(spark, base))


def balance_bins(spark: SparkSession, base: str) -> DataFrame:
    """First m records per bin by record_id, m being the smallest bin."""
    enc = K.score_encodings(_scored(spark, base)).where(is_finite(F.col("compound")))
    kept = P.balance_first_rows(enc.select("record_id", "bin"), [F.col("record_id")], F.col("record_id"))
    return kept.select("record_id", "bin")


def _bodies(spark: SparkSession, base: str) -> DataFrame:
    return _scored(spark, base).where(F.col("body").isNotNull())


def strip_non_alnum(spark: SparkSession, base: str) -> DataFrame:
    return _bodies(spark, base).select("record_id", strip_expr(F.col("body")).alias("cleaned"))


def clean_lower(spark: SparkSession, base: str) -> DataFrame:
    return _bodies(spark, base).select("record_id", clean_lower_expr(F.col("body")).alias("cleaned"))


def drop_long_tokens(spark: SparkSession, base: str) -> DataFrame:
    return _bodies(spark, base).select("record_id", K.cleaned_comment(F.col("body")).alias("comment"))


def filter_trainable(spark: SparkSession, base: str) -> DataFrame:
    return K.filter_trainable(K.labelled_records(_scored(spark, base)))


def filter_well_formed_records(spark: SparkSession, base: str) -> DataFrame:
    return K.filter_well_formed(_scored(spark, base)).select("record_id", "bin")


def filter_gildings(spark: SparkSession, base: str) -> DataFrame:
    return K.filter_gildings(_scored(spark, base)).select("record_id", "gildings")


def tokens(spark: SparkSession, base: str) -> DataFrame:
    return K.tokenize_comments(labelled(spark, base))


def tokenize_comments(spark: SparkSession, base: str) -> DataFrame:
    return tokens(spark, base).select("record_id", "tokens")


def remove_stop_words(spark: SparkSession, base: str) -> DataFrame:
    return K.remove_stop_words(tokens(spark, base)).select("record_id", "tokens_no_stop")


def comment_bigrams(spark: SparkSession, base: str) -> DataFrame:
    return K.comment_bigrams(tokens(spark, base)).select("record_id", "bigrams")


def vocabulary_size_tokens(spark: SparkSession, base: str) -> DataFrame:
    return K.vocabulary_size_tokens(tokens(spark, base))


def vocabulary_size_chars(spark: SparkSession, base: str) -> DataFrame:
    return K.vocabulary_size_chars(labelled(spark, base))


def top_tokens_per_label(spark: SparkSession, base: str) -> DataFrame:
    return K.top_tokens_per_label(tokens(spark, base))


def train_test_split(spark: SparkSession, base: str) -> DataFrame:
    return K.with_split(labelled(spark, base)).select("record_id", "split")


def hashed_term_counts(spark: SparkSession, base: str) -> DataFrame:
    lab = labelled(spark, base)
    width = K.token_vocabulary_count(lab)
    no_stop = K.remove_stop_words(K.tokenize_comments(lab))
    return K.hashed_term_counts(no_stop, width).select("record_id", "features")


def tfidf_features(spark: SparkSession, base: str) -> DataFrame:
    train, _ = K.train_test_split(labelled(spark, base))
    no_stop = K.remove_stop_words(K.tokenize_comments(train))
    return K.tfidf_weights(no_stop)


def word2vec_features(spark: SparkSession, base: str) -> DataFrame:
    """Word vectors learnt on the whole train split, for every word in it; a vector per labelled comment."""
    lab = K.with_split(K.tokenize_comments(labelled(spark, base))).persist()
    train = lab.where(F.col("split") == "train")
    K.check_vocabulary(train)
    model = K.word2vec().fit(train)
    return model.transform(lab).select(
        "record_id", "split", vector_to_array("features").alias("features")
    )


def _predictions_out(predictions: DataFrame) -> DataFrame:
    return predictions.select(
        "record_id",
        "label",
        F.col("prediction").cast("double"),
        vector_to_array("probability").alias("probability"),
        "comment",
    )


def random_forest_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Word2Vec + 32-tree forest fitted on train; predictions for test."""
    _, predictions = K.fit_and_predict(K.word2vec_forest_pipeline(), split_comments(spark, base))
    return _predictions_out(predictions)


def tfidf_random_forest(spark: SparkSession, base: str) -> DataFrame:
    lab = split_comments(spark, base)
    pipeline = K.tfidf_forest_pipeline(K.token_vocabulary_count(lab))
    _, predictions = K.fit_and_predict(pipeline, lab)
    return _predictions_out(predictions)


def naive_bayes_classifier(spark: SparkSession, base: str) -> DataFrame:
    lab = split_comments(spark, base)
    pipeline = K.naive_bayes_pipeline(K.token_vocabulary_count(lab))
    _, predictions = K.fit_and_predict(pipeline, lab)
    return _predictions_out(predictions)


def train_and_save(spark: SparkSession, base: str):
    """Fit the classify pipeline on train, save it; (path, predictions)."""
    model, predictions = K.fit_and_predict(K.word2vec_forest_pipeline(), split_comments(spark, base))
    path = os.path.join(files.run_folder(spark, "sentiment-model"), "model")
    K.save_model(model, path)
    return path, predictions


def train_sentiment_classifier(spark: SparkSession, base: str) -> DataFrame:
    """The classify job: one report row with test accuracy and the model path."""
    path, predictions = train_and_save(spark, base)
    report = K.evaluate_predictions(predictions)
    return report.select("rows", "accuracy", "error_pct", "message", F.lit(path).alias("model_path"))


def prediction_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Share of the trained model's test predictions that are right."""
    return K.prediction_accuracy(train_and_save(spark, base)[1])


def model_error_percent(spark: SparkSession, base: str) -> DataFrame:
    return K.model_error_percent(prediction_accuracy(spark, base))


def evaluate_sentiment_model(spark: SparkSession, base: str) -> DataFrame:
    return K.evaluate_predictions(train_and_save(spark, base)[1])


def preview_predictions(spark: SparkSession, base: str) -> DataFrame:
    return K.preview_predictions(train_and_save(spark, base)[1])


def predict_with_saved_model(spark: SparkSession, base: str) -> DataFrame:
    """Train, save, reload the model and label every raw comment's cleaned text."""
    path, _ = train_and_save(spark, base)
    model = K.load_model(path)
    raw = tables.forum_comments(spark, base).where(F.col("body").isNotNull())
    cleaned = raw.select("comment_id", K.cleaned_comment(F.col("body")).alias("comment"))
    predicted = model.transform(cleaned)
    label = F.col("prediction").cast("int")
    return predicted.select(
        "comment_id",
        label.alias("label"),
        F.when(label == 0, "Negative").when(label == 1, "Positive").otherwise("Neutral").alias("class"),
    )


def train_on_forum_comments(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """From raw comments to a tested model: prepare the balanced dataset, train on it, predict its test rows.

    The model replaces what is at ``model_path``, by default a new folder.
    """
    comments = K.label_prepared_comments(spread_input(prepare_balanced_dataset(spark, base)))
    model, predictions = K.fit_and_predict(K.word2vec_forest_pipeline(), comments)
    K.save_model(model, model_path or os.path.join(files.run_folder(spark, "sentiment-model"), "model"))
    tested = files.stored(predictions.select(F.col("record_id").alias("comment_id"), "label", "comment", "prediction"), "test-predictions")
    logging.getLogger(__name__).info(K.evaluate_predictions(tested).first()["message"])
    return tested


def compare_sentiment_models(spark: SparkSession, base: str) -> DataFrame:
    """Hold-out results per label of each kind of model, beside a constant guess.

    The models are fitted side by side, as none of them keeps all cores busy.
    """
    comments = split_comments(spark, base)
    width = K.token_vocabulary_count(comments)
    pipelines = {
        "word_vector_forest": K.word2vec_forest_pipeline(),
        "tfidf_forest": K.tfidf_forest_pipeline(width),
        "naive_bayes": K.naive_bayes_pipeline(width),
    }
    train, test = (comments.where(F.col("split") == part) for part in ("train", "test"))
    majority = K.results_per_label(test.withColumn("prediction", F.lit(K.majority_label(train))), "majority")

    def tested(name: str) -> DataFrame:
        return K.results_per_label(K.fit_and_predict(pipelines[name], comments)[1], name)

    with ThreadPool(len(pipelines)) as pool:
        return reduce(DataFrame.unionByName, pool.map(inheritable_thread_target(spark)(tested), pipelines), majority)


def predicted_sentiment_over_time(spark: SparkSession, base: str) -> DataFrame:
    """Per subreddit and day, the share of comments that the trained model takes for positive."""
    model = K.load_model(train_and_save(spark, base)[0])
    raw = P.filter_min_length(P.drop_incomplete(tables.forum_comments(spark, base)))
    cleaned = raw.select("subreddit", "created_utc", F.coalesce(K.cleaned_comment(F.col("body")), F.lit("")).alias("comment"))
    return C.predicted_over_time(model.transform(cleaned))
