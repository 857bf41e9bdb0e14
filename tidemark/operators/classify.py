"""The classify job: parse scored records, label and clean them, build text
features and train sentiment classifiers with Spark ML.

Record validation is a chain of column predicates, so every filter reaches the
Parquet scan or at least the first whole-stage-codegen span.  The train/test
split is a hash of the record id, so it is the same however the table is
partitioned and whichever executor recomputes a lost task.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes, RandomForestClassifier
from pyspark.ml.feature import (
    IDF,
    NGram,
    HashingTF,
    StopWordsRemover,
    Tokenizer,
    Word2Vec,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import drop_long_tokens, strip_non_alnum
from tidemark.functions.thresholds import (
    NEGATIVE,
    NEUTRAL,
    POSITIVE,
    is_finite,
    parse_score,
    sentiment_bin,
    sentiment_label,
)
from tidemark.operators.term_forest import TermForest
from tidemark.settings import broadcast_if_small

SPLIT_SEED = 42
TRAIN_PERCENT = 80
MIN_COMMENT_LEN = 10
MAX_TOKEN_LEN = 15

# Model settings of the classify job.
# Word2Vec tasks, and the labelled rows that models are fitted on at most.
TRAINING_PARTITIONS = 8
MAX_TRAINING_ROWS = 2_000_000
# Spark ML holds the vectors of all words in one array of at most 2**31 numbers.
MAX_WORDS = 8_000_000
VECTOR_SIZE = 256
WINDOW_SIZE = 5
MIN_COUNT = 0
NUM_TREES = 32
MAX_DEPTH = 5
MAX_BINS = 32
MODEL_SEED = 42

HEADER_FIELDS = ("body", "gildings", "subreddit", "neg", "neu", "pos", "compound", "bin")


# ---------------------------------------------------------------- record checks


def is_eight_fields(extra: Column, bin_text: Column) -> Column:
    """A record has eight fields: no ninth field and a bin in the eighth."""
    return extra.isNull() & bin_text.isNotNull()


def is_header_copy(df: DataFrame) -> Column:
    """A repeated header line: every field holds its own column name."""
    cond = None
    for name in HEADER_FIELDS:
        c = F.col(name) == F.lit(name)
        cond = c if cond is None else cond & c
    return F.coalesce(cond, F.lit(False))


def gildings_ok(gildings: Column, compat: bool = False) -> Column:
    """The gildings field starts with '{' (first character, no trimming).

    ``compat=True`` also drops values holding a comma: a naive comma split of
    the record leaves their opening quote in front of the brace.
    """
    ok = F.coalesce(gildings.startswith("{"), F.lit(False))
    if compat:
        ok = ok & ~F.coalesce(gildings.contains(","), F.lit(False))
    return ok


def filter_well_formed(scored: DataFrame) -> DataFrame:
    """Records of exactly eight fields (header copies included)."""
    return scored.where(is_eight_fields(F.col("extra"), F.col("bin")))


def filter_gildings(scored: DataFrame, compat: bool = False) -> DataFrame:
    """Records whose gildings field starts with an opening brace."""
    return scored.where(gildings_ok(F.col("gildings"), compat))


def cleaned_comment(body: Column, max_len: int = MAX_TOKEN_LEN) -> Column:
    """Body reduced to ASCII letters, digits and spaces, long tokens removed."""
    return drop_long_tokens(strip_non_alnum(body), max_len)


def drop_reason(scored: DataFrame, compat: bool = False) -> Column:
    """First reason a scored record is not usable, or null when it is."""
    compound = parse_score(F.col("compound"))
    return (
        F.when(F.col("extra").isNotNull(), F.lit("nine_fields"))
        .when(F.col("bin").isNull(), F.lit("seven_fields"))
        .when(is_header_copy(scored), F.lit("header_copy"))
        .when(~gildings_ok(F.col("gildings"), compat), F.lit("bad_gildings"))
        .when(F.col("body").isNull(), F.lit("null_body"))
        .when(~F.coalesce(is_finite(compound), F.lit(False)), F.lit("bad_compound"))
        .otherwise(F.lit(None).cast("string"))
    )


def labelled_records(scored: DataFrame, compat: bool = False) -> DataFrame:
    """Well-formed records with their parsed compound, label and comment text.

    Nothing is filtered on label or length yet (see ``filter_trainable``).
    """
    compound = parse_score(F.col("compound"))
    return (
        scored.where(drop_reason(scored, compat).isNull())
        .select(
            "record_id",
            compound.alias("compound"),
            sentiment_label(compound).alias("label"),
            # Never null: Catalyst may evaluate the tokenizer of a later step
            # ahead of this filter, and the tokenizer rejects null input.
            once(F.coalesce(cleaned_comment(F.col("body")), F.lit(""))).alias("comment"),
        )
    )


def once(column: Column) -> Column:
    """``column`` computed once for each row, though later steps filter on it.

    Spark moves filters down to the scan, where they would compute it again, but not past an explode.
    """
    return F.explode_outer(F.array(column))


def filter_trainable(labelled: DataFrame, min_len: int = MIN_COMMENT_LEN) -> DataFrame:
    """Non-neutral rows whose cleaned comment is longer than ``min_len``."""
    return labelled.where(
        (F.col("label") != F.lit(NEUTRAL)) & (F.char_length("comment") > F.lit(min_len))
    ).select("record_id", "label", "comment")


def label_prepared_comments(prepared: DataFrame) -> DataFrame:
    """Classify job input from the prepare job's own output; ``record_id`` is the comment's id.

    Copies and versions of a comment share the id, so a split by it keeps them together.
    """
    comment = once(F.coalesce(cleaned_comment(F.col("body")), F.lit("")))
    rows = filter_gildings(prepared).select(
        F.col("comment_id").alias("record_id"), sentiment_label(F.col("compound")).alias("label"), comment.alias("comment")
    )
    return filter_trainable(rows)


def load_scored_comments(scored: DataFrame, compat: bool = False) -> DataFrame:
    """Classify job input: ``record_id, label, comment`` of usable records."""
    return filter_trainable(labelled_records(scored, compat))


def dropped_record_counts(scored: DataFrame, compat: bool = False) -> DataFrame:
    """Number of records dropped per reason, trainability included.

    One aggregate over the table; the reasons are a handful of values, so the
    partial aggregate leaves a few rows per task for the shuffle.
    """
    compound = parse_score(F.col("compound"))
    comment = cleaned_comment(F.col("body"))
    reason = F.coalesce(
        drop_reason(scored, compat),
        F.when(sentiment_label(compound) == F.lit(NEUTRAL), F.lit("neutral_label")).when(
            F.char_length(comment) <= F.lit(MIN_COMMENT_LEN), F.lit("short_comment")
        ),
    )
    return (
        scored.select(reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def score_encodings(scored: DataFrame) -> DataFrame:
    """Parsed compound with its bin and label per record."""
    compound = parse_score(F.col("compound"))
    return scored.select(
        "record_id",
        compound.alias("compound"),
        sentiment_bin(compound).alias("bin"),
        sentiment_label(compound).alias("label"),
    )


def bin_label_crosstab(scored: DataFrame) -> DataFrame:
    """Records per (bin, label) over finite compounds."""
    enc = score_encodings(scored).where(is_finite(F.col("compound")))
    return enc.groupBy("bin", "label").agg(F.count(F.lit(1)).alias("n"))


# ---------------------------------------------------------------- split


def split_bucket(record_id: Column, seed: int = SPLIT_SEED) -> Column:
    """0..99 from the first 8 hex digits of md5('<seed>:<id>')."""
    text = F.concat(F.lit(f"{seed}:"), record_id.cast("string"))
    h = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")
    return F.pmod(h, F.lit(100))


def with_split(df: DataFrame, seed: int = SPLIT_SEED, train_percent: int = TRAIN_PERCENT) -> DataFrame:
    """Add ``split`` = 'train' or 'test' from the record id hash."""
    return df.withColumn(
        "split",
        F.when(split_bucket(F.col("record_id"), seed) < F.lit(train_percent), F.lit("train")).otherwise(
            F.lit("test")
        ),
    )


def train_test_split(df: DataFrame, seed: int = SPLIT_SEED, train_percent: int = TRAIN_PERCENT):
    """(train, test) as two disjoint, complete filters of ``df``."""
    tagged = with_split(df, seed, train_percent)
    train = tagged.where(F.col("split") == "train").drop("split")
    test = tagged.where(F.col("split") == "test").drop("split")
    return train, test


def random_train_test_split(df: DataFrame, seed: int = SPLIT_SEED, weights=(0.8, 0.2)):
    """Spark's seeded ``randomSplit``; its result depends on partitioning."""
    train, test = df.randomSplit(list(weights), seed)
    return train, test


# ---------------------------------------------------------------- tokens


def tokenizer(input_col: str = "comment", output_col: str = "tokens") -> Tokenizer:
    """Lower-case and split on each white-space character."""
    return Tokenizer(inputCol=input_col, outputCol=output_col)


def stop_words_remover(input_col: str = "tokens", output_col: str = "tokens_no_stop") -> StopWordsRemover:
    """Default English stop list, compared case-insensitively."""
    return StopWordsRemover(inputCol=input_col, outputCol=output_col)


def tokenize_comments(labelled: DataFrame) -> DataFrame:
    return tokenizer().transform(labelled)


def remove_stop_words(tokens: DataFrame) -> DataFrame:
    return stop_words_remover().transform(tokens)


def comment_bigrams(tokens: DataFrame) -> DataFrame:
    return NGram(n=2, inputCol="tokens", outputCol="bigrams").transform(tokens)


def vocabulary_size_tokens(tokens: DataFrame) -> DataFrame:
    """Exact distinct non-empty tokens; one row ``n``.

    ``array_distinct`` collapses repeats inside a row before the explode, and
    the distinct count runs as a partial + final aggregate.
    """
    t = tokens.select(F.explode_outer(F.array_distinct("tokens")).alias("t")).where(
        F.col("t").isNotNull() & (F.col("t") != "")
    )
    return t.agg(F.count_distinct("t").cast("long").alias("n"))


def vocabulary_size_chars(labelled: DataFrame) -> DataFrame:
    """Exact distinct characters (code points) over all comments; one row ``n``."""
    chars = F.array_distinct(F.regexp_extract_all(F.col("comment"), F.lit("(?s)(.)"), 1))
    c = labelled.select(F.explode_outer(chars).alias("c")).where(F.col("c").isNotNull())
    return c.agg(F.count_distinct("c").cast("long").alias("n"))


def top_tokens_per_label(tokens: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent non-empty tokens per label.

    Counting per (label, token) is a partial + final aggregate.  The ranking
    window then sees one row per distinct token of a label; Spark plans it
    with a per-group limit, which keeps only k rows per label and task before
    the window's shuffle.
    """
    from pyspark.sql import Window

    counts = (
        tokens.select("label", F.explode_outer("tokens").alias("token"))
        .where(F.col("token").isNotNull() & (F.col("token") != ""))
        .groupBy("label", "token")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("label").orderBy(F.col("n").desc(), F.col("token").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= F.lit(k))
        .select("label", F.col("rank").cast("int"), "token", "n")
    )


# ---------------------------------------------------------------- features


def hashed_term_counts(no_stop: DataFrame, num_features: int) -> DataFrame:
    """Hashed term counts of ``tokens_no_stop`` at the given width."""
    tf = HashingTF(inputCol="tokens_no_stop", outputCol="features", numFeatures=max(int(num_features), 1))
    return tf.transform(no_stop)


def tfidf_weights(no_stop_train: DataFrame, max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """Per record a map token -> count * ln((N + 1) / (df + 1)), zeros left out.

    Written as joins and aggregates instead of a collected vocabulary, so the
    vocabulary never passes through the driver.  The document-frequency table
    has one row per distinct token and is broadcast only under a row bound;
    beyond it the join shuffles on token, and adaptive execution splits the
    partitions of very frequent tokens.
    """
    terms = no_stop_train.select("record_id", F.explode_outer("tokens_no_stop").alias("token")).where(
        F.col("token").isNotNull()
    )
    tf = terms.groupBy("record_id", "token").agg(F.count(F.lit(1)).alias("tf"))
    n_docs = no_stop_train.count()
    df_table = tf.groupBy("token").agg(F.count(F.lit(1)).alias("df"))
    idf = df_table.select(
        "token",
        F.log(F.lit(float(n_docs + 1)) / (F.col("df") + F.lit(1))).alias("idf"),
    )
    idf = broadcast_if_small(idf, max_broadcast_rows)
    weighted = tf.join(idf, "token").select(
        "record_id", "token", (F.col("tf") * F.col("idf")).alias("w")
    ).where(F.col("w") != 0)
    per_record = weighted.groupBy("record_id").agg(
        F.map_from_entries(F.collect_list(F.struct("token", "w"))).alias("weights")
    )
    empty = F.create_map().cast("map<string,double>")
    return (
        no_stop_train.select("record_id")
        .join(per_record, "record_id", "left")
        .select("record_id", F.coalesce(F.col("weights"), empty).alias("weights"))
    )


def training_rows(train: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """About ``max_rows`` of the train rows at most, chosen by a hash of record_id."""
    rows = train.count()
    if rows <= max_rows:
        return train
    return train.where(F.pmod(F.xxhash64("record_id"), F.lit(rows)) < max_rows)


def check_vocabulary(tokens: DataFrame, max_words: int = MAX_WORDS) -> None:
    """Refuse to learn vectors for more words than Spark ML can hold."""
    words = vocabulary_size_tokens(tokens).first()["n"]
    if words > max_words:
        raise ValueError(f"{words} distinct words, but word vectors can be learnt for {max_words} at most; drop rare words first")


def word2vec(
    input_col: str = "tokens",
    output_col: str = "features",
    vector_size: int = VECTOR_SIZE,
    window_size: int = WINDOW_SIZE,
    min_count: int = MIN_COUNT,
    num_partitions: int = TRAINING_PARTITIONS,
    seed: int = MODEL_SEED,
) -> Word2Vec:
    """Word vectors; a comment's vector is the mean of its words' vectors.

    Training runs in ``num_partitions`` tasks whose vectors are averaged after
    each pass.  The number is fixed, as the vectors depend on it: the same rows
    give the same model on every cluster.  The vocabulary and the vectors live
    on the driver by Spark ML's design; ``training_rows`` bounds them.
    """
    return Word2Vec(
        inputCol=input_col,
        outputCol=output_col,
        vectorSize=vector_size,
        windowSize=window_size,
        minCount=min_count,
        numPartitions=num_partitions,
        seed=seed,
    )


def random_forest(
    features_col: str = "features",
    label_col: str = "label",
    num_trees: int = NUM_TREES,
    max_depth: int = MAX_DEPTH,
    max_bins: int = MAX_BINS,
    seed: int = MODEL_SEED,
) -> RandomForestClassifier:
    """Random forest with Gini impurity."""
    return RandomForestClassifier(
        featuresCol=features_col,
        labelCol=label_col,
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=max_bins,
        impurity="gini",
        seed=seed,
    )


def word2vec_forest_pipeline(**w2v_args) -> Pipeline:
    """Tokenizer, stop words (kept beside the tokens), Word2Vec, random forest.

    Word2Vec reads the full token list: the stop list holds negations such as
    'not' and 'no' that carry sentiment.
    """
    return Pipeline(
        stages=[tokenizer(), stop_words_remover(), word2vec(**w2v_args), random_forest()]
    )


def tfidf_forest_pipeline(num_features: int) -> Pipeline:
    """Tokenizer, stop words, hashed counts, IDF weights, random forest over the terms that a comment has."""
    return Pipeline(
        stages=[
            tokenizer(),
            stop_words_remover(),
            HashingTF(inputCol="tokens_no_stop", outputCol="tf", numFeatures=max(int(num_features), 1)),
            IDF(inputCol="tf", outputCol="features"),
            TermForest(NUM_TREES, MAX_DEPTH, MAX_BINS, MODEL_SEED),
        ]
    )


def naive_bayes_pipeline(num_features: int) -> Pipeline:
    """Tokenizer, stop words, hashed counts, multinomial naive Bayes."""
    return Pipeline(
        stages=[
            tokenizer(),
            stop_words_remover(),
            HashingTF(
                inputCol="tokens_no_stop", outputCol="features", numFeatures=max(int(num_features), 1)
            ),
            NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=1.0),
        ]
    )


def token_vocabulary_count(labelled: DataFrame) -> int:
    """Distinct token count of the comments, used as a hashed feature width."""
    n = vocabulary_size_tokens(tokenize_comments(labelled)).first()["n"]
    return int(n or 1)


def fit_stages(pipeline: Pipeline, train: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> PipelineModel:
    """``pipeline`` fitted on ``train``: document frequencies on all rows, models on ``training_rows``."""
    sample, fitted = training_rows(train, max_rows), []
    for stage in pipeline.getStages():
        if isinstance(stage, Estimator):
            stage = stage.fit(train if isinstance(stage, IDF) else sample)
        fitted.append(stage)
        train, sample = stage.transform(train), stage.transform(sample)
    return PipelineModel(fitted)


def split_comments(labelled: DataFrame) -> DataFrame:
    """Labelled comments with their ``split``, kept because a fit scans them many times (one pass per tree level)."""
    return with_split(labelled).persist()


def fit_and_predict(pipeline: Pipeline, labelled: DataFrame):
    """Fit on the train split, predict the test split.

    Callers that read the comments for more than one fit pass them as ``split_comments`` gives them.
    """
    tagged = labelled if "split" in labelled.columns else split_comments(labelled)
    train = tagged.where(F.col("split") == "train").drop("split")
    test = tagged.where(F.col("split") == "test").drop("split")
    model = fit_stages(pipeline, train)
    predictions = model.transform(test)
    return model, predictions


# ---------------------------------------------------------------- evaluation


def prediction_accuracy(predictions: DataFrame) -> DataFrame:
    """One row: share of rows with prediction equal to label; null if empty."""
    hit = (F.col("prediction").cast("double") == F.col("label").cast("double")).cast("double")
    return predictions.agg(F.avg(hit).alias("accuracy"))


def error_percent(accuracy: Column) -> Column:
    """round half up of (1 - accuracy) * 100, as a whole number."""
    a = accuracy.cast("decimal(38,18)")
    return F.round((F.lit(1) - a) * F.lit(100), 0).cast("long")


def model_error_percent(accuracy_table: DataFrame) -> DataFrame:
    pct = error_percent(F.col("accuracy"))
    return accuracy_table.select(
        pct.alias("error_pct"),
        F.concat(F.lit("Model Error: "), pct.cast("string"), F.lit("%")).alias("message"),
    )


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """One row: rows, accuracy, error_pct and message."""
    hit = (F.col("prediction").cast("double") == F.col("label").cast("double")).cast("double")
    agg = predictions.agg(F.count(F.lit(1)).alias("rows"), F.avg(hit).alias("accuracy"))
    pct = error_percent(F.col("accuracy"))
    return agg.select(
        F.col("rows").cast("long"),
        "accuracy",
        pct.alias("error_pct"),
        F.concat(F.lit("Model Error: "), pct.cast("string"), F.lit("%")).alias("message"),
    )


def results_per_label(predictions: DataFrame, model: str) -> DataFrame:
    """One row: test rows of each label, and how many of them ``model`` predicts correctly."""
    right = F.col("prediction") == F.col("label")
    counts = predictions.agg(
        F.count_if(F.col("label") == NEGATIVE).alias("negatives"),
        F.count_if(F.col("label") == POSITIVE).alias("positives"),
        F.count_if((F.col("label") == NEGATIVE) & right).alias("negatives_right"),
        F.count_if((F.col("label") == POSITIVE) & right).alias("positives_right"),
    )
    accuracy = F.expr("try_divide(negatives_right + positives_right, negatives + positives)")
    return counts.select(F.lit(model).alias("model"), "*", accuracy.alias("accuracy"))


def majority_label(train: DataFrame) -> int:
    """The commoner label; negative on a tie."""
    counts = train.agg(F.count_if(F.col("label") == NEGATIVE), F.count_if(F.col("label") == POSITIVE)).first()
    return POSITIVE if counts[1] > counts[0] else NEGATIVE


def preview_predictions(predictions: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` test rows with the smallest record_id, text untruncated."""
    return (
        predictions.select(
            "record_id", F.col("prediction").cast("double"), F.col("label").cast("int"), "comment"
        )
        .orderBy("record_id")
        .limit(n)
    )


def save_model(model: PipelineModel, path: str) -> str:
    """Save a fitted pipeline, replacing what is at ``path``."""
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)

