"""Buyer segmentation and rating prediction from comment text."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import ElementwiseProduct, HashingTF, StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, datediff, expr, lit

from tallyhouse.functions import text
from tallyhouse.operators.latest import first_row_per_key
from tallyhouse.plans.models.training import TRAINING_END
from tallyhouse.plans.trade.comments import NEW_COMMENTS, RATING_CODES
from tallyhouse.plans.users.profiles import build_buyer_profiles
from tallyhouse.sinks.tables import materialize
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.records import sql_in

NUM_SEGMENTS = 5

# All terms are hashed into this many features. Most buckets stay empty, so the smoothing pseudocount is kept small.
NUM_HASHED_TERMS = 2**17
TERM_SMOOTHING = 0.001
# A term's weight grows with its document frequency in the training set and reaches 0.5 at this count.
SHRINKAGE_PRIOR_COUNT = 10


def learn_buyer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into five k-means segments on standardized log recency, frequency and monetary value (RFM)."""
    profiles = build_buyer_profiles(Inputs(spark, data_dir))
    as_of_date = lit(profiles.selectExpr("max(last_dt)").first()[0])
    rfm = profiles.select(
        "user_id",
        datediff(as_of_date, "last_dt").alias("recency_days"),
        "order_ct",
        "order_amount",
    )
    if rfm.isEmpty():
        return rfm.withColumn("segment", lit(0))
    log_features = ", ".join(
        f"ln(1 + double(greatest({column}, 0)))" for column in rfm.columns[1:]
    )
    vectorized = rfm.withColumn(
        "point", array_to_vector(expr(f"array({log_features})"))
    )
    scaled = (
        StandardScaler(inputCol="point", outputCol="features", withMean=True)
        .fit(vectorized)
        .transform(vectorized)
    )
    model = KMeans(
        k=NUM_SEGMENTS,
        seed=1,
        tol=0.01,
        maxIter=30,
        solver="row",
        predictionCol="segment",
    ).fit(scaled)
    return model.transform(scaled).drop("point", "features")


def learn_comment_rating(
    spark: SparkSession, data_dir: str, training_end: str = TRAINING_END
) -> DataFrame:
    """Predict ratings for post-cutoff and unrated comments from text alone, using naive Bayes on words and Han bigrams."""
    inputs = Inputs(spark, data_dir)
    rating_codes = list(RATING_CODES.values())
    comments = inputs.select(
        NEW_COMMENTS.having("id", "ts").where("comment_txt != ''"),
        *"id seq millis comment_txt".split(),
        f"if({sql_in('appraise', rating_codes)}, appraise, null) as appraise_code",
    )
    comments = materialize(
        first_row_per_key(comments, ["id"], ["seq"]).selectExpr(
            "id",
            "appraise_code",
            f"appraise_code is not null and millis < {inputs.clock.millis_at(training_end)} as is_example",
            f"{text.terms('comment_txt')} as terms",
        )
    )
    training_df, scoring_df = comments.where("is_example"), comments.where(
        "not is_example"
    )
    class_labels = sorted(
        row.appraise_code
        for row in training_df.select("appraise_code").distinct().collect()
    )
    if len(class_labels) < 2:
        return scoring_df.select(
            "id",
            "appraise_code",
            lit((class_labels or rating_codes)[0]).alias("predicted_code"),
        )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="present", numFeatures=NUM_HASHED_TERMS, binary=True
    )
    training_df, scoring_df = hashing_tf.transform(training_df), hashing_tf.transform(
        scoring_df
    )
    doc_freq = (
        training_df.select(Summarizer.sum(training_df.present)).first()[0].toArray()
    )
    shrinkage = ElementwiseProduct(
        scalingVec=doc_freq / (doc_freq + SHRINKAGE_PRIOR_COUNT),
        inputCol="present",
        outputCol="features",
    )
    label = array_position(lit(class_labels), col("appraise_code")) - 1
    model = NaiveBayes(smoothing=TERM_SMOOTHING).fit(
        shrinkage.transform(training_df).withColumn("label", label)
    )
    predicted_code = lit(class_labels)[col("prediction").cast("int")].alias(
        "predicted_code"
    )
    return model.transform(shrinkage.transform(scoring_df)).select(
        "id", "appraise_code", predicted_code
    )
