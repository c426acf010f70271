"""Learning operators with Spark ML: features from movie documents and title
facts, fitted and scored on the cluster."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Numeric document fields used as features (missing values become 0 plus a flag).
_NUMERIC = ["vote_average", "log_votes", "log_popularity", "release_year"]


def document_features(docs: DataFrame) -> DataFrame:
    """Feature columns of a movie document: votes and popularity (log),
    mean vote, release year, genre codes as text tokens, language."""
    year = F.substring("release_date", 1, 4)
    return docs.select(
        "*",
        F.log1p(F.coalesce(F.col("vote_count").cast("double"), F.lit(0.0))).alias("log_votes"),
        F.log1p(F.coalesce(F.col("popularity"), F.lit(0.0))).alias("log_popularity"),
        F.coalesce(F.when(year.rlike("^[0-9]{4}$"), year.cast("double")), F.lit(0.0)).alias("release_year"),
        F.coalesce(F.col("vote_average"), F.lit(0.0)).alias("vote_average_f"),
        F.transform(F.coalesce(F.col("genre_ids"), F.array().cast("array<int>")), lambda g: g.cast("string")).alias("genre_tokens"),
        F.coalesce(F.col("original_language"), F.lit("?")).alias("language"),
        F.col("vote_average").isNull().cast("double").alias("no_vote_average"),
    )


def _feature_stages() -> list:
    return [
        CountVectorizer(inputCol="genre_tokens", outputCol="genre_vec", binary=True, minDF=1.0),
        StringIndexer(inputCol="language", outputCol="language_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["language_ix"], outputCols=["language_vec"], handleInvalid="keep"),
        VectorAssembler(
            inputCols=["vote_average_f", "no_vote_average", "log_votes", "log_popularity", "release_year", "genre_vec", "language_vec"],
            outputCol="features",
        ),
    ]


def fit_rating_regression(train: DataFrame, label: str = "label", seed: int = 7):
    """Gradient-boosted trees predicting a rating from document features."""
    gbt = GBTRegressor(featuresCol="features", labelCol=label, maxIter=40, maxDepth=4, seed=seed)
    return Pipeline(stages=_feature_stages() + [gbt]).fit(train)


def fit_genre_classifier(train: DataFrame, label: str = "label"):
    """Logistic regression scoring whether a title carries a genre."""
    lr = LogisticRegression(featuresCol="features", labelCol=label, maxIter=100, regParam=0.01)
    return Pipeline(stages=_feature_stages() + [lr]).fit(train)


def positive_probability(scored: DataFrame) -> F.Column:
    return vector_to_array(scored["probability"])[1]


def segment_titles(facts: DataFrame, k: int = 6, seed: int = 11) -> DataFrame:
    """K-means segments of titles by log votes, rating, runtime and release
    year (standardised).  Titles missing any of the four are left out."""
    usable = facts.where(
        F.col("votes").isNotNull() & F.col("rating").isNotNull() & F.col("runtime").isNotNull() & F.col("year").isNotNull()
    ).withColumn("log_votes", F.log1p(F.col("votes").cast("double")))
    assembler = VectorAssembler(inputCols=["log_votes", "rating", "runtime", "year"], outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed)
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(usable)
    return model.transform(usable).select(
        "id", F.col("segment").cast("int").alias("segment"), "votes", "rating", "runtime", "year"
    )
