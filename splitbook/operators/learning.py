"""Learned analyses: a spending forecast, a churn-risk score and an item-text classifier.

Features are computed with DataFrame aggregates and windows; the classifier is
a Spark ML pipeline, so training is distributed and only the fitted model (a
few label x feature weights) lives on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from splitbook.functions.exact import cents, from_cents

# --- spending forecast ----------------------------------------------------------

FORECAST_TEST_MONTHS = ("2026-04", "2026-05", "2026-06")
MIN_TRAINING_MONTHS = 3
BACKTEST_MONTHS = 3


def _month_index(ym):
    return F.substring(ym, 1, 4).cast("int") * 12 + F.substring(ym, 6, 2).cast("int") - 1


def _index_to_month(idx):
    return F.format_string("%04d-%02d", F.floor(idx / 12).cast("int"), (idx % 12 + 1).cast("int"))


def _forecast_features(series: DataFrame, cutoffs: list[int]) -> DataFrame:
    """Per (cutoff, user) candidate forecasts from months strictly before the cutoff (cents).

    * ``last3``: mean of the last three months with spending;
    * ``mean6`` / ``mean12``: mean over the last 6 / 12 calendar months, months
      without spending counting as zero;
    * ``median6``: median of the last 6 calendar months, zeros included.
    """
    rows = series.select("username", "idx", "c").withColumn(
        "cutoff", F.explode(F.array(*[F.lit(c) for c in cutoffs]))
    ).filter(F.col("idx") < F.col("cutoff"))
    recent = Window.partitionBy("cutoff", "username").orderBy(F.col("idx").desc())
    ranked = rows.withColumn("__r", F.row_number().over(recent))
    age = F.col("cutoff") - F.col("idx")
    feats = ranked.groupBy("cutoff", "username").agg(
        F.count(F.lit(1)).alias("months"),
        F.avg(F.when(F.col("__r") <= 3, F.col("c"))).alias("last3"),
        (F.sum(F.when(age <= 6, F.col("c")).otherwise(0)) / 6).alias("mean6"),
        (F.sum(F.when(age <= 12, F.col("c")).otherwise(0)) / 12).alias("mean12"),
        F.array_sort(F.collect_list(F.when(age <= 6, F.col("c")))).alias("__w6"),
    )
    padded = F.concat(F.array_repeat(F.lit(0).cast("bigint"), 6 - F.size("__w6")), F.col("__w6"))
    sorted6 = F.array_sort(padded)
    return feats.withColumn("median6", (sorted6[2] + sorted6[3]) / 2).drop("__w6")


CANDIDATES = ("last3", "mean6", "mean12", "median6")


def spend_forecast(spending: DataFrame, test_months=FORECAST_TEST_MONTHS, min_months: int = MIN_TRAINING_MONTHS):
    """Forecast each payer's monthly spending for ``test_months`` from the months before.

    Four simple forecasters are back-tested on the last ``BACKTEST_MONTHS``
    training months (mean absolute error, absent months counting as zero); the
    best one, with the last-three-months mean winning ties, is refit on all
    training months. Returns ``username, year_month, forecast``.
    """
    series = spending.filter(F.col("username").isNotNull() & F.col("year_month").isNotNull()).select(
        "username", _month_index(F.col("year_month")).alias("idx"), cents(F.col("total_spending")).alias("c")
    ).filter(F.col("c").isNotNull())
    series = _materialize(series)  # read for the back-test and for the forecast
    test_idx = sorted(int(m[:4]) * 12 + int(m[5:7]) - 1 for m in test_months)
    start = test_idx[0]
    back = start - BACKTEST_MONTHS
    feats = _forecast_features(series, [back, start]).filter(F.col("months") >= min_months)

    bt = feats.filter(F.col("cutoff") == back)
    bt_months = bt.select("username", F.explode(F.sequence(F.lit(back), F.lit(start - 1))).alias("idx"), *CANDIDATES)
    actual = series.filter((F.col("idx") >= back) & (F.col("idx") < start))
    scored = bt_months.join(actual, ["username", "idx"], "left").withColumn("a", F.coalesce(F.col("c"), F.lit(0)))
    errors = scored.agg(*[F.avg(F.abs(F.col(m) - F.col("a"))).alias(m) for m in CANDIDATES]).collect()[0].asDict()
    best = "last3"
    for m in CANDIDATES:
        if errors[m] is not None and errors[best] is not None and errors[m] < errors[best]:
            best = m

    final = feats.filter(F.col("cutoff") == start)
    out = final.select("username", F.explode(F.array(*[F.lit(i) for i in test_idx])).alias("idx"), F.col(best).alias("f"))
    return out.select(
        "username",
        _index_to_month(F.col("idx")).alias("year_month"),
        from_cents(F.round(F.col("f"), 0).cast("bigint")).alias("forecast"),
    )


# --- churn risk ---------------------------------------------------------------------

#: A user is lost who does nothing for so many days; earlier dates at this distance are learned from.
CHURN_DAYS = 30
CHURN_HISTORY_DAYS = 90
CHURN_PAST_DATES = 6
CHURN_COUNTS = ("activities", "entries", "spent", "shared")


def user_days(activities: DataFrame, entries: DataFrame) -> DataFrame:
    """Both logs reduced to a row per user and day each: activities, or paid entries, cents spent and shared entries."""
    acts = activities.filter(F.col("username").isNotNull() & F.col("date").isNotNull()).groupBy("username", "date").agg(
        F.count(F.lit(1)).alias("activities")
    )
    typed = F.to_date("entry_created_at")
    paid = entries.filter(F.col("paid_by").isNotNull() & typed.isNotNull()).groupBy(
        F.col("paid_by").alias("username"), typed.alias("date")
    ).agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum(cents(F.col("price"))).alias("spent"),
        F.count_if(F.col("owed_by").contains(",")).alias("shared"),
    )
    return acts.unionByName(paid, allowMissingColumns=True)


def churn_signals(activities: DataFrame, entries: DataFrame, dates: list[dt.date]) -> DataFrame:
    """What was known on each of ``dates`` of every user active in the ``CHURN_HISTORY_DAYS`` days up to it.

    Activities, paid entries, cents spent and shared entries are summed over the last
    ``CHURN_DAYS`` days and over the days before. ``lost`` tells whether the user did
    nothing in the ``CHURN_DAYS`` days that followed.
    """
    return _signals(user_days(activities, entries), dates)


def _signals(days: DataFrame, dates: list[dt.date]) -> DataFrame:
    age = F.datediff("as_of", "date")
    near = days.withColumn("as_of", F.explode(F.array(*[F.lit(d) for d in dates]))).filter(
        age.between(-CHURN_DAYS, CHURN_HISTORY_DAYS - 1)
    )
    active = F.col("activities").isNotNull()
    spans = {"recent": age.between(0, CHURN_DAYS - 1), "prior": age >= CHURN_DAYS}
    sums = [F.coalesce(F.sum(F.when(span, F.col(c))), F.lit(0)).alias(f"{name}_{c}") for name, span in spans.items() for c in CHURN_COUNTS]
    return near.groupBy("username", "as_of").agg(
        F.min(F.when(active & (age >= 0), age)).alias("days_inactive"),
        (F.count_if(active & (age < 0)) == 0).cast("double").alias("lost"),
        *sums,
    ).filter(F.col("days_inactive").isNotNull())


def churn_model(signals: DataFrame):
    """Logistic regression of ``lost`` on the logarithms of the signals."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import SQLTransformer, VectorAssembler

    counts = ["days_inactive"] + [f"{span}_{c}" for span in ("recent", "prior") for c in CHURN_COUNTS]
    logs = ", ".join(f"ln(1 + greatest({c}, 0)) AS log_{c}" for c in counts)
    return Pipeline(
        stages=[
            SQLTransformer(statement=f"SELECT *, {logs} FROM __THIS__"),
            VectorAssembler(inputCols=[f"log_{c}" for c in counts], outputCol="features"),
            LogisticRegression(labelCol="lost", regParam=0.01),
        ]
    ).fit(signals)


def last_active_day(activities: DataFrame) -> dt.date | None:
    """The last day with at least half a usual day's activities; a few rows with later dates don't move it."""
    return _last_full_day(activities.filter(F.col("username").isNotNull() & F.col("date").isNotNull()).groupBy("date").count())


def _last_full_day(daily: DataFrame) -> dt.date | None:
    usual = daily.agg(F.median("count").alias("usual"))
    return daily.filter(F.col("count") * 2 >= usual.scalar()).agg(F.max("date")).first()[0]


def churn_risk(activities: DataFrame, entries: DataFrame) -> DataFrame:
    """Probability that a user does nothing in the ``CHURN_DAYS`` days after the log's last full one.

    It is learned from what users did after ``CHURN_PAST_DATES`` earlier dates, and given for
    users active in the last ``CHURN_HISTORY_DAYS`` days. It is NULL when the log has no such
    past to learn from. The logs are read once, to count each user's days.
    """
    from pyspark.ml.functions import vector_to_array

    days = _materialize(user_days(activities, entries))
    per_day = days.filter(F.col("activities").isNotNull()).groupBy("date").agg(F.sum("activities").alias("count"))
    last = _last_full_day(per_day) or dt.date(1970, 1, 1)  # any date will do for an empty log
    past = [last - dt.timedelta(CHURN_DAYS * k) for k in range(1, CHURN_PAST_DATES + 1)]
    now = _signals(days, [last])
    known = _materialize(_signals(days, past))
    if known.isEmpty():
        scored = now.withColumn("churn_score", F.lit(None).cast("double"))
    else:
        scored = churn_model(known).transform(now).withColumn("churn_score", vector_to_array("probability")[1])
    score = F.col("churn_score")
    return scored.select(
        "username",
        F.date_sub("as_of", F.col("days_inactive")).alias("last_active"),
        "days_inactive",
        *[f"{span}_{c}" for c in ("activities", "entries") for span in ("recent", "prior")],
        from_cents(F.col("recent_spent")).alias("recent_spending"),
        from_cents(F.col("prior_spent")).alias("prior_spending"),
        (F.col("recent_shared") + F.col("prior_shared")).alias("shared_entries"),
        "churn_score",
        F.when(score >= 0.66, "high").when(score >= 0.33, "medium").when(score >= 0, "low").alias("risk"),
    )


# --- item-text classifier -------------------------------------------------------------

HOLDOUT_BUCKETS = 10
HASHED_WORDS = 1 << 16


def is_holdout(text) -> F.Column:
    """Fixed rule on the text alone: one tenth of texts by hash."""
    return F.pmod(F.xxhash64(text), F.lit(HOLDOUT_BUCKETS)) == 0


def category_labels(votes: DataFrame, other: str = "other") -> DataFrame:
    """One label per distinct items text: its most frequent voted category (ties to the lowest name)."""
    counts = votes.filter(F.col("items").isNotNull() & (F.col("category") != other)).groupBy("items", "category").agg(
        F.count(F.lit(1)).alias("n")
    )
    best = counts.groupBy("items").agg(F.min(F.struct((-F.col("n")).alias("k"), F.col("category").alias("c"))).alias("b"))
    return best.select("items", F.col("b.c").alias("category"))


def _keyword_counts(texts: DataFrame) -> DataFrame:
    """Per text, how many of its tokens each dictionary category claims (a dense vector)."""
    from pyspark.ml.functions import array_to_vector

    from splitbook.functions import text as T

    names = sorted({c for c, _ in T.CATEGORY_KEYWORDS})
    tok = F.col("__token_categories")

    def claimed_by(name):
        return F.size(F.filter(tok, lambda c: c == F.lit(name))).cast("double")

    counts = F.array(*[claimed_by(n) for n in names])
    with_cats = texts.withColumn("__token_categories", F.transform(T.item_tokens(F.col("items")), lambda t: T.item_category(t)))
    return with_cats.withColumn("keyword_counts", array_to_vector(counts)).drop("__token_categories")


def _classifier() -> Pipeline:
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    return Pipeline(
        stages=[
            StringIndexer(inputCol="category", outputCol="label", stringOrderType="alphabetAsc", handleInvalid="keep"),
            RegexTokenizer(inputCol="items", outputCol="words", pattern=r"(?U)[^\p{L}\p{N}]+", toLowercase=True),
            HashingTF(inputCol="words", outputCol="word_features", numFeatures=HASHED_WORDS),
            VectorAssembler(inputCols=["keyword_counts", "word_features"], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", family="multinomial", maxIter=30, regParam=1e-4),
        ]
    )


def train_item_classifier(labels: DataFrame):
    """Fit the text classifier on the non-held-out labelled texts.

    Features are the per-category keyword counts of the text's tokens (the
    signal the labels come from) and hashed words, which carry the category to
    texts without any dictionary keyword.
    """
    train = _keyword_counts(labels.filter(~is_holdout(F.col("items"))))
    return _classifier().fit(_materialize(train))


def _materialize(df: DataFrame) -> DataFrame:
    """Compute rows once that are read repeatedly, such as by a fit: the session's checkpoint folder when set."""
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df


def predict_categories(model, texts: DataFrame) -> DataFrame:
    """``items, category`` for each text, with a category from the training label set."""
    indexer = model.stages[0]
    inverse = IndexToString(inputCol="prediction", outputCol="category", labels=indexer.labels)
    scored = model.transform(_keyword_counts(texts.select("items")).withColumn("category", F.lit(indexer.labels[0])))
    return inverse.transform(scored.drop("category")).select("items", "category")


def item_category_model(votes: DataFrame, fact: DataFrame) -> DataFrame:
    """Predicted category of every distinct non-NULL items text of the fact."""
    labels = _materialize(category_labels(votes))
    model = train_item_classifier(labels)
    texts = fact.filter(F.col("items").isNotNull()).select("items").distinct()
    return predict_categories(model, texts)


def holdout_accuracy(votes: DataFrame) -> float:
    """Share of held-out labelled texts whose prediction equals the label."""
    labels = _materialize(category_labels(votes))
    model = train_item_classifier(labels)
    held = _materialize(labels.filter(is_holdout(F.col("items"))))
    pred = predict_categories(model, held).withColumnRenamed("category", "predicted")
    row = held.join(pred, "items").agg(F.avg((F.col("category") == F.col("predicted")).cast("double"))).collect()[0]
    return float(row[0]) if row[0] is not None else float("nan")
