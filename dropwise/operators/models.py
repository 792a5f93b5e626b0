"""Customer models on the warehouse views, trained with Spark ML.

* churn risk: logistic regression on per-(customer, quarter) features that
  use only data up to the quarter's end; label = no purchase next quarter.
* behaviour segments: k-means on spend, frequency, recency and game mix.
* next-quarter revenue: a least-squares trend per (website, product type),
  fitted from five sums per group, so each group is one aggregation row.

Features are aggregations with partial combine; per-customer history uses
windows partitioned by customer over at most one row per quarter.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropwise.session import write_table

CHURN_FEATURES = ("bookings", "orders", "spend", "logins", "active_quarters", "prior_spend",
                  "days_since_last_booking", "tenure_days", "lottery_share")


def _quarter_index(ts):
    return F.year(ts) * 4 + F.quarter(ts) - 1


def _quarter_end(qi):
    year = F.floor(qi / 4).cast("int")
    month = ((qi % 4) * 3 + 1).cast("int")
    return F.add_months(F.make_date(year, month, F.lit(1)), 3)


def _label_of(qi):
    return F.concat((F.floor(qi / 4)).cast("int").cast("string"), F.lit("-Q"), ((qi % 4) + 1).cast("string"))


def customer_quarters(checkout: DataFrame, activity: DataFrame, registration: DataFrame) -> DataFrame:
    """One row per (customer, quarter) with purchases, with features.

    ``checkout`` has the product type of each line, and ``activity`` the logins ``n`` per
    customer and day.  Each is read once.
    """
    lottery = F.sum(F.when(F.col("type") == "lottery_game", F.col("total_price")).otherwise(0))
    buys = (checkout.where(F.col("booking_datetime").isNotNull())
            .withColumn("qi", _quarter_index("booking_datetime"))
            .groupBy("customer_id", "qi")
            .agg(F.count("*").alias("bookings"), F.count_distinct("order_id").alias("orders"),
                 F.coalesce(F.sum("total_price"), F.lit(0)).cast("double").alias("spend"),
                 F.coalesce(F.try_divide(lottery, F.sum("total_price")).cast("double"), F.lit(0.0)).alias("lottery_share"),
                 F.max("booking_datetime").alias("last_booking")))
    logins = (activity.where(F.col("login_date").isNotNull())
              .groupBy("customer_id", _quarter_index("login_date").alias("qi"))
              .agg(F.sum("n").alias("logins")))
    regs = (registration.where(F.col("dateofregistration").isNotNull())
            .groupBy(F.col("customer_id")).agg(F.min("dateofregistration").alias("registered")))
    w = Window.partitionBy("customer_id").orderBy("qi")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    return (buys.join(logins, ["customer_id", "qi"], "left").join(regs, "customer_id", "left")
            .withColumn("logins", F.coalesce("logins", F.lit(0)))
            .withColumn("active_quarters", F.count("*").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("prior_spend", F.coalesce(F.sum("spend").over(before), F.lit(0.0)))
            .withColumn("next_qi", F.lead("qi").over(w))
            .withColumn("q_end", _quarter_end(F.col("qi")))
            .withColumn("days_since_last_booking", F.datediff("q_end", F.to_date("last_booking")).cast("double"))
            .withColumn("tenure_days", F.greatest(F.coalesce(F.datediff("q_end", F.to_date("registered")), F.lit(0)),
                                                  F.lit(0)).cast("double")))


def churn_risk_model(features: DataFrame, train_from: str = "2018-Q1", train_to: str = "2019-Q2",
                     score: str = "2019-Q3") -> DataFrame:
    """Churn probability for customers buying in ``score``; the solver is
    deterministic, so the same data gives the same scores."""
    def qi_of(label):
        y, q = label.split("-Q")
        return int(y) * 4 + int(q) - 1

    lo, hi, target = qi_of(train_from), qi_of(train_to), qi_of(score)
    # Stored, as scaling, each step of the solver and scoring read the features.
    data = write_table(features.where((F.col("qi") >= lo) & (F.col("qi") <= max(hi, target))).select(
        "customer_id", "qi", *CHURN_FEATURES,
        F.when(F.col("next_qi") == F.col("qi") + 1, 0.0).otherwise(1.0).alias("label")), "features")
    train = data.where((F.col("qi") >= lo) & (F.col("qi") <= hi))
    assembler = VectorAssembler(inputCols=list(CHURN_FEATURES), outputCol="raw", handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01)
    model = Pipeline(stages=[assembler, scaler, lr]).fit(train)
    scored = model.transform(data.where(F.col("qi") == target))
    return scored.select("customer_id", vector_to_array("probability")[1].alias("churn_probability"))


def customer_segments(checkout_with_type: DataFrame, k: int = 4, seed: int = 42,
                      as_of: str = "2020-01-01") -> DataFrame:
    per_customer = (checkout_with_type.where(F.col("booking_datetime").isNotNull())
                    .groupBy("customer_id")
                    .agg(F.coalesce(F.sum("total_price"), F.lit(0)).cast("double").alias("spend"),
                         F.count_distinct("order_id").alias("frequency"),
                         F.datediff(F.lit(as_of).cast("date"), F.to_date(F.max("booking_datetime")))
                         .alias("recency_days"),
                         F.coalesce(F.try_divide(F.sum(F.when(F.col("type") == "lottery_game", F.col("total_price"))),
                                                 F.sum("total_price")), F.lit(0)).cast("double").alias("lottery_share")))
    prepared = (per_customer
                .withColumn("_spend", F.log1p(F.greatest(F.col("spend"), F.lit(0.0))))
                .withColumn("_freq", F.log1p(F.col("frequency").cast("double")))
                .withColumn("_rec", F.col("recency_days").cast("double")))
    # Stored, as scaling, each step of the clustering and the assignment read the customers.
    prepared = write_table(prepared, "customers")
    assembler = VectorAssembler(inputCols=["_spend", "_freq", "_rec", "lottery_share"], outputCol="raw",
                                handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    km = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment")
    model = Pipeline(stages=[assembler, scaler, km]).fit(prepared)
    return model.transform(prepared).select("customer_id", F.col("segment").cast("int"), "spend", "frequency",
                                            "recency_days", "lottery_share")


def spend_forecast_next_quarter(billing: DataFrame) -> DataFrame:
    """Least-squares trend per (website, type) over quarterly revenue."""
    quarterly = (billing.where(F.col("booking_datetime").isNotNull())
                 .groupBy("website", "type", _quarter_index("booking_datetime").alias("t"))
                 .agg(F.sum("total_price").cast("double").alias("y")))
    # The latest quarter index is one number; it is read on the driver.
    last = quarterly.agg(F.max("t")).first()[0]
    fit = quarterly.groupBy("website", "type").agg(
        F.count("*").alias("n"), F.sum("t").alias("st"), F.sum("y").alias("sy"),
        F.sum(F.col("t") * F.col("y")).alias("sty"), F.sum(F.col("t") * F.col("t")).alias("stt"))
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denom != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denom).otherwise(0.0)
    intercept = (F.col("sy") - slope * F.col("st")) / F.col("n")
    nxt = F.lit((last if last is not None else 0) + 1)
    return (fit.select("website", "type", _label_of(nxt).alias("quarter"),
                    F.greatest(intercept + slope * nxt, F.lit(0.0)).alias("forecast"),
                    F.col("n").alias("history_quarters"), F.lit("linear_trend").alias("method")))
