"""Predictive models trained and applied with Spark ML.

Both models are built from per-customer payment behaviour (counts, late
share, mean signed delay), which is a partial aggregate over payments or paid
invoices, joined to customer attributes.  Training and scoring are distributed Spark ML
stages; nothing is collected to the driver except the fitted coefficients.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import IndexToString, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arledger.functions import delayed_time, late_flag, on_time_score
from arledger.operators.invoices import latest_snapshot
from arledger.session import fresh_dir

SEED = 7


def _fit(pipeline: Pipeline, train: DataFrame) -> PipelineModel:
    """Fit a pipeline that ends in a logistic regression, so that tasks can apply it in any session.

    A regression fresh from training holds its training summary and thereby the Spark session,
    which can't be sent to tasks once some job in it has observed a metric.  One that was stored
    and read again has no summary.
    """
    *steps, regression = pipeline.fit(train).stages
    path = fresh_dir(train.sparkSession, "regression")
    regression.save(path)
    return PipelineModel([*steps, LogisticRegressionModel.load(path)])


def payment_behaviour(payments: DataFrame) -> DataFrame:
    """Per customer id: payments, late share, on-time score and mean signed delay."""
    per = (payments.where(F.col("customerid").isNotNull()).groupBy("customerid")
           .agg(F.count(F.lit(1)).alias("n_payments"), F.sum(late_flag()).alias("n_late"),
                F.avg(delayed_time()).alias("avg_delay")))
    return per.select(
        "customerid", F.log1p("n_payments").alias("log_payments"),
        (F.col("n_late") / F.col("n_payments")).alias("late_share"),
        on_time_score("n_payments", "n_late").alias("score"),
        F.coalesce("avg_delay", F.lit(0.0)).alias("avg_delay"))


def _customer_attributes(customers: DataFrame) -> DataFrame:
    """One row per customer id: its (smallest) name, region and sub-region."""
    return (customers.groupBy("customer_id")
            .agg(F.min("customer_name").alias("customer_name"),
                 F.coalesce(F.min("region"), F.lit("unknown")).alias("region"),
                 F.coalesce(F.min("sub_region"), F.lit("unknown")).alias("sub_region")))


def agency_rating_model(payments: DataFrame, customers: DataFrame, agency: DataFrame,
                        holdout: float = 0.2) -> tuple[DataFrame, DataFrame]:
    """Predict the agency rating of unrated paying customers.

    Trains a multinomial logistic regression on rated customers (those whose
    name has exactly one distinct agency rating) from payment behaviour and
    geography.  Returns (predictions for unrated customers, held-out rows
    with their true and predicted rating).  A customer with several names is
    unrated only if the agency rates none of them.
    """
    features = payment_behaviour(payments).join(
        _customer_attributes(customers), F.col("customerid") == F.col("customer_id"))
    ratings = (agency.where(F.col("rating").isNotNull()).groupBy("customer_name")
               .agg(F.countDistinct("rating").alias("k"), F.min("rating").alias("rating"))
               .where(F.col("k") == 1).drop("k"))
    labelled = features.join(ratings, "customer_name", "inner")
    rated = customers.join(agency.select("customer_name"), "customer_name", "left_semi")
    unrated = features.join(rated.select("customer_id").distinct(), "customer_id", "left_anti")
    train, test = labelled.randomSplit([1 - holdout, holdout], seed=SEED)
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="rating", outputCol="label", handleInvalid="keep"),
        StringIndexer(inputCols=["region", "sub_region"], outputCols=["region_i", "sub_i"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["region_i", "sub_i"], outputCols=["region_v", "sub_v"]),
        VectorAssembler(inputCols=["log_payments", "late_share", "score", "avg_delay",
                                   "region_v", "sub_v"], outputCol="features"),
        LogisticRegression(maxIter=50, regParam=0.01, family="multinomial"),
    ])
    model = _fit(pipeline, train)
    labels = model.stages[0].labelsArray[0]
    to_rating = IndexToString(inputCol="prediction", outputCol="predicted_rating",
                              labels=list(labels))
    scored = to_rating.transform(model.transform(unrated))
    predictions = scored.select(
        "customer_id", "customer_name", "predicted_rating",
        F.array_max(vector_to_array("probability")).alias("confidence"))
    held_out = to_rating.transform(model.transform(test)).select(
        "customer_id", "rating", "predicted_rating")
    return predictions, held_out


def behaviour_before(invoices: DataFrame) -> DataFrame:
    """Per customer and invoice date: the same measures over its invoices paid before that date.

    ``invoices`` has one row per invoice with its (revised) due date as ``due``.  Invoices paid
    before they were issued are left out, so none counts towards its own date.
    """
    paid = invoices.where("state = 'Paid' AND date_fully_paid >= invoice_date").select(
        "customer_id", F.col("date_fully_paid").alias("day"), F.lit(1).alias("n"), F.datediff("date_fully_paid", "due").alias("delay"))
    asked = invoices.select("customer_id", F.col("invoice_date").alias("day"), F.lit(0).alias("n"), F.lit(0).alias("delay"))
    daily = paid.union(asked).where(F.col("customer_id").isNotNull()).groupBy("customer_id", "day").agg(
        F.sum("n").alias("n"), F.sum((F.col("delay") > 0).cast("int")).alias("late"), F.sum("delay").alias("delay"))
    before = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    n, late, delay = (F.sum(c).over(before).alias(c) for c in ("n", "late", "delay"))
    return daily.select("customer_id", F.col("day").alias("invoice_date"), n, late, delay).where("n > 0").select(
        "customer_id", "invoice_date", F.log1p("n").alias("log_payments"), (F.col("late") / F.col("n")).alias("late_share"),
        on_time_score("n", "late").alias("score"), (F.col("delay") / F.col("n")).alias("avg_delay"))


def late_payment_model(invoices: DataFrame, customers: DataFrame,
                       holdout: float = 0.2) -> tuple[DataFrame, DataFrame]:
    """Predict whether an open invoice will be paid after its due date.

    Trains a logistic regression on paid invoices (label: paid after the
    revised or original due date) from invoice terms, amount, document type
    and the customer's region and payment behaviour up to the invoice's date;
    scores every open invoice.  Returns (open-invoice scores, held-out rows with label and
    probability).
    """
    snap = latest_snapshot(invoices, ["record_number", "customer_id", "state", "document_name",
                                      "invoice_date", "due_date", "revised_due_date",
                                      "date_fully_paid", "total_amount_base", "total_due_base"])
    due = F.coalesce("revised_due_date", "due_date")
    rows = (snap.withColumn("due", due).withColumn("term_days", F.datediff(due, "invoice_date").cast("double"))
            .withColumn("log_amount", F.log1p(F.abs(F.col("total_amount_base").cast("double"))))
            .withColumn("label", F.when(F.col("date_fully_paid").isNotNull(),
                                        (F.datediff("date_fully_paid", due) > 0).cast("double"))))
    attrs = _customer_attributes(customers).select("customer_id", "region")
    rows = (rows.join(behaviour_before(rows), ["customer_id", "invoice_date"], "left")
            .join(attrs, "customer_id", "left")
            .fillna({"log_payments": 0.0, "late_share": 0.0, "score": 5.0, "avg_delay": 0.0,
                     "region": "unknown", "term_days": 0.0, "log_amount": 0.0}))
    paid = rows.where((F.col("state") == "Paid") & F.col("label").isNotNull())
    open_rows = rows.where((F.col("state") != "Paid") & (F.col("total_due_base") > 0))
    train, test = paid.randomSplit([1 - holdout, holdout], seed=SEED)
    pipeline = Pipeline(stages=[
        StringIndexer(inputCols=["region", "document_name"], outputCols=["region_i", "doc_i"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["region_i", "doc_i"], outputCols=["region_v", "doc_v"]),
        VectorAssembler(inputCols=["term_days", "log_amount", "log_payments", "late_share",
                                   "score", "avg_delay", "region_v", "doc_v"],
                        outputCol="features"),
        LogisticRegression(maxIter=50, regParam=0.01),
    ])
    model = _fit(pipeline, train)
    p_late = vector_to_array("probability")[1]
    scores = model.transform(open_rows).select("record_number", "customer_id",
                                               p_late.alias("p_late"))
    held_out = model.transform(test).select("record_number", "label", p_late.alias("p_late"))
    return scores, held_out
