"""Models over staged loans and weekly formation, fitted with Spark ML.

Feature preparation, fitting and scoring all run distributed (Spark ML
pipelines over DataFrames). Fitted pipelines are saved with their feature
list and held-out metrics next to them, so a scoring run can reload exactly
what was evaluated.
"""

from __future__ import annotations

import datetime as dt
import json
import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.feature import (FeatureHasher, HashingTF, IndexToString, OneHotEncoder, RegexTokenizer, StringIndexer,
                                VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.functions import text as T
from creditlens.session import cut_lineage

log = logging.getLogger("creditlens.models")

CHARGE_OFF_CATEGORICAL = ["program", "sector_f", "borrstate_f", "businesstype_f", "businessage_f"]
CHARGE_OFF_NUMERIC = ["log_amount", "term", "jobs", "rate", "rate_missing", "approval_year", "same_state"]


def _save_metrics(spark: SparkSession, path: str, metrics: dict) -> None:
    """Report the metrics in the log and save them next to the model."""
    for k, v in metrics.items():
        log.info("%s: %s = %s", path, k, v)
    rows = [(k, float(v) if v is not None else None) for k, v in metrics.items()]
    spark.createDataFrame(rows, "metric string, value double").coalesce(1).write.mode("overwrite").parquet(path)


def _save_features(spark: SparkSession, path: str, features: list[str]) -> None:
    spark.createDataFrame([(json.dumps(features),)], "features string").coalesce(1) \
        .write.mode("overwrite").text(path)


def charge_off_features(staged: DataFrame) -> DataFrame:
    """Model features from staged loans plus raw cells (status and payoff fields are never used)."""
    return staged.select(
        "object_key", "record_no", F.upper("loanstatus").alias("status"), "approvaldate",
        F.coalesce("program", F.lit("?")).alias("program"),
        F.coalesce("sector", F.lit("?")).alias("sector_f"),
        F.coalesce("borrstate", F.lit("?")).alias("borrstate_f"),
        F.coalesce(T.upper_trim("businesstype"), F.lit("?")).alias("businesstype_f"),
        F.coalesce(T.upper_trim("businessage"), F.lit("?")).alias("businessage_f"),
        F.log1p(F.greatest(F.col("grossapproval").cast("double"), F.lit(0.0))).alias("log_amount"),
        F.coalesce(T.parse_integer("terminmonths").cast("double"), F.lit(0.0)).alias("term"),
        F.coalesce(F.when(F.col("jobssupported") >= 0, F.col("jobssupported")).cast("double"), F.lit(0.0)).alias("jobs"),
        F.coalesce(T.parse_double("initialinterestrate"), F.lit(0.0)).alias("rate"),
        T.parse_double("initialinterestrate").isNull().cast("double").alias("rate_missing"),
        F.coalesce(F.year("approvaldate").cast("double"), F.lit(0.0)).alias("approval_year"),
        F.coalesce((F.col("projectstate") == F.col("borrstate")).cast("double"), F.lit(0.0)).alias("same_state"))


def _categorical_stages(cols: list[str]):
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in cols]
    ohe = OneHotEncoder(inputCols=[f"{c}_idx" for c in cols], outputCols=[f"{c}_vec" for c in cols],
                        handleInvalid="keep")
    return idx + [ohe], [f"{c}_vec" for c in cols]


def charge_off_risk_model(staged: DataFrame, model_path: str, cutoff=dt.date(2018, 10, 1)) -> DataFrame:
    """Fit charge-off risk on closed loans approved before ``cutoff``; score active loans.

    Labels: CHGOFF 1, PIF 0. Held-out loans (labeled, approved on or after the
    cutoff) give the reported area under the ROC curve. Scores EXEMPT and
    COMMIT loans with the probability of charge-off.
    """
    spark = staged.sparkSession
    feats = cut_lineage(charge_off_features(staged))
    label = F.when(F.col("status") == "CHGOFF", 1.0).when(F.col("status") == "PIF", 0.0)
    labeled = feats.withColumn("label", label).filter(F.col("label").isNotNull() & F.col("approvaldate").isNotNull())
    cut = F.lit(cutoff).cast("date")
    train = labeled.filter(F.col("approvaldate") < cut)
    held = labeled.filter(F.col("approvaldate") >= cut)
    cat_stages, cat_vecs = _categorical_stages(CHARGE_OFF_CATEGORICAL)
    assembler = VectorAssembler(inputCols=cat_vecs + CHARGE_OFF_NUMERIC, outputCol="features")
    lr = LogisticRegression(maxIter=100, regParam=0.01, elasticNetParam=0.0)
    model = Pipeline(stages=cat_stages + [assembler, lr]).fit(train)
    auc = None
    if held.limit(1).count() > 0:
        auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(model.transform(held))
    model.write().overwrite().save(f"{model_path}/pipeline")
    _save_features(spark, f"{model_path}/features", CHARGE_OFF_CATEGORICAL + CHARGE_OFF_NUMERIC)
    _save_metrics(spark, f"{model_path}/metrics", {"heldout_auc": auc, "cutoff_year": cutoff.year})
    active = feats.filter(F.col("status").isin("EXEMPT", "COMMIT"))
    scored = model.transform(active)
    return scored.select("object_key", "record_no", vector_to_array("probability")[1].alias("score"))


def sector_imputation_model(staged: DataFrame, model_path: str, seed: int = 42) -> DataFrame:
    """Predict the two-digit sector of loans without a valid industry code.

    Features: hashed borrower-name tokens, lender, state and log amount, fed to
    a multinomial naive Bayes classifier (one distributed pass to fit). 10% of
    training rows are held out for the reported accuracy.
    """
    spark = staged.sparkSession
    rows = staged.select(
        "object_key", "record_no", "sector",
        F.coalesce(F.upper("borrname"), F.lit("")).alias("name"),
        F.coalesce(T.lender_key("lender"), F.lit("?")).alias("lender_f"),
        F.coalesce("borrstate", F.lit("?")).alias("state_f"),
        F.log1p(F.greatest(F.col("grossapproval").cast("double"), F.lit(0.0))).alias("log_amount"))
    rows = cut_lineage(rows)
    known = rows.filter(F.col("sector").isNotNull())
    train, held = known.randomSplit([0.9, 0.1], seed=seed)
    label = StringIndexer(inputCol="sector", outputCol="label", handleInvalid="keep")
    tok = RegexTokenizer(inputCol="name", outputCol="tokens", pattern=r"[^A-Z0-9]+", toLowercase=False)
    tf = HashingTF(inputCol="tokens", outputCol="name_vec", numFeatures=1 << 14)
    # hashed, so that neither the model nor the driver grows with the number of lenders
    lender = FeatureHasher(inputCols=["lender_f"], outputCol="lender_vec", numFeatures=1 << 14)
    cat_stages, cat_vecs = _categorical_stages(["state_f"])
    assembler = VectorAssembler(inputCols=["name_vec", "lender_vec"] + cat_vecs + ["log_amount"], outputCol="features")
    nb = NaiveBayes(modelType="multinomial", smoothing=1.0)
    model = Pipeline(stages=[label, tok, tf, lender] + cat_stages + [assembler, nb]).fit(train)
    acc = MulticlassClassificationEvaluator(metricName="accuracy").evaluate(model.transform(held)) \
        if held.limit(1).count() > 0 else None
    model.write().overwrite().save(f"{model_path}/pipeline")
    _save_features(spark, f"{model_path}/features", ["name_tokens", "lender", "state", "log_amount"])
    _save_metrics(spark, f"{model_path}/metrics", {"heldout_accuracy": acc})
    labels = model.stages[0].labels
    to_sector = IndexToString(inputCol="prediction", outputCol="predicted_sector", labels=labels)
    scored = to_sector.transform(model.transform(rows.filter(F.col("sector").isNull()).withColumn("sector", F.lit("?"))))
    return scored.select("object_key", "record_no", "predicted_sector",
                         F.array_max(vector_to_array("probability")).alias("confidence"))


def loan_volume_forecast(monthly: DataFrame, rates: DataFrame, asof: dt.date, model_path: str,
                         horizon: int = 6, z: float = 1.2816) -> DataFrame:
    """Six-month forecast of monthly loan counts per program with an 80% interval.

    ``monthly`` is (program, month, n_loans); ``rates`` is (month, value) of the
    rate in force at month end. One linear model per horizon h predicts the
    count h months ahead from the current count, its recent history, the same
    month a year earlier and the rate (direct multi-horizon forecasting, so no
    forecast feeds another). The interval is the forecast plus or minus z
    residual standard deviations of that horizon's fit; the back-test refits on
    data before the last twelve known months and reports their mean absolute
    percentage error one month ahead.
    """
    spark = monthly.sparkSession
    last = asof.replace(day=1)
    first = monthly.agg(F.min("month")).first()[0]
    monthly = monthly.filter(F.col("program").isNotNull())
    base = monthly.select("program").distinct().select(
        "program", F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month"))).alias("month"))
    y = (base.join(monthly, ["program", "month"], "left")
         .select("program", "month", F.coalesce("n_loans", F.lit(0)).cast("double").alias("y"))
         .join(rates.select("month", F.col("value").alias("rate")), "month", "left"))
    w = Window.partitionBy("program").orderBy("month")
    feats = (y.withColumn("y1", F.lag("y", 1).over(w)).withColumn("y2", F.lag("y", 2).over(w))
             .withColumn("y11", F.lag("y", 11).over(w))
             .withColumn("rate", F.last("rate", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)))
             .fillna(0.0, ["y1", "y2", "y11", "rate"])
             .withColumn("is504", F.coalesce(F.col("program") == "504", F.lit(False)).cast("double")))
    feats = cut_lineage(feats)
    cols = ["y", "y1", "y2", "y11", "rate", "is504"]
    outs, metrics = [], {}
    for h in range(1, horizon + 1):
        target = F.lead("y", h).over(w)
        month_h = F.add_months("month", h)
        data = feats.withColumn("target", target).withColumn("target_month", month_h) \
            .withColumn("moy", F.month(month_h).cast("string"))
        moy = OneHotEncoder(inputCols=["moy_idx"], outputCols=["moy_vec"], handleInvalid="keep")
        pipe = Pipeline(stages=[StringIndexer(inputCol="moy", outputCol="moy_idx", handleInvalid="keep"), moy,
                                VectorAssembler(inputCols=cols + ["moy_vec"], outputCol="features"),
                                LinearRegression(labelCol="target", regParam=0.1)])
        train = data.filter(F.col("target").isNotNull())
        model = pipe.fit(train)
        sigma = model.stages[-1].summary.rootMeanSquaredError
        if h == 1:
            cut = F.add_months(F.lit(last), -12)
            bt_model = pipe.fit(train.filter(F.col("target_month") <= cut))
            bt = bt_model.transform(train.filter(F.col("target_month") > cut)).filter(F.col("target") > 0)
            mape = bt.agg(F.avg(F.abs(F.col("target") - F.col("prediction")) / F.col("target"))).first()[0]
            metrics["backtest_mape"] = mape
        metrics[f"rmse_h{h}"] = sigma
        model.write().overwrite().save(f"{model_path}/h{h}")
        now = data.filter(F.col("month") == F.lit(last))
        pred = model.transform(now).select(
            "program", F.col("target_month").alias("month"),
            F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast_count"))
        outs.append(pred.select("*", F.greatest(F.col("forecast_count") - z * sigma, F.lit(0.0)).alias("lower"),
                                (F.col("forecast_count") + z * sigma).alias("upper")))
    _save_metrics(spark, f"{model_path}/metrics", metrics)
    _save_features(spark, f"{model_path}/features", cols + ["month_of_year"])
    out = outs[0]
    for o in outs[1:]:
        out = out.unionByName(o)
    return out


def seasonally_adjusted_formation(state_weekly: DataFrame, window_weeks: int = 52) -> DataFrame:
    """Weekly state applications divided by a week-of-year seasonal factor.

    Ratio-to-moving-average: the trend is a centred ``window_weeks`` moving
    average per state; the factor of a week of the year is the mean ratio of
    applications to trend in that week over all years, scaled so the factors
    of a state average one. Columns: state, week_start, applications,
    seasonal_factor, adjusted.
    """
    half = window_weeks // 2
    w = Window.partitionBy("state").orderBy("week_start")
    rows = state_weekly.filter(F.col("applications").isNotNull())
    trend = F.avg("applications").over(w.rowsBetween(-half, half - 1))
    full = F.count("applications").over(w.rowsBetween(-half, half - 1)) == window_weeks
    r = rows.withColumn("trend", F.when(full, trend)).withColumn("woy", F.weekofyear("week_start"))
    r = r.withColumn("ratio", F.try_divide(F.col("applications"), F.col("trend")))
    raw = r.groupBy("state", "woy").agg(F.avg("ratio").alias("raw"))
    norm = raw.withColumn("factor", F.try_divide(F.col("raw"), F.avg("raw").over(Window.partitionBy("state"))))
    return (r.join(norm.select("state", "woy", "factor"), ["state", "woy"], "left")
            .select("state", "week_start", F.col("applications").cast("bigint"),
                    F.col("factor").alias("seasonal_factor"),
                    F.try_divide(F.col("applications"), F.col("factor")).alias("adjusted")))
