"""Small MLlib models trained on warehouse data. Each logs an evaluation metric on held-out rows."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, exp, expr, lit

from tallyhouse.catalog import DIM_PRODUCT, REPORTS, STOCK_IN
from tallyhouse.functions.sql_text import timestamp_literal
from tallyhouse.functions.values import has_value_sql
from tallyhouse.operators.joins import lookup_join, null_safe_join
from tallyhouse.operators.merge import key_counts
from tallyhouse.operators.sheets import SHEET_COLUMNS
from tallyhouse.scratch import ScratchDir
from tallyhouse.sources.tables import read_stored_table, read_table

logger = logging.getLogger(__name__)

# Smoothing weight: a supplier's own rate outweighs the overall rate above this many lines.
PRIOR_LINES = 10
# Number of hashed token features, which fixes the model size per label.
TOKEN_FEATURES = 1 << 14


def predict_short_delivery(
    spark: SparkSession,
    data_dir: str,
    train_before: datetime = datetime(2023, 10, 1),
    due_before: datetime = datetime(2024, 1, 1),
) -> DataFrame:
    """Predict the short-delivery probability of newer purchase lines, training on older ones.

    The logistic regression uses only features known at order time: the supplier's delivery
    history, the ordered quantity and the lead time in days.
    """
    purchase_lines = (
        read_stored_table(spark, data_dir, STOCK_IN)
        .filter(
            "ordered_quantity > 0 AND delivered_quantity IS NOT NULL AND order_date IS NOT NULL"
        )
        .filter(f"expected_deliver_date < {timestamp_literal(due_before)}")
        .selectExpr(
            *STOCK_IN.keys,
            "order_date",
            f"order_date < {timestamp_literal(train_before)} AS is_past",
            "double(delivered_quantity < ordered_quantity) AS label",
            "log1p(ordered_quantity) AS size",
            "1 + greatest(0, datediff(date(expected_deliver_date), date(order_date))) AS lead_days",
        )
    )
    train_df = purchase_lines.filter("is_past")
    test_df = purchase_lines.filter("NOT is_past")
    with ScratchDir(spark) as scratch:
        supplier_stats, metrics = scratch.keep_measured(
            train_df.groupBy("supplier_code").agg(
                expr("sum(label) AS short"), expr("count(*) AS n")
            ),
            rate="sum(short) / sum(n)",
        )
        overall_rate = metrics["rate"]
        if overall_rate in (None, 0, 1):
            scored_df = test_df.withColumn(
                "score", lit(0.5 if overall_rate is None else overall_rate)
            )
        else:
            probability = _fit_logistic_regression(
                _with_risk_features(train_df, supplier_stats, overall_rate), scratch
            )
            scored_df = _with_risk_features(
                test_df, supplier_stats, overall_rate
            ).withColumn("score", probability)
        result = scored_df.selectExpr(
            *STOCK_IN.keys, "order_date", "label = 1 AS is_short", "score"
        )
        result, metrics = ScratchDir(spark).keep_measured(result, rows="count(*)")
    if metrics["rows"]:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
        auc = evaluator.evaluate(
            result.selectExpr("score", "double(is_short) AS label")
        )
        logger.info(
            "short deliveries: area under the ROC curve %.3f on the scored lines", auc
        )
    return result


def _with_risk_features(
    df: DataFrame, supplier_stats: DataFrame, overall_rate: float
) -> DataFrame:
    # Leave each training row out of its own supplier's statistics to avoid target leakage.
    short_count_sql = (
        f"coalesce(short - if(is_past, label, 0), 0) + {PRIOR_LINES * overall_rate}D"
    )
    rate_sql = f"({short_count_sql}) / (coalesce(n - int(is_past), 0) + {PRIOR_LINES})"
    return lookup_join(df, supplier_stats, ["supplier_code"]).selectExpr(
        "*",
        f"ln({rate_sql}) - log1p(-{rate_sql}) AS supplier_odds",
        "ln(lead_days) AS lead",
        "1 / lead_days AS haste",
    )


def _fit_logistic_regression(train_df: DataFrame, scratch: ScratchDir) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression.

    Rows are first grouped by label and rounded features, so the optimizer iterates over a weighted
    summary and the training data is scanned only once.
    """
    feature_columns = ["supplier_odds", "size", "lead", "haste"]
    rounded_df = train_df.selectExpr(
        "label", *(f"rint({name} * 20) / 20 AS {name}" for name in feature_columns)
    )
    weighted_df = scratch.keep(key_counts(rounded_df, rounded_df.columns, "lines"))
    examples = VectorAssembler(
        inputCols=feature_columns, outputCol="features"
    ).transform(weighted_df)
    model = LogisticRegression(weightCol="lines", regParam=1e-4, tol=1e-4).fit(examples)
    terms = [
        col(name) * float(weight)
        for name, weight in zip(feature_columns, model.coefficients)
    ]
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def predict_product_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a group for each product that lacks one, from its name tokens and unit.

    Labelled products whose code's MD5 starts with 0, 1 or 2 are held out and returned as ``test``.
    """
    split_sql = """CASE
        WHEN known IS NULL THEN 'unlabelled'
        WHEN md5(product_code) < '3' THEN 'test'
        ELSE 'train'
    END"""
    # The first word of a name identifies the product type, so add it as a separate token too.
    tokens_sql = "array_compact(concat(words, array('first ' || get(words, 0), 'unit ' || unit)))"
    products = (
        read_stored_table(spark, data_dir, DIM_PRODUCT)
        .filter("product_code IS NOT NULL")
        .groupBy("product_code")
        .agg(
            expr(
                r"regexp_extract_all(lower(nvl(min(product_name), '')), '\\S+', 0) AS words"
            ),
            expr("min(measurement_unit) AS unit"),
            expr("min(product_group) AS known"),
        )
        .selectExpr(
            "product_code", f"{split_sql} AS split", "known", f"{tokens_sql} AS tokens"
        )
    )
    return _classify(products, "split = 'train'", "product groups").selectExpr(
        "product_code", "split", "known AS known_group", "predicted AS predicted_group"
    )


def predict_report_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the report type of each sheet in the latest run from its data patterns alone.

    Tokens encode each cell's column position, type and text pattern. Potential header rows are
    ignored, so files with missing or foreign headers can be routed too.
    """
    grid = read_table(spark, data_dir, "sheet_rows")
    # Codes keep their letter prefix; other text is represented by its word count.
    pattern_sql = r"""CASE
        WHEN kind <> 's' THEN ''
        WHEN value RLIKE '^[A-Za-z-]{0,3}[0-9]+$' THEN regexp_replace(value, '[0-9]+', '9')
        ELSE string(least(regexp_count(value, ' '), 5))
    END"""
    token_sql = f"if({has_value_sql('value')}, concat_ws(':', at, kind, {pattern_sql}), 'blank')"
    sheet_tokens = (
        grid.filter(f"row_no > {max(spec.header_rows for spec in REPORTS)}")
        .selectExpr(*SHEET_COLUMNS, "kinds", "posexplode(cells) AS (at, value)")
        .filter("value <> ''")
        .withColumn("kind", expr("nvl(get(kinds, at), 's')"))
        .groupBy(*SHEET_COLUMNS)
        # Hashing first caps the set size at the feature count, regardless of sheet length.
        .agg(expr(f"collect_set(pmod(hash({token_sql}), {TOKEN_FEATURES})) AS tokens"))
    )
    latest_run = grid.agg(expr("max(run_at) AS run_at"), expr("true AS is_last"))
    examples = null_safe_join(sheet_tokens, broadcast(latest_run), ["run_at"], "left")
    examples = examples.withColumnRenamed("report", "known")
    predictions = _classify(examples, "is_last IS NULL", "report kinds")
    return predictions.selectExpr(
        "sheet_id", "known AS report", "predicted AS predicted_report"
    )


def _classify(examples: DataFrame, train_condition: str, model_name: str) -> DataFrame:
    """Fit naive Bayes to predict ``known`` from ``tokens``; return the scored non-training rows."""
    spark = examples.sparkSession
    with ScratchDir(spark) as scratch:
        examples, metrics = scratch.keep_measured(
            examples, training=f"count_if({train_condition})"
        )
        inference_df = examples.filter(f"NOT ({train_condition})")
        if metrics["training"]:
            stages = [
                StringIndexer(inputCol="known", outputCol="label"),
                HashingTF(
                    inputCol="tokens", outputCol="features", numFeatures=TOKEN_FEATURES
                ),
                NaiveBayes(smoothing=0.01),
            ]
            label_indexer, hashing_tf, model = (
                Pipeline(stages=stages).fit(examples.filter(train_condition)).stages
            )
            label_converter = IndexToString(
                inputCol="prediction",
                outputCol="predicted",
                labels=label_indexer.labels,
            )
            scored_df = label_converter.transform(
                model.transform(hashing_tf.transform(inference_df))
            )
        else:
            scored_df = inference_df.withColumn("predicted", expr("string(NULL)"))
        result, metrics = ScratchDir(spark).keep_measured(
            scored_df.select(*inference_df.drop("tokens").columns, "predicted"),
            tested="count(known)",
            right="count_if(predicted = known)",
        )
    if metrics["tested"]:
        accuracy = metrics["right"] / metrics["tested"]
        logger.info(
            "%s: accuracy %.3f on %d held-out rows",
            model_name,
            accuracy,
            metrics["tested"],
        )
    return result
