"""Jobs that grade stored model outputs (``scored_rows``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tracecast.operators import evaluation as EV
from tracecast.session import materialize, read_table, work_path
from tracecast.sources.tables import write_table


def _scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "scored_rows").select("model", "label", "score", "prediction")


def confusion_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return EV.confusion_matrix(_scored(spark, tables_dir))


def classification_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return EV.classification_metrics(_scored(spark, tables_dir))


def roc_curve_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return EV.roc_curve(_scored(spark, tables_dir))


def roc_auc_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return EV.roc_auc(_scored(spark, tables_dir))


def best_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return EV.best_model(EV.roc_auc(_scored(spark, tables_dir)))


def evaluate_scored_models_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Leaderboard per model, written as headed CSV and returned from a stored copy with its exact names."""
    out = out_dir or work_path(spark, "leaderboard")
    board = materialize(EV.leaderboard(_scored(spark, tables_dir)), "leaderboard")
    write_table(board, os.path.join(out, "leaderboard"), "csv")
    return board


# --- Reference SQL (DuckDB dialect) ------------------------------------------

_COUNTS = """cm AS (
  SELECT model, count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
         count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
         count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn, count(*) AS n
  FROM scored_rows GROUP BY model)"""

_CURVE = """g AS (
  SELECT model, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM scored_rows GROUP BY model, score),
c AS (
  SELECT *, sum(pos) OVER w AS cum_pos, sum(neg) OVER w AS cum_neg, row_number() OVER w AS point
  FROM g WINDOW w AS (PARTITION BY model ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
auc AS (
  SELECT model,
         CASE WHEN sum(pos) > 0 AND sum(neg) > 0
              THEN CAST(sum(CAST(neg AS HUGEINT) * (2 * (cum_pos - pos) + pos)) AS DOUBLE)
                   / CAST(2 * CAST(sum(pos) AS HUGEINT) * sum(neg) AS DOUBLE)
              ELSE 0.0 END AS roc_auc
  FROM c GROUP BY model)"""

CONFUSION_MATRIX_SQL = f"""WITH {_COUNTS}
SELECT model, 1 AS actual, 1 AS predicted, tp AS count FROM cm
UNION ALL SELECT model, 0, 1, fp FROM cm
UNION ALL SELECT model, 0, 0, tn FROM cm
UNION ALL SELECT model, 1, 0, fn FROM cm"""

CLASSIFICATION_METRICS_SQL = f"""WITH {_COUNTS}
SELECT model,
       CASE WHEN n > 0 THEN (tp + tn) / n ELSE 0.0 END AS accuracy,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1
FROM cm"""

ROC_CURVE_SQL = f"""WITH {_CURVE},
t AS (SELECT model, count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS n
      FROM scored_rows GROUP BY model)
SELECT model, CAST(0 AS BIGINT) AS point, CAST('inf' AS DOUBLE) AS threshold, CAST(0.0 AS DOUBLE) AS fpr, CAST(0.0 AS DOUBLE) AS tpr FROM t
UNION ALL
SELECT c.model, c.point, c.score, CASE WHEN t.n > 0 THEN c.cum_neg / t.n ELSE 0.0 END,
       CASE WHEN t.p > 0 THEN c.cum_pos / t.p ELSE 0.0 END
FROM c JOIN t USING (model)"""

ROC_AUC_SQL = f"WITH {_CURVE} SELECT model, roc_auc FROM auc"

EVALUATE_SCORED_MODELS_SQL = f"""WITH {_COUNTS}, {_CURVE},
m AS (
  SELECT model, n, CASE WHEN n > 0 THEN (tp + tn) / n ELSE 0.0 END AS accuracy,
         CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
         CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall
  FROM cm)
SELECT m.model, m.n, m.accuracy, m.precision, m.recall,
       CASE WHEN m.precision + m.recall > 0 THEN 2.0 * m.precision * m.recall / (m.precision + m.recall)
            ELSE 0.0 END AS f1,
       a.roc_auc
FROM m JOIN auc a USING (model)"""

BEST_MODEL_SQL = f"""WITH {_CURVE}
SELECT model, roc_auc FROM auc
ORDER BY roc_auc DESC,
         CASE model WHEN 'logistic_regression' THEN 0 WHEN 'random_forest' THEN 1
                    WHEN 'xgboost' THEN 2 WHEN 'svm' THEN 3 ELSE 4 END,
         model
LIMIT 1"""
