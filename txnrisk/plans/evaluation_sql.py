"""DuckDB reference queries for the exact evaluation jobs."""

LABELLED_SCORES_CTE = """
usable AS MATERIALIZED (
    SELECT model_name, score, t.*, is_fraud = 1 AS fraud
    FROM score_log JOIN card_transactions t USING (txn_id) WHERE score BETWEEN 0 AND 1
    QUALIFY row_number() OVER (PARTITION BY model_name, txn_id ORDER BY scored_at DESC, score_id DESC) = 1)"""

OUTCOME_COUNTS = """count(*) FILTER (fraud AND flagged) AS tp, count(*) FILTER (NOT fraud AND flagged) AS fp,
       count(*) FILTER (fraud AND NOT flagged) AS fn, count(*) FILTER (NOT fraud AND NOT flagged) AS tn"""


def _safe_divide(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def _tuning_ctes(scores: str = "usable") -> str:
    """Build the `usable` CTE, plus the precision-recall `curve` and its `best` F1 point over `scores`."""
    return f"""{LABELLED_SCORES_CTE},
curve AS (
    SELECT *, tp / (tp + fp) AS fraud_precision, {_safe_divide("tp", "n_fraud")} AS fraud_recall,
           2 * fraud_precision * fraud_recall / (fraud_precision + fraud_recall + 1e-9) AS f1
    FROM (SELECT DISTINCT model_name, score AS threshold, count(*) FILTER (fraud) OVER downwards AS tp,
                 count(*) FILTER (NOT fraud) OVER downwards AS fp,
                 count(*) FILTER (fraud) OVER (PARTITION BY model_name) AS n_fraud
          FROM {scores} WINDOW downwards AS (PARTITION BY model_name ORDER BY score DESC))),
best AS (FROM curve QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, threshold) = 1)"""


def _mid_rank(score_col: str, partition_cols: str) -> str:
    tie_count = f"count(*) OVER (PARTITION BY {partition_cols}, {score_col})"
    return f"rank() OVER (PARTITION BY {partition_cols} ORDER BY {score_col}) + ({tie_count} - 1) / 2"


def _auc_from_ranks(mid_rank_col: str) -> str:
    mann_whitney_u = f"sum({mid_rank_col}) FILTER (fraud) - n_fraud * (n_fraud + 1) / 2"
    return f"({mann_whitney_u}) / nullif(n_fraud * (count(*) - n_fraud), 0)"


LOGGED_DECISIONS = """
SELECT DISTINCT score_id, txn_id, model_name,
       CASE WHEN score BETWEEN 0.5 AND 1 THEN 'Fraud' WHEN score BETWEEN 0 AND 1 THEN 'Legit' END AS decision,
       CASE WHEN score IS NULL THEN 'missing' WHEN decision IS NULL THEN 'out_of_range' END AS problem
FROM score_log
"""

ROC_AUCS = f"""
WITH {LABELLED_SCORES_CTE}
SELECT model_name, count(*) FILTER (fraud) AS n_fraud, count(*) FILTER (NOT fraud) AS n_legit, {_auc_from_ranks("mid")} AS roc_auc
FROM (SELECT *, {_mid_rank("score", "model_name")} AS mid FROM usable) GROUP BY model_name
"""

PRECISION_RECALL_CURVES = f"WITH {_tuning_ctes()} SELECT * EXCLUDE (n_fraud) FROM curve"

BEST_F1_THRESHOLDS = f"""
WITH {_tuning_ctes()}
SELECT model_name, coalesce(threshold, 0.5) AS threshold, coalesce(fraud_precision, 0) AS fraud_precision,
       coalesce(fraud_recall, 0) AS fraud_recall, coalesce(f1, 0) AS f1
FROM (SELECT DISTINCT model_name FROM score_log) LEFT JOIN best USING (model_name)
"""

CONFUSION_MATRICES = f"""
WITH {_tuning_ctes()},
cells AS (
    SELECT model_name, threshold, unnest(['Fraud', 'Fraud', 'Legit', 'Legit']) AS actual_class,
           unnest(['Fraud', 'Legit', 'Fraud', 'Legit']) AS predicted_class FROM best)
SELECT model_name, actual_class, predicted_class, threshold,
       count(*) FILTER (fraud = (actual_class = 'Fraud') AND (score >= threshold) = (predicted_class = 'Fraud'))
           AS n_txns
FROM cells JOIN usable USING (model_name) GROUP BY ALL
"""

CLASS_REPORTS = f"""
WITH {_tuning_ctes()},
classes AS (
    SELECT model_name, cut_name, if(positive, 'Fraud', 'Legit') AS report_line,
           count(*) FILTER (fraud = positive AND flagged = positive) AS hits,
           count(*) FILTER (fraud = positive) AS n, avg((fraud = flagged)::INT) AS accuracy,
           {_safe_divide("hits", "count(*) FILTER (flagged = positive)")} AS p, {_safe_divide("hits", "n")} AS r,
           {_safe_divide("2 * p * r", "p + r")} AS f
    FROM (SELECT *, unnest([false, true]) AS positive
          FROM (SELECT model_name, fraud, unnest(['default', 'tuned']) AS cut_name,
                       unnest([score > 0.5, score >= threshold]) AS flagged FROM usable JOIN best USING (model_name)))
    GROUP BY model_name, cut_name, positive)
SELECT model_name, cut_name, report_line, p AS precision_score, r AS recall_score, f AS f1_score, n AS n_actual,
       accuracy
FROM classes
UNION ALL
SELECT model_name, cut_name, 'macro avg', avg(p), avg(r), avg(f), sum(n)::BIGINT, max(accuracy)
FROM classes GROUP BY 1, 2
UNION ALL
SELECT model_name, cut_name, 'weighted avg', sum(p * n) / sum(n), sum(r * n) / sum(n), sum(f * n) / sum(n),
       sum(n)::BIGINT, max(accuracy)
FROM classes GROUP BY 1, 2
"""

MODEL_PAIRS = f"""
WITH {LABELLED_SCORES_CTE},
shared AS (
    SELECT a.model_name AS model_a, b.model_name AS model_b, a.fraud, a.score > 0.5 AS by_a, b.score > 0.5 AS by_b,
           {_mid_rank("a.score", "model_a, model_b")} AS mid_a, {_mid_rank("b.score", "model_a, model_b")} AS mid_b
    FROM usable a JOIN usable b ON a.txn_id = b.txn_id AND a.model_name < b.model_name)
SELECT model_a, model_b, count(*) AS n_shared, count(*) FILTER (fraud) AS n_fraud,
       {_auc_from_ranks("mid_a")} AS roc_auc_a, {_auc_from_ranks("mid_b")} AS roc_auc_b,
       {_safe_divide("2 * count(*) FILTER (fraud AND by_a)", "count(*) FILTER (by_a) + n_fraud")} AS f1_a,
       {_safe_divide("2 * count(*) FILTER (fraud AND by_b)", "count(*) FILTER (by_b) + n_fraud")} AS f1_b,
       count(*) FILTER (fraud AND by_a AND NOT by_b) AS caught_only_a,
       count(*) FILTER (fraud AND by_b AND NOT by_a) AS caught_only_b
FROM shared GROUP BY model_a, model_b
"""

MIN_COST_THRESHOLDS = f"""
WITH {_tuning_ctes()}
SELECT *, 100 * missed_frauds + 5 * false_declines AS total_cost
FROM (SELECT model_name, threshold, n_fraud - tp AS missed_frauds, fp AS false_declines FROM curve
      UNION SELECT model_name, NULL, n_fraud, 0 FROM curve)
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY total_cost, threshold NULLS LAST) = 1
"""

HOLDOUT_CHECKS = f"""
WITH {_tuning_ctes("(FROM usable WHERE txn_ts < '2025-03-14')")}
SELECT model_name, count(*) FILTER (tuning) AS n_tuning, count(*) FILTER (NOT tuning) AS n_holdout, cut AS threshold,
       count(*) FILTER (NOT tuning AND hit) AS tp, count(*) FILTER (NOT tuning AND wrong AND NOT fraud) AS fp,
       count(*) FILTER (NOT tuning AND wrong AND fraud) AS fn,
       {_safe_divide("2 * count(*) FILTER (tuning AND hit)", "sum(2 * hit::INT + wrong::INT) FILTER (tuning)")} AS tuning_f1,
       {_safe_divide("2 * tp", "2 * tp + fp + fn")} AS holdout_f1
FROM (SELECT model_name, fraud, txn_ts < '2025-03-14' AS tuning, coalesce(threshold, 0.5) AS cut,
             fraud AND score >= cut AS hit, fraud <> (score >= cut) AS wrong
      FROM usable LEFT JOIN best USING (model_name))
GROUP BY model_name, cut
"""

CALIBRATION = f"""
WITH {LABELLED_SCORES_CTE}
SELECT model_name, len(list_filter(range(1, 10), lambda k: k / 10 <= score))::INT AS bin_no, count(*) AS n_txns,
       count(*) FILTER (fraud) AS n_fraud, avg(score) AS mean_score, n_fraud / n_txns AS fraud_rate,
       avg((score - fraud::INT) ** 2) AS brier
FROM usable GROUP BY 1, 2
"""

SEGMENT_OUTCOMES = f"""
WITH {_tuning_ctes()}
SELECT model_name, dimension, segment, {OUTCOME_COUNTS}, {_safe_divide("tp", "tp + fp")} AS fraud_precision,
       {_safe_divide("tp", "tp + fn")} AS fraud_recall, {_safe_divide("fp", "fp + tn")} AS false_decline_rate
FROM (SELECT model_name, fraud, score >= threshold AS flagged,
             unnest(['risk_profile', 'merchant_category']) AS dimension,
             unnest([risk_profile, merchant_category]) AS segment
      FROM usable JOIN best USING (model_name)
      JOIN card_customers USING (customer_id) JOIN card_merchants USING (merchant_id))
GROUP BY model_name, dimension, segment
"""
