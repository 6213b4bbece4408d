"""Reference SQL (DuckDB) for the stored-score queries."""

from classkit.plans.mail_sql import VALID_LABELS_CTE, with_ctes
from classkit.plans.stay_sql import LATEST_CTE, STAY_CLASS_EXPR

STAY_PREDICTIONS_CTE = """
usable AS (
  SELECT run_id, stay_id, scored_at,
         CAST(list_position(margins, list_max(margins)) - 1 AS INTEGER) AS prediction,
         list_max(margins) AS top_margin
  FROM stay_scores
  WHERE margins IS NOT NULL AND len(margins) = 4 AND list_count(margins) = 4
    AND NOT list_bool_or(list_transform(margins, lambda m: isnan(m)))),
preds AS (
  SELECT run_id, stay_id, prediction, top_margin FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, stay_id ORDER BY scored_at DESC, prediction ASC, top_margin DESC) AS rn
    FROM usable) WHERE rn = 1)
"""

OUTCOMES_CTE = f"""
labels AS (SELECT stay_id, CAST({STAY_CLASS_EXPR} AS DOUBLE) AS label FROM latest WHERE stay_days IS NOT NULL),
pairs AS (
  SELECT p.run_id, p.stay_id, CAST(p.prediction AS DOUBLE) AS prediction, l.label
  FROM preds p JOIN labels l USING (stay_id))
"""

PREDICT_FROM_MARGINS_SQL = with_ctes(STAY_PREDICTIONS_CTE) + "SELECT run_id, stay_id, prediction, top_margin FROM preds"

SELECT_OUTCOME_SQL = with_ctes(LATEST_CTE, STAY_PREDICTIONS_CTE, OUTCOMES_CTE) + \
    "SELECT run_id, stay_id, prediction, label FROM pairs"

CONFUSION_MATRIX_SQL = with_ctes(LATEST_CTE, STAY_PREDICTIONS_CTE, OUTCOMES_CTE) + \
    "SELECT run_id, label, prediction, count(*) AS n FROM pairs GROUP BY run_id, label, prediction"

PRECISION_RECALL_SQL = with_ctes(LATEST_CTE, STAY_PREDICTIONS_CTE, OUTCOMES_CTE) + """,
classes AS (SELECT unnest([0, 1, 2, 3]) AS stay_class),
runs AS (SELECT DISTINCT run_id FROM pairs),
c AS (
  SELECT r.run_id, k.stay_class,
         (SELECT count(*) FROM pairs p WHERE p.run_id = r.run_id AND p.label = k.stay_class AND p.prediction = k.stay_class) AS tp,
         (SELECT count(*) FROM pairs p WHERE p.run_id = r.run_id AND p.prediction = k.stay_class) AS pp,
         (SELECT count(*) FROM pairs p WHERE p.run_id = r.run_id AND p.label = k.stay_class) AS ap
  FROM runs r, classes k)
SELECT run_id, CAST(stay_class AS INTEGER) AS stay_class, CAST(tp AS BIGINT) AS tp,
       round(CASE WHEN pp > 0 THEN tp / pp END, 6) AS precision,
       round(CASE WHEN ap > 0 THEN tp / ap END, 6) AS recall
FROM c
"""

EVALUATE_STAY_RUNS_SQL = with_ctes(LATEST_CTE, STAY_PREDICTIONS_CTE, OUTCOMES_CTE) + """
SELECT run_id, count(*) AS n, round(avg(CAST(prediction = label AS DOUBLE)), 6) AS accuracy FROM pairs GROUP BY run_id
"""

MAIL_OUTCOMES_CTE = """
scored AS (
  SELECT run_id, mail_id, margin FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, mail_id ORDER BY scored_at DESC, margin DESC) AS rn
    FROM mail_scores WHERE margin IS NOT NULL AND NOT isnan(margin)) WHERE rn = 1),
mo AS (SELECT s.run_id, s.mail_id, s.margin, r.label FROM scored s JOIN resolved r USING (mail_id)),
per AS (SELECT run_id, margin, sum(label) AS pos, sum(1 - label) AS neg FROM mo GROUP BY run_id, margin),
cum AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY run_id ORDER BY margin
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM per),
auc AS (
  SELECT run_id, CASE WHEN sum(pos) > 0 AND sum(neg) > 0
                      THEN sum(pos * (below + neg * 0.5)) / (sum(pos) * sum(neg)) END AS auc
  FROM cum GROUP BY run_id)
"""

EVALUATE_MAIL_RUNS_SQL = with_ctes(VALID_LABELS_CTE, MAIL_OUTCOMES_CTE) + """
SELECT m.run_id, count(*) AS n,
       round(avg(CAST(CAST(m.margin > 0 AS INTEGER) = m.label AS DOUBLE)), 6) AS accuracy,
       round(any_value(a.auc), 6) AS auc
FROM mo m JOIN auc a USING (run_id) GROUP BY m.run_id
"""

CONFUSION_MATRIX_SQUARE_SQL = with_ctes(LATEST_CTE, STAY_PREDICTIONS_CTE, OUTCOMES_CTE) + """,
cells AS (SELECT run_id, label, prediction, count(*) AS n FROM pairs GROUP BY run_id, label, prediction),
frame AS (SELECT r.run_id, CAST(c.k AS DOUBLE) AS label
          FROM (SELECT DISTINCT run_id FROM cells) r, (SELECT unnest([0, 1, 2, 3]) AS k) c)
SELECT f.run_id, f.label,
       CAST(coalesce(sum(n) FILTER (WHERE prediction = 0), 0) AS BIGINT) AS pred_0,
       CAST(coalesce(sum(n) FILTER (WHERE prediction = 1), 0) AS BIGINT) AS pred_1,
       CAST(coalesce(sum(n) FILTER (WHERE prediction = 2), 0) AS BIGINT) AS pred_2,
       CAST(coalesce(sum(n) FILTER (WHERE prediction = 3), 0) AS BIGINT) AS pred_3
FROM frame f LEFT JOIN cells c ON c.run_id = f.run_id AND c.label = f.label
GROUP BY f.run_id, f.label
"""

UNUSABLE_STAY_SCORES_SQL = """
SELECT run_id, stay_id, margins, scored_at,
       CASE WHEN margins IS NULL THEN 'null_margins'
            WHEN len(margins) <> 4 THEN 'wrong_length'
            ELSE 'null_or_nan_margin' END AS reason
FROM stay_scores
WHERE margins IS NULL OR len(margins) <> 4 OR list_count(margins) <> 4
   OR list_bool_or(list_transform(margins, lambda m: isnan(m)))
"""

COMPARE_MAIL_RUNS_SQL = with_ctes(VALID_LABELS_CTE, MAIL_OUTCOMES_CTE) + """,
judged AS (SELECT run_id, mail_id, (margin > 0) = (label = 1) AS ok FROM mo)
SELECT a.run_id AS run_a, b.run_id AS run_b, count(*) AS mails,
       count(*) FILTER (a.ok AND b.ok) AS both_right, count(*) FILTER (a.ok AND NOT b.ok) AS only_a_right,
       count(*) FILTER (b.ok AND NOT a.ok) AS only_b_right, count(*) FILTER (NOT a.ok AND NOT b.ok) AS both_wrong
FROM judged a JOIN judged b ON a.mail_id = b.mail_id AND a.run_id < b.run_id GROUP BY ALL
"""

# The fit at a margin is the largest, over all starts up to it, of the smallest share of spam of any stretch
# from that start that reaches it.
CALIBRATED_MAIL_SCORES_SQL = with_ctes(VALID_LABELS_CTE, MAIL_OUTCOMES_CTE) + """,
steps AS (SELECT run_id, margin, pos + neg AS mails, pos AS spam, row_number() OVER (PARTITION BY run_id ORDER BY margin) AS i FROM per),
stretches AS (
  SELECT a.run_id, a.i, b.i AS k,
         sum(b.spam) OVER reach / sum(b.mails) OVER reach AS share
  FROM steps a JOIN steps b ON a.run_id = b.run_id AND a.i <= b.i WINDOW reach AS (PARTITION BY a.run_id, a.i ORDER BY b.i)),
lowest AS (SELECT run_id, k, min(share) OVER (PARTITION BY run_id, i ORDER BY k DESC) AS share FROM stretches)
SELECT t.run_id, t.margin + 0.0 AS margin, CAST(any_value(mails) AS BIGINT) AS mails, CAST(any_value(spam) AS BIGINT) AS spam,
       max(lowest.share) AS probability
FROM steps t JOIN lowest ON t.run_id = lowest.run_id AND t.i = lowest.k GROUP BY t.run_id, t.margin
"""
