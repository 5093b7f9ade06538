"""DuckDB SQL equivalents of the model evaluation jobs."""

from purser.plans.inputs_sql import LABELLED_SCORES, RUN_SCORES, TRAIN

RUN_METRICS_SQL = f"""
SELECT *, (rank() OVER (ORDER BY accuracy DESC))::INT AS place
FROM (SELECT run_name, count(*) AS n, count_if((probability > 0.5)::INT = survived) / n AS accuracy,
             avg(-ln(greatest(if(survived = 1, probability, 1 - probability), 1e-15))) AS log_loss,
             avg(pow(survived - probability, 2)) AS squared_error
      FROM ({LABELLED_SCORES}) GROUP BY run_name)
"""

RUN_ROC_AUC_SQL = f"""
WITH ranked AS (
    SELECT run_name, survived,
           rank() OVER (PARTITION BY run_name ORDER BY probability)
               + (count(*) OVER (PARTITION BY run_name, probability) - 1) / 2 AS mid_rank
    FROM ({LABELLED_SCORES})
)
SELECT run_name, sum(survived)::BIGINT AS n_positive, sum(1 - survived)::BIGINT AS n_negative,
       (sum(survived * mid_rank) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
FROM ranked GROUP BY run_name
"""

RUN_THRESHOLD_CURVES_SQL = f"""
WITH points AS (
    SELECT DISTINCT run_name, dense_rank() OVER downwards AS point_no, probability AS threshold,
           (sum(survived) OVER downwards)::BIGINT AS tp, (sum(1 - survived) OVER downwards)::BIGINT AS fp,
           (sum(1 - survived) OVER run)::BIGINT - fp AS tn, (sum(survived) OVER run)::BIGINT - tp AS fn
    FROM ({LABELLED_SCORES})
    WINDOW run AS (PARTITION BY run_name), downwards AS (PARTITION BY run_name ORDER BY probability DESC)
)
SELECT run_name, point_no, threshold, tp AS true_positives, fp AS false_positives, tn AS true_negatives,
       fn AS false_negatives, tp / (tp + fp) AS "precision", tp / nullif(tp + fn, 0) AS recall,
       fp / nullif(fp + tn, 0) AS false_positive_rate, 2 * tp / (2 * tp + fp + fn) AS f1
FROM points
"""

ALIGNED_RUNS_SQL = f"""
SELECT passenger_id, logit.probability AS logit_probability, forest.probability AS forest_probability,
       (logit.probability > 0.5) = (forest.probability > 0.5) AS agree
FROM (SELECT * FROM ({RUN_SCORES}) WHERE run_name = 'logit_a') logit
FULL JOIN (SELECT * FROM ({RUN_SCORES}) WHERE run_name = 'forest_a') forest USING (passenger_id)
"""

SCORE_DENSITY_SQL = f"""
WITH spread AS (
    SELECT run_name, quantile_cont(probability, 0.75) - quantile_cont(probability, 0.25) AS middle,
           1.059 * least(stddev_samp(probability), nullif(middle, 0) / 1.349) * pow(count(*), -0.2) AS bandwidth,
           min(probability) - 3 * bandwidth AS lo, max(probability) + 3 * bandwidth AS hi
    FROM ({RUN_SCORES}) GROUP BY run_name HAVING count(DISTINCT probability) > 1
), grid AS (
    SELECT *, lo + point_no * (hi - lo) / 511 AS x FROM (SELECT *, unnest(range(512))::INT AS point_no FROM spread)
), curve AS (
    SELECT run_name, point_no, x, bandwidth,
           avg(exp(-pow((x - probability) / bandwidth, 2) / 2) / bandwidth / sqrt(2 * pi())) AS height
    FROM grid JOIN ({RUN_SCORES}) USING (run_name) GROUP BY ALL
)
SELECT run_name, point_no, x, bandwidth, if(height < 1e-12, 0, height) AS density FROM curve
"""

SCORE_AGE_SCATTER_SQL = f"""
WITH aged AS (SELECT *, min(age) OVER () AS lo, max(age) OVER () AS hi FROM ({TRAIN}) WHERE age IS NOT NULL)
SELECT run_name, least(floor(20 * probability), 19)::INT AS probability_bin,
       if(lo = hi, 0, least(floor(20 * (age - lo) / (hi - lo)), 19))::INT AS age_bin,
       count(*) AS n, sum(survived)::BIGINT AS survivors
FROM ({RUN_SCORES}) JOIN aged USING (passenger_id) GROUP BY ALL
"""
