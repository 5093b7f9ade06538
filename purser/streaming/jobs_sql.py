"""DuckDB reference queries for the expected output of the streaming jobs once all input is processed."""

from purser.plans.inputs_sql import LABELLED_SCORES, LATEST_UPDATES, TRAIN
from purser.plans.manifests_sql import MANIFEST_CSV_LOAD_SQL
from purser.plans.networks_sql import small_network_scores

STREAM_MANIFEST_LOAD_SQL = f"""
SELECT * EXCLUDE (reject_reason) FROM ({MANIFEST_CSV_LOAD_SQL}) WHERE reject_reason IS NULL
"""

_UPDATE_FEATURES = f"""
WITH fitted AS ({TRAIN})
SELECT passenger_id, CASE sex WHEN 'female' THEN 0 WHEN 'male' THEN 1 END AS sex_code,
       (coalesce(age, (SELECT avg(age) FROM fitted)) - (SELECT min(age) FROM fitted))
           / (SELECT coalesce(nullif(max(age) - min(age), 0), 'inf') FROM fitted) AS age_scaled,
       coalesce(sibsp, (SELECT avg(sibsp) FROM fitted)) AS sibsp,
       coalesce(parch, (SELECT avg(parch) FROM fitted)) AS parch,
       if(pclass = 1, 1, 0) AS pclass_1, if(pclass = 2, 1, 0) AS pclass_2, if(pclass = 3, 1, 0) AS pclass_3
FROM ({LATEST_UPDATES})
"""

STREAM_UPDATE_SCORING_SQL = f"""
SELECT passenger_id, update_id, probability, prediction
FROM ({LATEST_UPDATES}) JOIN ({small_network_scores(_UPDATE_FEATURES)}) USING (passenger_id)
"""

STREAM_RUN_ACCURACY_SQL = f"""
SELECT run_name, make_timestamp(epoch_us(scored_at))::DATE AS scored_on, count(*) AS n,
       count_if(probability > 0.5)::BIGINT AS n_predicted_1,
       count_if((probability > 0.5)::INT = survived)::BIGINT AS n_correct, n_correct / n AS accuracy
FROM ({LABELLED_SCORES}) WHERE scored_at IS NOT NULL GROUP BY run_name, scored_on
"""
