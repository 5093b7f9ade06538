"""DuckDB reference queries for the non-iterative classifiers."""

from purser.plans.features_sql import ORDINAL_FEATURES_SQL

_LABELLED_FEATURES = f"""
SELECT f.dataset, f.passenger_id, survived,
       [f.pclass, sex_code, age_band, fare_band, port_code, title_code, is_alone, age_class] AS listed,
       list_count(listed) = 8 AS usable, if(usable, listed::DOUBLE[], NULL) AS x
FROM ({ORDINAL_FEATURES_SQL}) f
LEFT JOIN train_passengers t ON f.dataset = 'train' AND f.passenger_id = t.passenger_id
"""

BASELINE_SUBMISSION_SQL = (
    "SELECT passenger_id, if(sex = 'female', 1, 0) AS survived FROM score_passengers"
)

KNN_CLASSIFIER_SQL = f"""
WITH features AS MATERIALIZED ({_LABELLED_FEATURES}),
voters AS (
    SELECT asked.x,
           min({{'distance': sqrt(list_sum([pow(asked.x[i] - known.x[i], 2) FOR i IN range(1, 9)])),
                 'id': passenger_id, 'label': survived}}, 3) AS best
    FROM (SELECT DISTINCT x, 'train' AS dataset FROM features WHERE usable) asked
    JOIN (SELECT * FROM features WHERE usable) known USING (dataset)
    GROUP BY asked.x
)
SELECT dataset, passenger_id, list_sum([voter.label FOR voter IN best])::INT AS votes,
       best[-1].distance AS radius, (2 * votes > len(best))::INT AS prediction
FROM features LEFT JOIN voters USING (x)
"""

NAIVE_BAYES_CLASSIFIER_SQL = f"""
WITH features AS MATERIALIZED ({_LABELLED_FEATURES}),
cells AS (SELECT *, unnest(range(8)) AS feature, unnest(x) AS cell FROM features WHERE usable),
normals AS (
    SELECT survived AS label, feature, count(*) AS n, avg(cell) AS mean,
           var_pop(cell) + 1e-9 * (SELECT var_pop(cell) AS spread FROM cells WHERE dataset = 'train'
                                   GROUP BY feature ORDER BY spread DESC LIMIT 1) AS variance
    FROM cells WHERE dataset = 'train' GROUP BY survived, feature
), posterior AS (
    SELECT dataset, passenger_id,
           sum((2 * label - 1) * (ln(n) / 8 - pow(cell - mean, 2) / variance / 2 - ln(variance) / 2)) AS odds,
           1 / (1 + exp(least(-odds, 700))) AS chance
    FROM cells JOIN normals USING (feature) GROUP BY dataset, passenger_id
)
SELECT dataset, passenger_id, if(chance < 1e-12, 0, chance) AS probability, (chance > 0.5)::INT AS prediction
FROM features LEFT JOIN posterior USING (dataset, passenger_id)
"""
