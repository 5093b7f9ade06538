"""DuckDB SQL equivalents of the feature jobs that do not use random sampling."""

from purser.plans.cleaning_sql import (
    AGE_FILL_GROUP_MEDIAN_SQL,
    AGE_FILL_WITH_FALLBACK_SQL,
    FARE_FILL_FROM_SEGMENT_SQL,
    NAME_TITLES_SQL,
)
from purser.plans.inputs_sql import (
    MOST_FREQUENT_PORT,
    COMPLETE_CASES,
    PASSENGERS,
    TITLED_PASSENGERS,
)

ORDINAL_FEATURES_SQL = f"""
WITH prepared AS (
    SELECT p.*, trunc(ages.age) AS whole_age, coalesce(fare, median(fare) OVER (PARTITION BY dataset)) AS price,
           coalesce(embarked, ({MOST_FREQUENT_PORT})) AS port
    FROM ({TITLED_PASSENGERS}) p JOIN ({AGE_FILL_GROUP_MEDIAN_SQL}) ages USING (dataset, passenger_id)
)
SELECT dataset, passenger_id, pclass,
       CASE sex WHEN 'male' THEN 0 WHEN 'female' THEN 1 END AS sex_code,
       (whole_age > 16)::INT + (whole_age > 32)::INT + (whole_age > 48)::INT + (whole_age > 64)::INT AS age_band,
       (price > 7.91)::INT + (price > 14.454)::INT + (price > 31)::INT AS fare_band,
       CASE port WHEN 'S' THEN 0 WHEN 'C' THEN 1 WHEN 'Q' THEN 2 END AS port_code,
       CASE title_group WHEN 'Mr' THEN 1 WHEN 'Miss' THEN 2 WHEN 'Mrs' THEN 3 WHEN 'Master' THEN 4
                        WHEN 'Rare' THEN 5 ELSE 0 END AS title_code,
       coalesce(sibsp::BIGINT + parch = 0, false)::INT AS is_alone,
       try_cast(age_band::BIGINT * pclass AS INT) AS age_class
FROM prepared
"""

MINIMAL_FEATURES_SQL = f"""
SELECT dataset, passenger_id, CASE sex WHEN 'female' THEN 0 WHEN 'male' THEN 1 END AS sex_code,
       (coalesce(age, avg(age) OVER own) - min(age) OVER own)
           / coalesce(nullif(max(age) OVER own - min(age) OVER own, 0), 'inf') AS age_scaled,
       coalesce(sibsp, avg(sibsp) OVER own) AS sibsp, coalesce(parch, avg(parch) OVER own) AS parch,
       if(pclass = 1, 1, 0) AS pclass_1, if(pclass = 2, 1, 0) AS pclass_2, if(pclass = 3, 1, 0) AS pclass_3
FROM ({PASSENGERS}) WINDOW own AS (PARTITION BY dataset)
"""

WIDE_FEATURES_SQL = f"""
WITH fares AS MATERIALIZED (
    SELECT dataset, passenger_id, coalesce(fare, avg(fare) OVER (PARTITION BY dataset)) AS price
    FROM ({FARE_FILL_FROM_SEGMENT_SQL})
), fifths AS (SELECT dataset, quantile_cont(price, [0.2, 0.4, 0.6, 0.8]) AS edges FROM fares GROUP BY ALL),
prepared AS (
    SELECT p.* REPLACE (ages.age AS age), price, edges, field_group,
           regexp_replace(ticket[1], '[AWFL5-9]', '4') AS series
    FROM ({PASSENGERS}) p JOIN ({AGE_FILL_WITH_FALLBACK_SQL}) ages USING (dataset, passenger_id)
    JOIN ({NAME_TITLES_SQL}) USING (dataset, passenger_id) JOIN fares USING (dataset, passenger_id)
    JOIN fifths USING (dataset)
)
SELECT dataset, passenger_id, pclass, CASE sex WHEN 'male' THEN 0 WHEN 'female' THEN 1 END AS sex_code,
       (age - min(age) OVER own) / coalesce(nullif(max(age) OVER own - min(age) OVER own, 0), 'inf') AS age_scaled,
       sibsp::BIGINT + parch + 1 AS family_size,
       (1 + list_sum([(round(edge, 10) < round(price, 10))::INT FOR edge IN edges]))::INT AS fare_bin,
       CASE coalesce(embarked, 'S') WHEN 'S' THEN 0 WHEN 'C' THEN 1 WHEN 'Q' THEN 2 END AS port_code,
       if(series = '1', 1, 0) AS ticket_1, if(series = '2', 1, 0) AS ticket_2, if(series = '3', 1, 0) AS ticket_3,
       if(series = '4', 1, 0) AS ticket_4, if(series = 'C', 1, 0) AS ticket_c, if(series = 'P', 1, 0) AS ticket_p,
       if(series = 'S', 1, 0) AS ticket_s,
       if(field_group = 'Master', 1, 0) AS title_master, if(field_group = 'Miss', 1, 0) AS title_miss,
       if(field_group = 'Mr', 1, 0) AS title_mr, if(field_group = 'Mrs', 1, 0) AS title_mrs,
       if(field_group = 'Others', 1, 0) AS title_others
FROM prepared WINDOW own AS (PARTITION BY dataset)
"""

FORMULA_DESIGN_MATRIX_SQL = f"""
SELECT dataset, passenger_id, survived, 1 AS intercept, (pclass = 2)::INT AS class_2, (pclass = 3)::INT AS class_3,
       (sex = 'male')::INT AS male, (embarked = 'Q')::INT AS port_q, (embarked = 'S')::INT AS port_s,
       age, sibsp, parch
FROM ({COMPLETE_CASES})
"""
