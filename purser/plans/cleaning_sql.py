"""DuckDB SQL equivalents of the data cleaning jobs."""

from purser.plans.inputs_sql import (
    MOST_FREQUENT_PORT,
    PASSENGERS,
    TITLED_PASSENGERS,
    TRAIN,
)

NAME_TITLES_SQL = rf"""
SELECT dataset, passenger_id, word_title, title_group,
       regexp_replace(string_split(string_split(full_name, ',')[2], '.')[1],
                      '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS field_title,
       CASE WHEN field_title IN ('Master', 'Mr', 'Miss', 'Mrs') THEN field_title
            WHEN field_title = 'Mlle' THEN 'Miss'
            WHEN field_title IN ('Mme', 'Lady', 'Ms') THEN 'Mrs'
            ELSE 'Others' END AS field_group
FROM ({TITLED_PASSENGERS})
"""

AGE_FILL_GROUP_MEDIAN_SQL = f"""
WITH medians AS (
    SELECT dataset, sex, pclass, trunc(2 * median(age) + 0.5) / 2 AS usual FROM ({PASSENGERS}) GROUP BY ALL
)
SELECT dataset, passenger_id, coalesce(p.age, usual) AS age, p.age IS NULL AND usual IS NOT NULL AS was_filled
FROM ({PASSENGERS}) p LEFT JOIN medians USING (dataset, sex, pclass)
"""

AGE_FILL_WITH_FALLBACK_SQL = f"""
WITH narrow AS (SELECT dataset, sibsp, parch, pclass, median(age) AS of_group FROM ({PASSENGERS}) GROUP BY ALL),
     wide AS (SELECT dataset, median(age) AS overall FROM ({PASSENGERS}) GROUP BY ALL)
SELECT dataset, passenger_id, coalesce(p.age, of_group, overall) AS age,
       CASE WHEN p.age IS NOT NULL THEN 'known' WHEN of_group IS NOT NULL THEN 'group'
            WHEN overall IS NOT NULL THEN 'overall' ELSE 'none' END AS age_source
FROM ({PASSENGERS}) p LEFT JOIN narrow USING (dataset, sibsp, parch, pclass) LEFT JOIN wide USING (dataset)
"""

FARE_FILL_FROM_SEGMENT_SQL = f"""
WITH segment AS (
    SELECT dataset, median(fare) AS usual FROM ({PASSENGERS})
    WHERE ticket = '3' AND pclass = 3 AND (embarked = 'S' OR embarked IS NULL) GROUP BY ALL
)
SELECT dataset, passenger_id, coalesce(p.fare, usual) AS fare, p.fare IS NULL AND usual IS NOT NULL AS was_filled
FROM ({PASSENGERS}) p LEFT JOIN segment USING (dataset)
"""

FITTED_FILL_AND_SCALE_SQL = f"""
WITH filled AS (
    SELECT dataset, passenger_id, coalesce(age, (SELECT avg(age) FROM ({TRAIN}))) AS age,
           coalesce(fare, (SELECT median(fare) FROM ({TRAIN}))) AS fare,
           coalesce(embarked, ({MOST_FREQUENT_PORT})) AS embarked
    FROM ({PASSENGERS})
), fitted AS (SELECT * FROM filled WHERE dataset = 'train')
SELECT *,
       (age - (SELECT min(age) FROM fitted)) / (SELECT coalesce(nullif(max(age) - min(age), 0), 'inf') FROM fitted)
           AS age_unit,
       (fare - (SELECT avg(fare) FROM fitted)) / (SELECT coalesce(nullif(stddev_pop(fare), 0), 'inf') FROM fitted)
           AS fare_z
FROM filled
"""

LABEL_ENCODED_COLUMNS_SQL = f"""
WITH codes AS (
    SELECT name, cell, row_number() OVER (PARTITION BY name ORDER BY cell) - 1 AS code
    FROM (UNPIVOT train_passengers ON sex, embarked, cabin, ticket INTO NAME name VALUE cell) GROUP BY name, cell
)
SELECT dataset, passenger_id,
       (SELECT code FROM codes WHERE name = 'sex' AND cell = sex) AS sex_code,
       (SELECT code FROM codes WHERE name = 'embarked' AND cell = embarked) AS embarked_code,
       (SELECT code FROM codes WHERE name = 'cabin' AND cell = cabin) AS cabin_code,
       (SELECT code FROM codes WHERE name = 'ticket' AND cell = ticket) AS ticket_code
FROM ({PASSENGERS})
"""

CODED_SEX_AND_PORT_SQL = f"""
SELECT dataset, passenger_id, codes[sex] AS sex, codes[embarked] AS embarked
FROM (SELECT *, map(['male', 'female', 'S', 'C', 'Q'], [0, 1, 0, 1, 2]) AS codes FROM ({PASSENGERS}))
"""

BINARIZED_COLUMNS_SQL = f"""
WITH passengers AS (
    SELECT *, CASE sign(sibsp::BIGINT + parch) WHEN 0 THEN 'Yes' WHEN 1 THEN 'No' END AS travelled_alone
    FROM ({PASSENGERS})
), classes AS (
    SELECT min(survived) AS first_label, max(survived) AS second_label,
           min(travelled_alone) AS first_answer, max(travelled_alone) AS second_answer
    FROM passengers WHERE dataset = 'train'
)
SELECT dataset, passenger_id,
       survived, CASE survived WHEN first_label THEN 0 WHEN second_label THEN 1 END AS survived_flag,
       travelled_alone,
       CASE travelled_alone WHEN first_answer THEN 0 WHEN second_answer THEN 1 END AS travelled_alone_flag
FROM passengers, classes
"""
