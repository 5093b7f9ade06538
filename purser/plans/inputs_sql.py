"""DuckDB SQL subqueries for the cleaned inputs, shared by the other ``*_sql`` modules."""

TRAIN = """
SELECT * REPLACE (CASE WHEN isfinite(age) THEN age END AS age, CASE WHEN isfinite(fare) THEN fare END AS fare)
FROM train_passengers
"""

SCORE = """
SELECT * REPLACE (CASE WHEN isfinite(age) THEN age END AS age, CASE WHEN isfinite(fare) THEN fare END AS fare)
FROM score_passengers
"""

PASSENGERS = f"""
SELECT 'train' AS dataset, * FROM ({TRAIN}) UNION ALL BY NAME SELECT 'score' AS dataset, * FROM ({SCORE})
"""

COMPLETE_CASES = f"""
SELECT * FROM ({PASSENGERS})
WHERE pclass IN (1, 2, 3) AND sex IN ('male', 'female') AND embarked IN ('C', 'Q', 'S')
  AND age IS NOT NULL AND sibsp IS NOT NULL AND parch IS NOT NULL
  AND (dataset = 'score' OR (full_name IS NOT NULL AND fare IS NOT NULL))
"""

MOST_FREQUENT_PORT = """
SELECT embarked FROM train_passengers WHERE embarked IS NOT NULL
GROUP BY embarked ORDER BY count(*) DESC, embarked LIMIT 1
"""

TITLED_PASSENGERS = rf"""
SELECT *,
       nullif(regexp_extract(full_name, ' ([A-Za-z]+)\.', 1), '') AS word_title,
       CASE WHEN word_title IN ('Lady', 'Countess', 'Capt', 'Col', 'Don', 'Dr', 'Major', 'Rev', 'Sir',
                                'Jonkheer', 'Dona') THEN 'Rare'
            WHEN word_title IN ('Mlle', 'Ms') THEN 'Miss'
            WHEN word_title = 'Mme' THEN 'Mrs'
            ELSE word_title END AS title_group
FROM ({PASSENGERS})
"""

RUN_SCORES = "SELECT DISTINCT * FROM run_scores WHERE isfinite(probability) AND probability BETWEEN 0 AND 1"

LABELLED_SCORES = f"SELECT * FROM ({RUN_SCORES}) JOIN ({TRAIN}) USING (passenger_id)"

LATEST_UPDATES = """
SELECT * REPLACE (CASE WHEN isfinite(age) THEN age END AS age, CASE WHEN isfinite(fare) THEN fare END AS fare)
FROM passenger_updates WHERE passenger_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
"""
