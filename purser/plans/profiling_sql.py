"""DuckDB SQL equivalents of the profiling jobs."""

from purser.plans.inputs_sql import PASSENGERS

COLUMN_PROFILE_SQL = f"""
WITH layout AS (
    SELECT split_part(table_name, '_', 1) AS dataset, column_name, ordinal_position::INT AS column_no,
           CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' ELSE lower(data_type) END AS kind
    FROM information_schema.columns WHERE table_name IN ('train_passengers', 'score_passengers')
), known AS (
    SELECT dataset, column_name, count(*) AS n
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM ({PASSENGERS})) ON COLUMNS(* EXCLUDE (dataset))
          INTO NAME column_name VALUE cell)
    GROUP BY ALL
), sizes AS (SELECT dataset, count(*) AS n FROM ({PASSENGERS}) GROUP BY ALL)
SELECT dataset, column_name, column_no, kind AS data_type, coalesce(sizes.n, 0) AS n_rows,
       (count(*) OVER (PARTITION BY dataset))::INT AS n_columns,
       coalesce(known.n, 0) AS n_known, n_rows - n_known AS n_missing
FROM layout LEFT JOIN known USING (dataset, column_name) LEFT JOIN sizes USING (dataset)
"""

TEXT_COLUMN_SUMMARY_SQL = f"""
WITH layout AS (
    SELECT dataset, unnest(['full_name', 'sex', 'ticket', 'cabin', 'embarked']) AS column_name
    FROM (VALUES ('train'), ('score')) AS datasets(dataset)
), counts AS (
    SELECT dataset, column_name, cell, count(*) AS n
    FROM (UNPIVOT ({PASSENGERS}) ON full_name, sex, ticket, cabin, embarked INTO NAME column_name VALUE cell)
    GROUP BY ALL
)
SELECT dataset, column_name, coalesce(sum(n), 0)::BIGINT AS n_known, count(cell) AS n_distinct,
       first(cell ORDER BY n DESC, cell) AS top_value, max(n) AS top_count
FROM layout LEFT JOIN counts USING (dataset, column_name) GROUP BY ALL
"""

NUMERIC_COLUMN_SUMMARY_SQL = f"""
WITH layout AS (
    SELECT dataset, unnest(['pclass', 'age', 'sibsp', 'parch', 'fare']) AS column_name
    FROM (VALUES ('train'), ('score')) AS datasets(dataset)
), cells AS (UNPIVOT ({PASSENGERS}) ON pclass, age, sibsp, parch, fare INTO NAME column_name VALUE cell)
SELECT dataset, column_name, count(cell) AS n_known, sum(cell) AS total, avg(cell) AS mean,
       stddev_samp(cell) AS deviation, min(cell) AS lowest, median(cell) AS median, max(cell) AS highest
FROM layout LEFT JOIN cells USING (dataset, column_name) GROUP BY ALL
"""

CATEGORY_FREQUENCIES_SQL = f"""
SELECT dataset, column_name, category, count(*) AS n,
       row_number() OVER (PARTITION BY dataset, column_name ORDER BY count(*) DESC, category) AS place
FROM (UNPIVOT (SELECT * REPLACE (pclass::VARCHAR AS pclass) FROM ({PASSENGERS}))
      ON pclass, sex, embarked, cabin, ticket INTO NAME column_name VALUE category)
GROUP BY dataset, column_name, category
"""

MANIFEST_PREVIEW_SQL = f"""
WITH ends AS (
    SELECT 'head' AS side, * FROM ({PASSENGERS})
    QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY passenger_id) <= 5
    UNION ALL
    SELECT 'tail' AS side, * FROM ({PASSENGERS})
    QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY passenger_id DESC) <= 5
)
SELECT dataset, side, (row_number() OVER (PARTITION BY dataset, side ORDER BY passenger_id))::INT AS slot_no,
       * EXCLUDE (dataset, side)
FROM ends
"""
