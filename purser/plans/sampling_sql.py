"""DuckDB SQL equivalents of the fold and batch assignment jobs."""

STRATIFIED_FOLDS_SQL = """
SELECT passenger_id, survived, (ntile(5) OVER own - 1)::INT AS fold_of_5, (ntile(3) OVER own - 1)::INT AS fold_of_3
FROM train_passengers WINDOW own AS (PARTITION BY survived ORDER BY passenger_id)
"""

TRAINING_BATCHES_SQL = """
SELECT passenger_id, row_no // 16 AS batch_no, (row_no % 16)::INT AS slot_no
FROM (SELECT passenger_id, row_number() OVER (ORDER BY passenger_id) - 1 AS row_no FROM train_passengers)
QUALIFY count(*) OVER (PARTITION BY row_no // 16) = 16
"""
