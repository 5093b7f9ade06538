"""DuckDB SQL equivalents of the manifest jobs."""

from purser.plans.inputs_sql import LATEST_UPDATES, PASSENGERS, RUN_SCORES, SCORE, TRAIN

_FIELD = '("(?:[^"]|"")*"|[^",]*)'

# Deduplicated non-empty lines, with their parsed cells and a flag for valid quoting.
_LINES = rf"""
SELECT *, regexp_full_match(line, '{_FIELD}(,{_FIELD})*') AS is_well_quoted,
       [nullif(if(cell[1] = '"', replace(cell[2:-2], '""', '"'), cell), '')
        FOR cell IN regexp_extract_all(line || ',', '{_FIELD},', 1)] AS cells
FROM (SELECT DISTINCT file_name, line_no, if(starts_with(file_name, 'train'), 'train', 'score') AS dataset,
             regexp_replace(if(line_no = 1 AND unicode(line_text) = 65279, substr(line_text, 2), line_text), '\r$', '')
                 AS line
      FROM manifest_lines)
WHERE line <> ''
"""
_HEADERS = f"SELECT file_name, cells AS headings FROM ({_LINES}) WHERE line_no = 1 AND is_well_quoted"

# Validate and cast records. Expects a `split` CTE with each line's fields `f` in training schema order
# and any parse error in `fault`.
_VALIDATED_RECORDS = r"""
SELECT file_name, line_no, dataset, reject_reason, good[1]::BIGINT AS passenger_id, good[2]::INT AS survived,
       good[3]::INT AS pclass, good[4] AS full_name, good[5] AS sex, good[6]::DOUBLE AS age, good[7]::INT AS sibsp,
       good[8]::INT AS parch, good[9] AS ticket, good[10]::DOUBLE AS fare, good[11] AS cabin, good[12] AS embarked
FROM (
    SELECT *,
           CASE WHEN fault IS NOT NULL THEN fault
                WHEN NOT regexp_full_match(f[1], '[0-9]+') OR (f[1] IS NOT NULL AND try_cast(f[1] AS BIGINT) IS NULL)
                  OR list_bool_or([NOT regexp_full_match(x, '[0-9]+') OR try_cast(x AS INT) IS NULL
                                   FOR x IN [f[2], f[3], f[7], f[8]] IF x IS NOT NULL])
                  OR list_bool_or([NOT regexp_full_match(x, '[0-9]+(\.[0-9]+)?')
                                   OR NOT coalesce(isfinite(try_cast(x AS DOUBLE)), false)
                                   FOR x IN [f[6], f[10]] IF x IS NOT NULL]) THEN 'bad_number'
                WHEN f[1] IS NULL THEN 'missing_id'
                WHEN dataset = 'train' AND coalesce(try_cast(f[2] AS INT), 2) > 1 THEN 'bad_label'
           END AS reject_reason,
           if(reject_reason IS NULL, f, NULL) AS good
    FROM split
)
"""

MANIFEST_CSV_LOAD_SQL = f"""
WITH split AS (
    SELECT *, if(dataset = 'train', cells, cells[:1] || [NULL] || cells[2:]) AS f,
           CASE WHEN NOT is_well_quoted THEN 'quoting' WHEN len(f) <> 12 THEN 'field_count' END AS fault
    FROM ({_LINES}) WHERE line_no <> 1
)
{_VALIDATED_RECORDS}
"""

MANIFEST_LOAD_BY_HEADER_SQL = f"""
WITH named AS (
    SELECT *, ['PassengerId', if(dataset = 'train', 'Survived', NULL), 'Pclass', 'Name', 'Sex', 'Age', 'SibSp',
               'Parch', 'Ticket', 'Fare', 'Cabin', 'Embarked'] AS required
    FROM ({_LINES}) LEFT JOIN ({_HEADERS}) USING (file_name) WHERE line_no <> 1
), split AS (
    SELECT *, [if(name IS NULL, NULL, cells[list_position(headings, name)]) FOR name IN required] AS f,
           CASE WHEN list_sort([name FOR name IN headings IF list_contains(required, name)])
                     IS DISTINCT FROM list_sort(list_distinct(required)) THEN 'bad_header'
                WHEN NOT is_well_quoted THEN 'quoting'
                WHEN len(cells) <> len(headings) THEN 'field_count' END AS fault
    FROM named
)
{_VALIDATED_RECORDS}
"""

CSV_INFERRED_SCHEMA_SQL = rf"""
WITH columns AS (
    SELECT file_name, len(headings) AS width, generate_subscripts(headings, 1)::INT AS column_no,
           unnest(headings) AS column_name
    FROM ({_HEADERS})
), fields AS (
    SELECT file_name, column_no, column_name, cells[column_no] AS field,
           CASE WHEN cells IS NULL THEN 'no line'
                WHEN field IS NULL OR field IN ('NaN', 'nan', 'NA', 'N/A', 'n/a', 'NULL', 'null') THEN 'missing'
                WHEN regexp_full_match(field, '[+-]?[0-9]+') AND try_cast(field AS BIGINT) IS NOT NULL THEN 'integer'
                WHEN regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'decimal'
                ELSE 'text' END AS kind
    FROM columns LEFT JOIN (SELECT *, len(cells) AS width FROM ({_LINES}) WHERE line_no <> 1 AND is_well_quoted)
    USING (file_name, width)
), counts AS (
    SELECT file_name, column_no, column_name,
           count(*) FILTER (kind = 'missing') AS n_missing, count(*) FILTER (kind = 'integer') AS n_integer,
           count(*) FILTER (kind = 'decimal') AS n_decimal, count(*) FILTER (kind = 'text') AS n_text
    FROM fields GROUP BY ALL
)
SELECT file_name, column_no, column_name,
       CASE WHEN n_text > 0 THEN 'string' WHEN n_integer > 0 AND n_decimal = 0 THEN 'bigint' ELSE 'double' END
           AS data_type,
       n_missing, n_integer, n_decimal, n_text
FROM counts
"""

MANIFEST_UPSERT_SQL = f"""
SELECT * FROM ({SCORE}) ANTI JOIN passenger_updates USING (passenger_id)
UNION ALL BY NAME
SELECT * EXCLUDE (changed_at) FROM ({LATEST_UPDATES})
"""

STACKED_MANIFEST_SQL = PASSENGERS

FARE_SORTED_EXPORT_SQL = f"""
SELECT row_number() OVER (ORDER BY fare DESC NULLS LAST, passenger_id) - 1 AS row_no,
       passenger_id, full_name, ticket, fare
FROM ({TRAIN})
"""

MANIFEST_WITH_SCORES_SQL = f"""
SELECT p.*, (probability > 0.5)::INT AS prediction
FROM ({TRAIN}) p LEFT JOIN (SELECT * FROM ({RUN_SCORES}) WHERE run_name = 'logit_a') USING (passenger_id)
"""
