"""DuckDB SQL equivalents of the exploratory analysis jobs."""

from purser.plans.cleaning_sql import AGE_FILL_GROUP_MEDIAN_SQL
from purser.plans.inputs_sql import (
    MOST_FREQUENT_PORT,
    COMPLETE_CASES,
    TITLED_PASSENGERS,
    TRAIN,
)

SURVIVAL_RATE_BY_TITLE_SQL = f"""
SELECT title_group AS title, count(*) AS n, sum(survived)::BIGINT AS survivors, survivors / n AS rate,
       (rank() OVER (ORDER BY sum(survived) / count(*) DESC))::INT AS place
FROM ({TITLED_PASSENGERS}) WHERE dataset = 'train' AND title_group IS NOT NULL GROUP BY title_group
"""

SURVIVAL_RATE_BY_FEATURE_SQL = f"""
WITH features AS (
    SELECT survived, pclass::VARCHAR AS pclass, sex, sibsp::VARCHAR AS sibsp, parch::VARCHAR AS parch,
           (p.sibsp::BIGINT + p.parch + 1)::VARCHAR AS family_size, if(family_size = '1', '1', '0') AS is_alone,
           coalesce(embarked, ({MOST_FREQUENT_PORT})) AS embarked
    FROM train_passengers p
)
SELECT feature, category, count(*) AS n, sum(survived)::BIGINT AS survivors, survivors / n AS rate,
       (rank() OVER (PARTITION BY feature ORDER BY sum(survived) / count(*) DESC))::INT AS place
FROM (UNPIVOT features ON COLUMNS(* EXCLUDE (survived)) INTO NAME feature VALUE category)
GROUP BY feature, category
"""

# Requires the CTEs "measured" (x, survived) and "cut" (bin edges, including the outer bounds).
_RATE_PER_BAND = """
bands AS (SELECT edges, unnest(range(len(edges) - 1))::INT AS band_no FROM cut WHERE edges[1] IS NOT NULL),
banded AS (
    SELECT survived, (SELECT count(*) FROM bands WHERE band_no > 0 AND edges[band_no + 1] < x) AS band_no
    FROM measured
)
SELECT band_no, edges[band_no + 1] AS lower_edge, edges[band_no + 2] AS upper_edge, count(survived) AS n,
       coalesce(sum(survived), 0)::BIGINT AS survivors, avg(survived) AS rate
FROM bands LEFT JOIN banded USING (band_no) GROUP BY ALL
"""

SURVIVAL_BY_AGE_BAND_SQL = f"""
WITH measured AS (
    SELECT trunc(ages.age) AS x, survived
    FROM ({AGE_FILL_GROUP_MEDIAN_SQL}) ages JOIN train_passengers USING (passenger_id)
    WHERE dataset = 'train' AND ages.age IS NOT NULL
), cut AS (
    SELECT [lo - 0.001 * (hi - lo)] || [lo + j * (hi - lo) / 5 FOR j IN [1, 2, 3, 4]] || [hi] AS edges
    FROM (SELECT min(x) AS lo, max(x) AS hi FROM measured)
), {_RATE_PER_BAND}
"""

SURVIVAL_BY_FARE_QUARTILE_SQL = f"""
WITH measured AS (SELECT fare AS x, survived FROM train_passengers WHERE isfinite(fare)),
cut AS (SELECT quantile_cont(x, [0, 0.25, 0.5, 0.75, 1]) AS edges FROM measured), {_RATE_PER_BAND}
"""

TITLE_SEX_CROSSTAB_SQL = f"""
WITH counts AS (
    SELECT word_title AS title, sex, count(*) AS n FROM ({TITLED_PASSENGERS})
    WHERE dataset = 'train' AND word_title IS NOT NULL AND sex IS NOT NULL GROUP BY ALL
), cells AS (SELECT DISTINCT title, unnest((SELECT list(DISTINCT sex) FROM counts)) AS sex FROM counts)
SELECT title, sex, coalesce(n, 0) AS n FROM cells LEFT JOIN counts USING (title, sex)
"""

TITLE_GROUP_MEANS_SQL = f"""
SELECT dataset, coalesce(title_group, 'NA') AS title, count(*) AS n, avg(survived) AS mean_survived,
       avg(pclass) AS mean_pclass, avg(age) AS mean_age, avg(sibsp) AS mean_sibsp, avg(parch) AS mean_parch,
       avg(fare) AS mean_fare, avg(sibsp::BIGINT + parch) AS mean_relatives
FROM ({TITLED_PASSENGERS}) GROUP BY ALL
"""

SURVIVAL_SHARES_BY_SEGMENT_SQL = f"""
SELECT segment, survived, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY segment) AS share
FROM (SELECT survived, unnest(['all', sex, sex || if(pclass = 3, '_low', '_high')]) AS segment
      FROM ({COMPLETE_CASES}) WHERE dataset = 'train')
GROUP BY segment, survived
"""

AGE_HISTOGRAMS_SQL = """
WITH ages AS (
    SELECT age, unnest(['survived', 'survived/pclass', 'pclass/sex']) AS facet_by,
           unnest([survived::VARCHAR, survived || '/' || pclass, pclass || '/' || sex]) AS facet
    FROM train_passengers WHERE isfinite(age)
), spans AS (
    SELECT facet_by, facet, if(min(age) = max(age), 0.5, 0) AS pad, min(age) - pad AS lo, max(age) + pad AS hi
    FROM ages WHERE facet IS NOT NULL GROUP BY facet_by, facet
), counts AS (
    SELECT facet_by, facet, least(floor(20 * (age - lo) / (hi - lo)), 19)::INT AS bin_no, count(*) AS n
    FROM ages JOIN spans USING (facet_by, facet) GROUP BY ALL
)
SELECT facet_by, facet, bin_no, lo + bin_no * (hi - lo) / 20 AS lower_edge,
       lo + (bin_no + 1) * (hi - lo) / 20 AS upper_edge, coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(20))::INT AS bin_no FROM spans) LEFT JOIN counts USING (facet_by, facet, bin_no)
"""

MEAN_FARE_FACETS_SQL = f"""
SELECT embarked, survived, sex, count(*) AS n, count(fare) AS n_fares, avg(fare) AS mean_fare
FROM ({TRAIN}) WHERE embarked IS NOT NULL AND sex IS NOT NULL GROUP BY ALL
"""

AGE_DENSITY_BY_CLASS_SQL = f"""
WITH ages AS (SELECT pclass, age AS own_age FROM ({COMPLETE_CASES}) WHERE dataset = 'train'),
grid AS (
    SELECT pclass, stddev_samp(own_age) * pow(count(*), -0.2) AS h, min(own_age) AS lo,
           max(own_age) - min(own_age) AS span, unnest(range(1000))::INT AS point_no
    FROM ages GROUP BY pclass HAVING count(DISTINCT own_age) > 1
), curve AS (
    SELECT pclass, point_no, age, avg(exp(-pow((age - own_age) / h, 2) / 2) / h / sqrt(2 * pi())) AS height
    FROM (SELECT *, lo - span / 2 + point_no * 2 * span / 999 AS age FROM grid) JOIN ages USING (pclass)
    GROUP BY ALL
)
SELECT pclass, point_no, age, if(height < 1e-12, 0, height) AS density FROM curve
"""

TICKET_GROUP_STATS_SQL = f"""
WITH parties AS (
    SELECT ticket, count(*) AS group_size, median(age) AS group_median_age, avg(fare) AS group_mean_fare
    FROM ({TRAIN}) GROUP BY ticket
)
SELECT passenger_id, ticket, group_size, group_median_age, group_mean_fare,
       fare / nullif(avg(fare) OVER (), 0) AS fare_ratio
FROM ({TRAIN}) LEFT JOIN parties USING (ticket)
"""
