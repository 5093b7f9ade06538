"""Brute-force exact nearest-neighbour search in DuckDB SQL."""

_HAS_FINITE_FEATURES = "isfinite(pclass + age + sibsp + parch + fare)"

NEAREST_PASSENGERS_SQL = f"""
WITH closest AS (
    SELECT s.passenger_id,
           (SELECT min({{'distance': round(abs(s.pclass::DOUBLE - t.pclass) + abs(s.age - t.age)
                                          + abs(s.sibsp::DOUBLE - t.sibsp) + abs(s.parch::DOUBLE - t.parch)
                                          + abs(s.fare - t.fare), 6),
                        'id': t.passenger_id, 'label': t.survived}}, 5)
            FROM train_passengers t WHERE {_HAS_FINITE_FEATURES}) AS best
    FROM score_passengers s WHERE {_HAS_FINITE_FEATURES}
)
SELECT passenger_id, position::INT AS neighbour_no, pair.id AS neighbour_id, pair.distance AS distance,
       pair.label AS survived
FROM (SELECT passenger_id, unnest(best) AS pair, generate_subscripts(best, 1) AS position FROM closest)
"""
