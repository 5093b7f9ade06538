"""Inference with the saved neural networks in DuckDB SQL, using one join and one sum per layer."""

from purser.plans.features_sql import MINIMAL_FEATURES_SQL, WIDE_FEATURES_SQL


def _weight_sql(model: str, tensor: str, input_no: str = "1") -> str:
    return f"""coalesce((SELECT weight FROM network_weights w WHERE model_name = '{model}'
                         AND tensor_name = '{tensor}' AND unit_no = unit AND input_no = {input_no}), 0)"""


def _input_layer_sql(features_sql: str) -> str:
    return f"""
    SELECT passenger_id, generate_subscripts(x, 1) AS unit, unnest(x) AS output
    FROM (SELECT passenger_id, list_value(*COLUMNS(* EXCLUDE (passenger_id)))::DOUBLE[] AS x FROM ({features_sql}))
    WHERE list_count(x) = len(x)
    """


def _dense_layer_sql(
    input_sql: str,
    model: str,
    layer_no: int,
    n_units: int,
    activation: str = "greatest(z, 0)",
) -> str:
    return f"""
    SELECT passenger_id, unit, {activation} AS output
    FROM (SELECT passenger_id, unit,
                 sum(signal * {_weight_sql(model, f"w{layer_no}", "source")}) + max({_weight_sql(model, f"b{layer_no}")}) AS z
          FROM (SELECT passenger_id, unit AS source, output AS signal,
                       unnest(generate_series(1, {n_units})) AS unit FROM ({input_sql}))
          GROUP BY passenger_id, unit)
    """


def _output_layer_sql(
    features_sql: str, hidden_sql: str, model: str, layer_no: int
) -> str:
    return f"""
    SELECT passenger_id, output AS probability, (output > 0.5)::INT AS prediction
    FROM ({features_sql})
    LEFT JOIN ({_dense_layer_sql(hidden_sql, model, layer_no, 1, "1 / (1 + exp(least(-z, 700)))")}) USING (passenger_id)
    """


def small_network_scores(features_sql: str) -> str:
    """Build SQL that applies the saved 'batch_norm' network to a query of passenger_id and seven features."""
    gamma, mean, variance, beta = (
        _weight_sql("batch_norm", name)
        for name in ("gamma", "mean", "variance", "beta")
    )
    batch_norm_relu = (
        f"greatest({gamma} * (z - {mean}) / sqrt({variance} + 0.001) + {beta}, 0)"
    )
    return _output_layer_sql(
        features_sql,
        _dense_layer_sql(
            _input_layer_sql(features_sql), "batch_norm", 1, 10, batch_norm_relu
        ),
        "batch_norm",
        2,
    )


def deep_network_scores(features_sql: str) -> str:
    """Build SQL that applies the saved 'deep' network to a query of passenger_id and eighteen features."""
    hidden_sql = _input_layer_sql(features_sql)
    for layer_no, n_units in enumerate([40, 20, 10], start=1):
        hidden_sql = _dense_layer_sql(hidden_sql, "deep", layer_no, n_units)
    return _output_layer_sql(features_sql, hidden_sql, "deep", 4)


BATCH_NORM_CHECKPOINT_SCORING_SQL = small_network_scores(
    f"SELECT * EXCLUDE (dataset) FROM ({MINIMAL_FEATURES_SQL}) WHERE dataset = 'score'"
)

DEEP_CHECKPOINT_SCORING_SQL = deep_network_scores(
    f"SELECT * EXCLUDE (dataset) FROM ({WIDE_FEATURES_SQL}) WHERE dataset = 'score'"
)
