"""Reference SQL (DuckDB dialect) for the training-example jobs, used to test them.

The ordered trainers are tested against a plain sequential loop instead
(see the tests); the statements here cover checks, vector operations,
aggregates and full-batch descent.
"""

# A valid example: finite label and exactly 4 finite features.
VALID_WHERE = (
    "label IS NOT NULL AND isfinite(label) AND features IS NOT NULL AND len(features) = 4 "
    "AND list_bool_and(list_transform(features, lambda e: e IS NOT NULL AND isfinite(e)))"
)

VALID = f"(SELECT example_id, series, seq, label, features FROM training_examples WHERE {VALID_WHERE})"

REASONS = """list_filter([
    CASE WHEN label IS NULL THEN 'label_null' END,
    CASE WHEN label IS NOT NULL AND NOT isfinite(label) THEN 'label_not_finite' END,
    CASE WHEN features IS NULL THEN 'features_null' END,
    CASE WHEN features IS NOT NULL AND len(features) <> 4 THEN 'features_width' END,
    CASE WHEN features IS NOT NULL AND list_bool_or(list_transform(features,
         lambda e: e IS NULL OR NOT isfinite(e))) THEN 'features_bad_element' END],
  lambda r: r IS NOT NULL)"""

WITH_STATE = f"(SELECT v.*, s.weights AS w FROM {VALID} v JOIN model_states s USING (series))"

DOT = "(w[1]*features[1] + w[2]*features[2] + w[3]*features[3] + w[4]*features[4])"

LOAD_TRAINING_EXAMPLES_SQL = f"SELECT * FROM {VALID}"

EXAMPLE_QUARANTINE_SQL = f"""
SELECT example_id, series, reasons FROM (SELECT example_id, series, {REASONS} AS reasons
FROM training_examples) WHERE len(reasons) > 0
"""

SCORE_EXAMPLES_WITH_STATE_SQL = f"SELECT example_id, series, label, {DOT} AS prediction FROM {WITH_STATE}"

FEATURES_MINUS_WEIGHTS_SQL = f"""
SELECT example_id, [features[1]-w[1], features[2]-w[2], features[3]-w[3], features[4]-w[4]] AS diff
FROM {WITH_STATE}
"""

FEATURES_PLUS_WEIGHTS_SQL = f"""
SELECT example_id, [features[1]+w[1], features[2]+w[2], features[3]+w[3], features[4]+w[4]] AS total
FROM {WITH_STATE}
"""

SCALED_FEATURES_SQL = (
    "SELECT example_id, list_transform(features, lambda e: 2.0 * e) AS scaled FROM training_examples"
)

ROW_GRADIENTS_SQL = f"""
SELECT example_id, series, list_transform(features, lambda e: e * 2.0 * ({DOT} - label)) AS gradient
FROM (SELECT v.*, coalesce(s.weights, CAST([0, 0, 0, 0] AS DOUBLE[])) AS w FROM {VALID} v
      LEFT JOIN model_states s USING (series))
"""

EXAMPLE_COUNTS_SQL = f"""
SELECT series, count(*) AS rows_total, count(*) FILTER (WHERE {VALID_WHERE}) AS examples
FROM training_examples GROUP BY series
"""

FEATURE_SUMS_SQL = f"""
SELECT series, [sum(features[1]), sum(features[2]), sum(features[3]), sum(features[4])] AS sums
FROM {VALID} GROUP BY series
"""

GRADIENT_SUM_BY_SERIES_SQL = f"""
WITH g AS (SELECT series, list_transform(features, lambda e: e * 2.0 * ({DOT} - label)) AS g
  FROM (SELECT v.*, coalesce(s.weights, CAST([0, 0, 0, 0] AS DOUBLE[])) AS w FROM {VALID} v
        LEFT JOIN model_states s USING (series)))
SELECT series, count(*) AS m, [sum(g[1]), sum(g[2]), sum(g[3]), sum(g[4])] AS gradient_sum
FROM g GROUP BY series
"""

GRADIENT_SUM_AT_ZERO_SQL = f"""
SELECT count(*) AS m, [sum(-2.0*label*features[1]), sum(-2.0*label*features[2]),
  sum(-2.0*label*features[3]), sum(-2.0*label*features[4])] AS gradient_sum FROM {VALID}
"""

FEATURE_MOMENTS_BY_SERIES_SQL = f"""
SELECT series, count(*) AS m,
  [{", ".join(f"sum(features[{i}]*features[{j}])" for i in range(1, 5) for j in range(1, 5))}] AS xtx,
  [{", ".join(f"sum(label*features[{i}])" for i in range(1, 5))}] AS xty,
  sum(label*label) AS yty
FROM {VALID} GROUP BY series
"""

STATE_ERROR_BY_SERIES_SQL = f"""
SELECT series, count(*) AS n, sqrt(avg(({DOT} - label)^2)) AS rmse, avg({DOT} - label) AS bias
FROM {WITH_STATE} GROUP BY series
"""

# Full-batch descent as a recursive query over the per-series moments.
def _batch_descent(keys: str, step: float, epochs: int) -> str:
    key_sel = f"{keys}, " if keys else ""
    group = f"GROUP BY {keys}" if keys else ""
    join = f"USING ({keys})" if keys else "ON true"
    upd = ", ".join(
        f"d.w[{i}] - ({step} / m.m) * 2.0 * ("
        + " + ".join(f"m.xtx[{(i - 1) * 4 + j}] * d.w[{j}]" for j in range(1, 5))
        + f" - m.xty[{i}])"
        for i in range(1, 5)
    )
    return f"""
WITH RECURSIVE m AS (
  SELECT {key_sel}count(*) AS m,
    [{", ".join(f"sum(features[{i}]*features[{j}])" for i in range(1, 5) for j in range(1, 5))}] AS xtx,
    [{", ".join(f"sum(label*features[{i}])" for i in range(1, 5))}] AS xty
  FROM {VALID} {group}),
d AS (
  SELECT {key_sel}0 AS epoch, CAST([0, 0, 0, 0] AS DOUBLE[]) AS w FROM m
  UNION ALL
  SELECT {"d." + keys + ", " if keys else ""}d.epoch + 1, [{upd}] FROM d JOIN m {join} WHERE d.epoch < {epochs})
SELECT {key_sel}m.m, d.w AS weights FROM d JOIN m {join} WHERE d.epoch = {epochs}
"""


BATCH_DESCENT_WHOLE_TABLE_SQL = (
    "SELECT CAST(10 AS INTEGER) AS epochs, m, weights FROM (" + _batch_descent("", 0.01, 10) + ")"
)

BATCH_DESCENT_BY_SERIES_SQL = _batch_descent("series", 0.01, 10)

SERIES_DRIFT_ALERT_SQL = f"""
WITH e AS (SELECT series, seq > last_seq AS is_new, ({DOT} - label)^2 AS sq
           FROM (SELECT v.*, s.weights AS w, s.last_seq FROM {VALID} v JOIN model_states s USING (series))),
a AS (SELECT series, count(*) FILTER (WHERE NOT is_new) AS n_seen, sqrt(avg(sq) FILTER (WHERE NOT is_new)) AS rmse_seen,
             count(*) FILTER (WHERE is_new) AS n_new, sqrt(avg(sq) FILTER (WHERE is_new)) AS rmse_new
      FROM e GROUP BY series)
SELECT *, CASE WHEN rmse_seen > 0 THEN rmse_new / rmse_seen END AS ratio,
  CASE WHEN rmse_seen > 0 THEN rmse_new / rmse_seen END > 1.5 AS alert FROM a
"""
