"""Reference SQL (DuckDB dialect) for the estimate-metric jobs, used to test them."""

from slopewise.plans.listings_sql import PRICE_VALUE

PAIRS = f"""(
  SELECT e.estimate_id, e.model_run, e.listing_id, e.predicted_price AS prediction, v.label, v.dealer_id
  FROM price_estimates e
  JOIN (SELECT DISTINCT listing_id, revision, dealer_id, {PRICE_VALUE} AS label FROM gem_listings) v
    USING (listing_id, revision)
  WHERE e.predicted_price IS NOT NULL AND v.label IS NOT NULL)"""

SCORED_PAIRS_SQL = f"SELECT estimate_id, model_run, listing_id, prediction, label FROM {PAIRS}"

RMSE_BY_RUN_SQL = f"""
SELECT model_run, count(*) AS n, avg((prediction - label)^2) AS mse, sqrt(avg((prediction - label)^2)) AS rmse
FROM {PAIRS} GROUP BY model_run
"""

R2_BY_RUN_SQL = f"""
SELECT model_run, count(*) AS n,
  CASE WHEN var_pop(label) > 0 THEN 1 - avg((label - prediction)^2) / var_pop(label) END AS r2
FROM {PAIRS} GROUP BY model_run
"""

EXPLAINED_VARIANCE_BY_RUN_SQL = f"""
WITH p AS (SELECT *, avg(label) OVER (PARTITION BY model_run) AS ybar FROM {PAIRS})
SELECT model_run, count(*) AS n, avg((prediction - ybar)^2) AS explained_variance FROM p GROUP BY model_run
"""

ESTIMATE_RESIDUALS_SQL = (
    f"SELECT estimate_id, model_run, prediction AS fitted, label - prediction AS residual FROM {PAIRS}"
)

HOLDOUT_METRICS_BY_RUN_SQL = f"""
WITH p AS (SELECT *, avg(label) OVER (PARTITION BY model_run) AS ybar FROM {PAIRS})
SELECT model_run, count(*) AS n, sqrt(avg((prediction - label)^2)) AS rmse,
  CASE WHEN var_pop(label) > 0 THEN 1 - avg((label - prediction)^2) / var_pop(label) END AS r2,
  avg((prediction - ybar)^2) AS explained_variance
FROM p GROUP BY model_run
"""

METRICS_BY_COUNTRY_AND_RUN_SQL = f"""
SELECT p.model_run, d.country_code, count(*) AS n, sqrt(avg((prediction - label)^2)) AS rmse,
  avg(prediction - label) AS bias
FROM {PAIRS} p LEFT JOIN dealers d USING (dealer_id) GROUP BY ALL
"""

RESIDUAL_BINS_BY_RUN_SQL = f"""
SELECT model_run, CAST(floor(prediction / 1000.0) AS BIGINT) AS bin, count(*) AS n,
  avg(label - prediction) AS mean_residual, sqrt(avg((label - prediction)^2)) AS rms_residual
FROM {PAIRS} GROUP BY ALL
"""

ESTIMATE_DRIFT_BY_RUN_AND_MONTH_SQL = f"""
SELECT model_run, CAST(date_trunc('month', CAST(timezone('UTC', scored_at) AS DATE)) AS DATE) AS month, count(*) AS n,
  sqrt(avg((prediction - label)^2)) AS rmse, avg(prediction - label) AS bias
FROM (SELECT p.*, e.scored_at FROM {PAIRS} p JOIN price_estimates e USING (estimate_id)) GROUP BY ALL
"""

COMPARE_RUNS_ON_SHARED_LISTINGS_SQL = f"""
WITH latest AS (
  SELECT p.listing_id, e.revision, p.model_run, p.prediction - p.label AS error
  FROM {PAIRS} p JOIN price_estimates e USING (estimate_id)
  QUALIFY row_number() OVER (PARTITION BY p.listing_id, e.revision, p.model_run
                             ORDER BY e.scored_at DESC, estimate_id DESC) = 1
)
SELECT a.model_run AS run_a, b.model_run AS run_b, count(*) AS n,
       sqrt(avg(a.error^2)) AS rmse_a, sqrt(avg(b.error^2)) AS rmse_b,
       count(*) FILTER (abs(a.error) < abs(b.error)) AS wins_a,
       count(*) FILTER (abs(b.error) < abs(a.error)) AS wins_b
FROM latest a JOIN latest b
  ON a.listing_id = b.listing_id AND a.revision = b.revision AND a.model_run < b.model_run
GROUP BY a.model_run, b.model_run
"""

ESTIMATE_ERROR_AT_SALE_SQL = f"""
WITH sales AS (SELECT * FROM listing_sales WHERE sold_price IS NOT NULL),
asked AS (
  SELECT listing_id, {PRICE_VALUE} AS asking
  FROM gem_listings JOIN sales USING (listing_id) WHERE ingested_at <= sold_at
  QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY revision DESC) = 1
), estimated AS (
  SELECT listing_id, model_run, predicted_price AS prediction, sold_price
  FROM price_estimates JOIN sales USING (listing_id)
  WHERE scored_at < sold_at AND predicted_price IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY listing_id, model_run ORDER BY scored_at DESC, estimate_id DESC) = 1
)
SELECT model_run, count(*) AS n, sqrt(avg((prediction - sold_price)^2)) AS rmse,
  avg(prediction - sold_price) AS bias, sqrt(avg((asking - sold_price)^2)) AS asking_rmse,
  count(*) FILTER (WHERE abs(prediction - sold_price) < abs(asking - sold_price)) AS wins
FROM estimated JOIN asked USING (listing_id) WHERE asking IS NOT NULL GROUP BY model_run
"""
