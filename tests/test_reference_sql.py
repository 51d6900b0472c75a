"""Each job against its reference SQL, evaluated by DuckDB over the same tables."""

import pytest
from compare import assert_same, duck

from slopewise.plans import estimates as est
from slopewise.plans import estimates_sql as est_sql
from slopewise.plans import examples as ex
from slopewise.plans import examples_sql as ex_sql
from slopewise.plans import listings as li
from slopewise.plans import listings_sql as li_sql

CASES = [
    (est.estimate_error_at_sale, est_sql.ESTIMATE_ERROR_AT_SALE_SQL, ["model_run"]),
    (li.load_listings, li_sql.LOAD_LISTINGS_SQL, ["listing_id", "revision"]),
    (li.listing_quarantine, li_sql.LISTING_QUARANTINE_SQL, ["listing_id", "revision"]),
    (li.upsert_current_listings, li_sql.UPSERT_CURRENT_LISTINGS_SQL, ["listing_id"]),
    (li.cast_price_label, li_sql.CAST_PRICE_LABEL_SQL, ["listing_id", "revision"]),
    (li.listing_examples, li_sql.LISTING_EXAMPLES_SQL, ["listing_id"]),
    (li.keyed_holdout_split, li_sql.KEYED_HOLDOUT_SPLIT_SQL, ["listing_id", "revision"]),
    (li.index_categories, li_sql.INDEX_CATEGORIES_SQL, ["column_name", "level"]),
    (li.one_hot_categories, li_sql.ONE_HOT_CATEGORIES_SQL, ["listing_id"]),
    (li.assemble_listing_features, li_sql.ASSEMBLE_LISTING_FEATURES_SQL, ["listing_id"]),
    (li.unseen_holdout_levels, li_sql.UNSEEN_HOLDOUT_LEVELS_SQL, ["column_name", "level"]),
    (li.line_fit_by_dealer, li_sql.LINE_FIT_BY_DEALER_SQL, ["dealer_id"]),
    (
        li.fit_single_feature_models,
        li_sql.FIT_SINGLE_FEATURE_MODELS_SQL,
        ["elastic_net", "fit_intercept"],
    ),
    (
        li.single_feature_models_by_cut,
        li_sql.SINGLE_FEATURE_MODELS_BY_CUT_SQL,
        ["cut", "elastic_net", "fit_intercept"],
    ),
    (li.listing_time_to_reprice, li_sql.LISTING_TIME_TO_REPRICE_SQL, ["dealer_id", "cut"]),
    (li.import_listings_csv, li_sql.LOAD_LISTINGS_SQL, ["listing_id", "revision"]),
    (
        est.compare_runs_on_shared_listings,
        est_sql.COMPARE_RUNS_ON_SHARED_LISTINGS_SQL,
        ["run_a", "run_b"],
    ),
    (li.price_revision_changes, li_sql.PRICE_REVISION_CHANGES_SQL, ["dealer_id"]),
    (li.dealer_listing_quality, li_sql.DEALER_LISTING_QUALITY_SQL, ["dealer_id"]),
    (li.feature_standardization_stats, li_sql.FEATURE_STANDARDIZATION_STATS_SQL, ["term"]),
    (ex.load_training_examples, ex_sql.LOAD_TRAINING_EXAMPLES_SQL, ["example_id"]),
    (ex.example_quarantine, ex_sql.EXAMPLE_QUARANTINE_SQL, ["example_id"]),
    (ex.score_examples_with_state, ex_sql.SCORE_EXAMPLES_WITH_STATE_SQL, ["example_id"]),
    (ex.features_minus_weights, ex_sql.FEATURES_MINUS_WEIGHTS_SQL, ["example_id"]),
    (ex.features_plus_weights, ex_sql.FEATURES_PLUS_WEIGHTS_SQL, ["example_id"]),
    (ex.scaled_features, ex_sql.SCALED_FEATURES_SQL, ["example_id"]),
    (ex.row_gradients, ex_sql.ROW_GRADIENTS_SQL, ["example_id"]),
    (ex.example_counts, ex_sql.EXAMPLE_COUNTS_SQL, ["series"]),
    (ex.feature_sums, ex_sql.FEATURE_SUMS_SQL, ["series"]),
    (ex.gradient_sum_by_series, ex_sql.GRADIENT_SUM_BY_SERIES_SQL, ["series"]),
    (ex.gradient_sum_at_zero, ex_sql.GRADIENT_SUM_AT_ZERO_SQL, ["m"]),
    (ex.feature_moments_by_series, ex_sql.FEATURE_MOMENTS_BY_SERIES_SQL, ["series"]),
    (ex.state_error_by_series, ex_sql.STATE_ERROR_BY_SERIES_SQL, ["series"]),
    (ex.series_drift_alert, ex_sql.SERIES_DRIFT_ALERT_SQL, ["series"]),
    (ex.batch_descent_whole_table, ex_sql.BATCH_DESCENT_WHOLE_TABLE_SQL, ["m"]),
    (ex.batch_descent_by_series, ex_sql.BATCH_DESCENT_BY_SERIES_SQL, ["series"]),
    (est.scored_pairs, est_sql.SCORED_PAIRS_SQL, ["estimate_id"]),
    (est.rmse_by_run, est_sql.RMSE_BY_RUN_SQL, ["model_run"]),
    (est.r2_by_run, est_sql.R2_BY_RUN_SQL, ["model_run"]),
    (est.explained_variance_by_run, est_sql.EXPLAINED_VARIANCE_BY_RUN_SQL, ["model_run"]),
    (est.estimate_residuals, est_sql.ESTIMATE_RESIDUALS_SQL, ["estimate_id"]),
    (est.holdout_metrics_by_run, est_sql.HOLDOUT_METRICS_BY_RUN_SQL, ["model_run"]),
    (
        est.metrics_by_country_and_run,
        est_sql.METRICS_BY_COUNTRY_AND_RUN_SQL,
        ["model_run", "country_code"],
    ),
    (est.residual_bins_by_run, est_sql.RESIDUAL_BINS_BY_RUN_SQL, ["model_run", "bin"]),
    (
        est.estimate_drift_by_run_and_month,
        est_sql.ESTIMATE_DRIFT_BY_RUN_AND_MONTH_SQL,
        ["model_run", "month"],
    ),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_dir, scale, job, sql, keys):
    folder = f"{data_dir}/{scale}"
    assert_same(job(spark, folder), duck(folder), sql, keys)


def test_price_per_carat_quartiles_are_within_rank_tolerance(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    con = duck(folder)
    exact = con.sql(f"""
        WITH c AS (SELECT * FROM {li_sql.CURRENT} WHERE carat > 0 AND {li_sql.PRICE_VALUE} IS NOT NULL),
        g AS (SELECT 'cut' AS column_name, upper(trim(cut)) AS grade, {li_sql.PRICE_VALUE} / carat AS ppc FROM c
              UNION ALL SELECT 'color', upper(trim(color)), {li_sql.PRICE_VALUE} / carat FROM c
              UNION ALL SELECT 'clarity', upper(trim(clarity)), {li_sql.PRICE_VALUE} / carat FROM c)
        SELECT column_name, grade, list_sort(list(ppc)) AS v FROM g
        WHERE grade IS NOT NULL AND grade <> '' GROUP BY ALL""").fetchall()
    got = {(r["column_name"], r["grade"]): r for r in li.listing_price_per_carat_by_grade(spark, folder).collect()}
    assert len(got) == len(exact)
    for col, grade, values in exact:
        r = got[(col, grade)]
        n = len(values)
        assert r["n"] == n
        for q, name in [(0.25, "p25"), (0.5, "median"), (0.75, "p75")]:
            lo = values[max(0, int(q * n - 0.01 * n) - 1)]
            hi = values[min(n - 1, int(q * n + 0.01 * n) + 1)]
            assert lo <= r[name] <= hi, (col, grade, name)


def test_residual_quantiles_are_within_rank_tolerance(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    residuals = {}
    for _, run, _, prediction, label in duck(folder).sql(est_sql.SCORED_PAIRS_SQL).fetchall():
        residuals.setdefault(run, []).append(label - prediction)
    found = est.residual_quantiles_by_run(spark, folder).collect()
    assert len(found) == 5 * len(residuals)
    for row in found:
        values = sorted(residuals[row.model_run])
        near = int(0.01 * len(values)) + 1
        place = int(row.q * len(values))
        assert row.n == len(values)
        assert values[max(0, place - near)] <= row.value <= values[min(len(values) - 1, place + near)]


def test_distinct_scored_listings_are_close(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    sql = "SELECT model_run, count(*), count(DISTINCT listing_id) FROM price_estimates GROUP BY 1"
    exact = {run: counts for run, *counts in duck(folder).sql(sql).fetchall()}
    found = est.approx_distinct_scored_listings_by_run(spark, folder).collect()
    assert {row.model_run for row in found} == exact.keys()
    for row in found:
        estimates, listings = exact[row.model_run]
        assert row.estimates == estimates and abs(row.listings - listings) <= 0.05 * listings
