"""Reference SQL (DuckDB dialect) for the listing jobs, used to test them.

Each constant states what the job of the same name returns, over views named
after the tables.  They are written for clarity, not speed.
"""

# The price text, outer spaces removed, as a double when it is a plain decimal number.
PRICE_VALUE = (
    "CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN TRY_CAST(trim(price) AS DOUBLE) END"
)

# The keyed 75/25 split: first hex digit of md5('12345:' || listing_id) in 0..b is train.
SIDE = (
    "CASE WHEN substr(md5('12345:' || CAST(listing_id AS VARCHAR)), 1, 1) <= 'b' "
    "THEN 'train' ELSE 'test' END"
)

VERSIONS = "(SELECT DISTINCT * FROM gem_listings)"

CURRENT = f"""(SELECT v.* FROM {VERSIONS} v
  JOIN (SELECT listing_id, max(revision) AS revision FROM gem_listings GROUP BY listing_id) t
  USING (listing_id, revision))"""

LOAD_LISTINGS_SQL = f"SELECT *, {PRICE_VALUE} AS price_value FROM {VERSIONS}"

LISTING_QUARANTINE_SQL = f"""
SELECT listing_id, revision, reasons FROM (
  SELECT listing_id, revision,
    list_filter([
      CASE WHEN {PRICE_VALUE} IS NULL THEN 'price' END,
      CASE WHEN cut IS NULL THEN 'cut' END,
      CASE WHEN color IS NULL THEN 'color' END,
      CASE WHEN clarity IS NULL THEN 'clarity' END,
      CASE WHEN carat IS NULL THEN 'carat' END,
      CASE WHEN depth IS NULL THEN 'depth' END], lambda r: r IS NOT NULL) AS reasons
  FROM {VERSIONS}) WHERE len(reasons) > 0
"""

UPSERT_CURRENT_LISTINGS_SQL = f"SELECT * FROM {CURRENT}"

CAST_PRICE_LABEL_SQL = f"SELECT listing_id, revision, price, {PRICE_VALUE} AS price_value FROM {VERSIONS}"

LISTING_EXAMPLES_SQL = f"""
SELECT listing_id, {PRICE_VALUE} AS label, [carat, depth, 1.0] AS features
FROM {CURRENT}
WHERE {PRICE_VALUE} IS NOT NULL AND carat IS NOT NULL AND depth IS NOT NULL
"""

KEYED_HOLDOUT_SPLIT_SQL = f"SELECT listing_id, revision, {SIDE} AS side FROM {VERSIONS}"

CATEGORY_COUNTS = f"""(
  SELECT column_name, level, count(*) AS rows FROM (
    SELECT 'cut' AS column_name, cut AS level FROM {CURRENT}
    UNION ALL SELECT 'color', color FROM {CURRENT}
    UNION ALL SELECT 'clarity', clarity FROM {CURRENT})
  WHERE level IS NOT NULL GROUP BY ALL)"""

LEVELS = f"""(
  SELECT column_name, level, rows,
    CAST(row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, level) - 1 AS INTEGER) AS idx,
    count(*) OVER (PARTITION BY column_name) AS k
  FROM {CATEGORY_COUNTS})"""

INDEX_CATEGORIES_SQL = f"SELECT column_name, level, rows, idx FROM {LEVELS}"


def _onehot(col: str) -> str:
    return f"""(SELECT CASE WHEN l.idx IS NULL THEN NULL ELSE
        list_transform(range(CAST(l.k - 1 AS BIGINT)), lambda i: CASE WHEN i = l.idx THEN 1.0 ELSE 0.0 END) END
      FROM {LEVELS} l WHERE l.column_name = '{col}' AND l.level = c.{col})"""


ONE_HOT_CATEGORIES_SQL = f"""
SELECT listing_id, {_onehot('cut')} AS cut_vec, {_onehot('color')} AS color_vec,
       {_onehot('clarity')} AS clarity_vec
FROM {CURRENT} c
"""

ASSEMBLE_LISTING_FEATURES_SQL = f"""
SELECT listing_id,
  CASE WHEN cut_vec IS NULL OR color_vec IS NULL OR clarity_vec IS NULL OR carat IS NULL OR depth IS NULL
       THEN NULL ELSE list_concat(cut_vec, color_vec, clarity_vec, [carat, depth]) END AS features
FROM (SELECT listing_id, carat, depth, {_onehot('cut')} AS cut_vec, {_onehot('color')} AS color_vec,
             {_onehot('clarity')} AS clarity_vec FROM {CURRENT} c)
"""

UNSEEN_HOLDOUT_LEVELS_SQL = f"""
WITH s AS (
  SELECT {SIDE} AS side, 'cut' AS column_name, cut AS level FROM {CURRENT}
  UNION ALL SELECT {SIDE}, 'color', color FROM {CURRENT}
  UNION ALL SELECT {SIDE}, 'clarity', clarity FROM {CURRENT})
SELECT column_name, level, count(*) FILTER (WHERE side = 'test') AS test_rows
FROM s WHERE level IS NOT NULL GROUP BY ALL
HAVING count(*) FILTER (WHERE side = 'train') = 0 AND count(*) FILTER (WHERE side = 'test') > 0
"""

LINE_FIT_BY_DEALER_SQL = f"""
WITH r AS (SELECT dealer_id, carat, {PRICE_VALUE} AS y FROM {CURRENT}
           WHERE {PRICE_VALUE} IS NOT NULL AND carat IS NOT NULL),
s AS (SELECT dealer_id, count(*) AS n, covar_pop(y, carat) AS cov, var_pop(carat) AS vx,
             avg(carat) AS mx, avg(y) AS my FROM r GROUP BY dealer_id)
SELECT s.dealer_id, d.dealer_name, n,
  CASE WHEN n >= 2 AND vx > 0 THEN cov / vx END AS slope,
  CASE WHEN n >= 2 AND vx > 0 THEN my - cov / vx * mx END AS intercept
FROM s JOIN dealers d USING (dealer_id)
"""


def _single_feature(where: str, keys: str) -> str:
    key_sel = f"{keys}, " if keys else ""
    group = f"GROUP BY {keys}" if keys else ""
    return f"""
WITH r AS (SELECT {key_sel}carat AS x, {PRICE_VALUE} AS y FROM {CURRENT} WHERE {where}),
s AS (SELECT {key_sel}count(*) AS n, avg(x) AS mx, avg(y) AS my, covar_pop(x, y) AS cov,
             var_pop(x) AS vx, var_pop(y) AS vy, avg(x * y) AS mxy, avg(x * x) AS mxx FROM r {group}),
c AS (SELECT * FROM s, (VALUES (0.0, true), (0.0, false), (1.0, true), (1.0, false)) t(elastic_net, fit_intercept)),
f AS (SELECT *,
  CASE WHEN vx > 0 AND vy > 0 THEN
    sign(CASE WHEN fit_intercept THEN cov ELSE mxy END)
    * greatest(abs(CASE WHEN fit_intercept THEN cov ELSE mxy END) - 0.1 * elastic_net * sqrt(vx), 0.0)
    / ((CASE WHEN fit_intercept THEN vx ELSE mxx END) + 0.1 * (1 - elastic_net) * vx / sqrt(vy)) END AS slope
  FROM c)
SELECT {key_sel}0.1 AS reg_param, elastic_net, fit_intercept, n, slope,
  CASE WHEN slope IS NULL THEN NULL WHEN fit_intercept THEN my - slope * mx ELSE 0.0 END AS intercept
FROM f
"""


FIT_SINGLE_FEATURE_MODELS_SQL = (
    "SELECT reg_param, elastic_net, fit_intercept, slope, intercept FROM ("
    + _single_feature(
        f"{SIDE} = 'train' AND {PRICE_VALUE} IS NOT NULL AND carat IS NOT NULL", ""
    )
    + ")"
)

SINGLE_FEATURE_MODELS_BY_CUT_SQL = (
    "SELECT cut, elastic_net, fit_intercept, n, slope, intercept FROM ("
    + _single_feature(f"cut IS NOT NULL AND {PRICE_VALUE} IS NOT NULL AND carat IS NOT NULL", "cut")
    + ")"
)

MODEL_ROWS = f"""(SELECT listing_id, dealer_id, cut, color, clarity, carat, depth, {PRICE_VALUE} AS label,
  {SIDE} AS side FROM {CURRENT}
  WHERE {PRICE_VALUE} IS NOT NULL AND cut IS NOT NULL AND color IS NOT NULL AND clarity IS NOT NULL
    AND carat IS NOT NULL AND depth IS NOT NULL)"""

FEATURE_STANDARDIZATION_STATS_SQL = f"""
WITH t AS (SELECT * FROM {MODEL_ROWS} WHERE side = 'train'),
n AS (SELECT count(*) AS n FROM t),
c AS (
  SELECT 'cut' AS column_name, cut AS level, count(*) AS rows FROM t GROUP BY ALL
  UNION ALL SELECT 'color', color, count(*) FROM t GROUP BY ALL
  UNION ALL SELECT 'clarity', clarity, count(*) FROM t GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, level) - 1 AS idx,
             count(*) OVER (PARTITION BY column_name) AS k FROM c)
SELECT column_name || '=' || level AS term, n, rows / n AS mean, sqrt(rows / n * (1 - rows / n)) AS std
FROM r, n WHERE idx < k - 1
UNION ALL SELECT 'carat', count(*), avg(carat), stddev_pop(carat) FROM t
UNION ALL SELECT 'depth', count(*), avg(depth), stddev_pop(depth) FROM t
UNION ALL SELECT 'label', count(*), avg(label), stddev_pop(label) FROM t
"""

PRICE_REVISION_CHANGES_SQL = f"""
WITH v AS (SELECT DISTINCT listing_id, revision, dealer_id, {PRICE_VALUE} AS p FROM gem_listings),
s AS (SELECT dealer_id, lag(p) OVER (PARTITION BY listing_id ORDER BY revision) AS old, p AS new
      FROM v WHERE p IS NOT NULL AND p > 0)
SELECT dealer_id, count(*) AS repricings, avg(100.0 * (new - old) / old) AS mean_pct_change,
  avg(CASE WHEN new < old THEN 1.0 ELSE 0.0 END) AS share_down
FROM s WHERE old IS NOT NULL GROUP BY dealer_id
"""

DEALER_LISTING_QUALITY_SQL = f"""
WITH v AS (
  SELECT dealer_id, list_filter([
      CASE WHEN {PRICE_VALUE} IS NULL THEN 'price' END,
      CASE WHEN cut IS NULL THEN 'cut' END,
      CASE WHEN color IS NULL THEN 'color' END,
      CASE WHEN clarity IS NULL THEN 'clarity' END,
      CASE WHEN carat IS NULL THEN 'carat' END,
      CASE WHEN depth IS NULL THEN 'depth' END], lambda r: r IS NOT NULL) AS reasons
  FROM {VERSIONS}),
t AS (SELECT dealer_id, count(*) AS versions, count(*) FILTER (WHERE len(reasons) > 0) AS quarantined
      FROM v GROUP BY dealer_id),
r AS (SELECT dealer_id, reason, count(*) AS n FROM (SELECT dealer_id, unnest(reasons) AS reason FROM v) GROUP BY ALL),
top AS (SELECT dealer_id, reason FROM (
  SELECT *, row_number() OVER (PARTITION BY dealer_id ORDER BY n DESC,
    list_position(['price', 'cut', 'color', 'clarity', 'carat', 'depth'], reason)) AS k FROM r) WHERE k = 1)
SELECT t.dealer_id, versions, quarantined, quarantined / versions AS share, top.reason AS top_reason
FROM t LEFT JOIN top USING (dealer_id)
"""

LISTING_TIME_TO_REPRICE_SQL = r"""
WITH versions AS (
  SELECT DISTINCT listing_id, revision, dealer_id, upper(trim(cut, concat(' ', chr(9), chr(10), chr(11), chr(12), chr(13)))) AS cut,
         listed_at, ingested_at
  FROM gem_listings
), waits AS (
  SELECT *, (epoch_us(ingested_at) - min(epoch_us(listed_at)) OVER (PARTITION BY listing_id))
            / 86400000000.0 AS days
  FROM versions
)
SELECT dealer_id, cut, count(*) AS n, avg(days) AS mean_days, median(days) AS median_days
FROM waits WHERE revision > 0 GROUP BY dealer_id, cut
"""
