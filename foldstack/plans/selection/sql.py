"""DuckDB reference queries used to test the feature selection jobs that do not fit a model."""

from foldstack.plans.sql import unpivot_cells_sql, pearson_sql

_FEATURES = f"""
features AS (
    SELECT * REPLACE (if(name = 'days_employed', nullif(number, 365243), number) AS number)
    FROM {unpivot_cells_sql("application_train", "sk_id_curr")}
    WHERE name <> 'target'),
summary AS (
    SELECT column_name AS feature, count(name) AS total, count(name) - count(number) - count(text) AS missing,
        count(DISTINCT number) + count(DISTINCT text) AS distinct_values
    FROM information_schema.columns LEFT JOIN features ON name = column_name
    WHERE table_name = 'application_train' AND column_name NOT IN ('sk_id_curr', 'target')
    GROUP BY column_name)"""


def _correlations_sql(numbers: str) -> str:
    return f"""
    correlations AS (
        SELECT b.name AS drop_feature, a.name AS corr_feature, {pearson_sql("a.number", "b.number")} AS corr_value,
            a.position < b.position AND abs(corr_value) > 0.9 AS flagged
        FROM {numbers} a JOIN {numbers} b USING (sk_id_curr)
        GROUP BY a.name, b.name, a.position, b.position)"""


_CORRELATIONS = _correlations_sql("(FROM features WHERE NOT is_text)")

FLAG_MISSING_FEATURES = f"""
WITH {_FEATURES}
SELECT feature, missing, missing / nullif(total, 0) AS missing_fraction, 10 * missing > 6 * total AS flagged
FROM summary
"""

FLAG_CONSTANT_FEATURES = f"""
WITH {_FEATURES}
SELECT feature, distinct_values, distinct_values = 1 AS flagged FROM summary
"""

FLAG_COLLINEAR_FEATURES = f"""
WITH {_FEATURES}, {_CORRELATIONS}
SELECT drop_feature, corr_feature, corr_value FROM correlations WHERE flagged
"""

FLAG_COLLINEAR_ONE_HOT = f"""
WITH {_FEATURES},
encoded AS (
    SELECT sk_id_curr, concat_ws('_', name, level) AS name, (is_text, position, coalesce(level, '')) AS position,
        if(is_text, (text IS NOT DISTINCT FROM level)::DOUBLE, number) AS number
    FROM features
    LEFT JOIN (SELECT DISTINCT name, text AS level FROM features WHERE text IS NOT NULL) USING (name)
    WHERE NOT is_text OR level IS NOT NULL),
{_correlations_sql("encoded")}
SELECT drop_feature, corr_feature, corr_value FROM correlations WHERE flagged
"""

COLLINEAR_HEATMAP_CELLS = f"""
WITH {_FEATURES}, {_CORRELATIONS}
SELECT corr_feature, drop_feature, corr_value
FROM correlations
WHERE corr_feature IN (SELECT corr_feature FROM correlations WHERE flagged)
    AND drop_feature IN (SELECT drop_feature FROM correlations WHERE flagged)
"""

APPLICATION_CORRELATION_MATRIX = f"""
WITH {_FEATURES},
names AS (
    SELECT column_name AS name FROM information_schema.columns
    WHERE table_name = 'application_train' AND column_name NOT IN ('sk_id_curr', 'target') AND data_type <> 'VARCHAR'),
measured AS (
    SELECT a.name AS feature_a, b.name AS feature_b, count(*) AS n, {pearson_sql("a.number", "b.number")} AS correlation
    FROM features a JOIN features b USING (sk_id_curr)
    WHERE a.number IS NOT NULL AND b.number IS NOT NULL
    GROUP BY a.name, b.name)
SELECT feature_a, feature_b, coalesce(n, 0) AS n, correlation
FROM (SELECT a.name AS feature_a, b.name AS feature_b FROM names a, names b)
LEFT JOIN measured USING (feature_a, feature_b)
"""

MISSING_FRACTION_HISTOGRAM = f"""
WITH {_FEATURES}
SELECT bin::INT AS bin, bin / 10 AS lower_edge, (bin + 1) / 10 AS upper_edge, count(feature) AS feature_count
FROM range(10) bins(bin) LEFT JOIN summary ON bin = least(9, 10 * missing // greatest(total, 1))
GROUP BY bin
"""

CARDINALITY_HISTOGRAM = f"""
WITH {_FEATURES},
extremes AS (SELECT *, min(distinct_values) OVER () AS low, max(distinct_values) OVER () AS high FROM summary),
binned AS (
    SELECT if(low = high, low - 0.5, low)::DOUBLE AS lo, if(low = high, high + 0.5, high)::DOUBLE AS hi,
        least(9, floor(10 * (distinct_values - lo) / (hi - lo))) AS own_bin, unnest(range(10)) AS bin
    FROM extremes)
SELECT bin::INT AS bin, lo + bin * (hi - lo) / 10 AS lower_edge, lo + (bin + 1) * (hi - lo) / 10 AS upper_edge,
    count(*) FILTER (own_bin = bin) AS feature_count
FROM binned
GROUP BY bin, lo, hi
"""

_FLAGS = f"""{_FEATURES}, {_CORRELATIONS},
flags AS (
    SELECT feature, 'missing' AS method FROM summary WHERE 10 * missing > 6 * total
    UNION SELECT feature, 'single_unique' FROM summary WHERE distinct_values = 1
    UNION SELECT drop_feature, 'collinear' FROM correlations WHERE flagged)"""

FEATURE_REMOVAL_PLAN = f"""
WITH {_FLAGS}
SELECT feature, string_agg(method, ',' ORDER BY method) AS methods, count(*)::INT AS method_count
FROM flags
GROUP BY feature
"""

PRUNED_APPLICATIONS = f"""
WITH {_FLAGS}
SELECT sk_id_curr, name AS feature, number AS number_value, text AS text_value
FROM features
WHERE name NOT IN (SELECT feature FROM flags)
"""
