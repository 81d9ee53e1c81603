"""DuckDB reference queries for the deterministic car jobs, used as expected results in tests."""

from foldstack.plans.sql import (
    CAR_MISSING_TOKENS_SQL,
    unpivot_cells_sql,
    clean_table_sql,
    pearson_sql,
)

_CELLS = f"""
names AS (
    SELECT column_name AS name, data_type = 'VARCHAR' AS is_text
    FROM information_schema.columns
    WHERE table_name = 'cars' AND column_name <> 'car_id'),
attributes AS {unpivot_cells_sql("cars", "car_id", CAR_MISSING_TOKENS_SQL)},
numbers AS (
    SELECT car_id, name, number FROM attributes WHERE NOT is_text
    UNION ALL
    SELECT car_id, 'log_price', CASE WHEN number > -1 THEN ln(1 + number) END FROM attributes WHERE name = 'price'),
distributions AS (
    SELECT name AS feature, number FROM numbers
    WHERE name IN ('price', 'log_price', 'horsepower') AND number IS NOT NULL),
prices AS (SELECT car_id, number AS price FROM numbers WHERE name = 'price')"""

CAR_NULL_REPORT = f"""
WITH {_CELLS}
SELECT name AS column_name, count(*) - count(number) - count(text) AS missing, missing / count(*) AS ratio,
    row_number() OVER (ORDER BY missing DESC, name)::INT AS place
FROM attributes
GROUP BY name
HAVING missing > 0
"""

CAR_HISTOGRAMS = f"""
WITH {_CELLS},
bounds AS (
    SELECT feature, count(*) AS n, if(min(number) = max(number), 0.5, 0) AS margin,
        min(number) - margin AS lo, max(number) + margin AS hi
    FROM distributions
    GROUP BY feature),
binned AS (
    SELECT feature, least(99, floor(100 * (number - lo) / (hi - lo))) AS bin, count(*) AS cars
    FROM distributions JOIN bounds USING (feature)
    GROUP BY ALL)
SELECT feature, bin::INT AS bin, lo + bin * (hi - lo) / 100 AS lower_edge,
    lo + (bin + 1) * (hi - lo) / 100 AS upper_edge, coalesce(cars, 0) AS car_count,
    car_count / (n * (hi - lo) / 100) AS density
FROM (SELECT *, unnest(range(100)) AS bin FROM bounds) LEFT JOIN binned USING (feature, bin)
"""

CAR_DENSITY_CURVES = f"""
WITH {_CELLS},
bounds AS (
    SELECT feature, stddev_samp(number) * pow(count(*), -0.2) AS h,
        min(number) - 3 * h AS lo, max(number) + 3 * h AS hi
    FROM distributions
    GROUP BY feature
    HAVING min(number) < max(number)),
grid AS (SELECT *, lo + point * (hi - lo) / 99 AS x FROM (SELECT *, unnest(range(100)) AS point FROM bounds)),
curves AS (
    SELECT feature, point, x, h, avg(exp(-pow((x - number) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS height
    FROM grid JOIN distributions USING (feature)
    GROUP BY ALL)
SELECT feature, point::INT AS point, x, if(height < 1e-100, 0, height) AS density, h AS bandwidth FROM curves
"""

CAR_CORRELATION_MATRIX = f"""
WITH {_CELLS},
padded AS (
    FROM numbers UNION ALL SELECT NULL, name, NULL FROM names WHERE NOT is_text
    UNION ALL SELECT NULL, 'log_price', NULL)
SELECT a.name AS feature_a, b.name AS feature_b, count(a.number + b.number) AS n,
    {pearson_sql("a.number", "b.number")} AS correlation
FROM padded a JOIN padded b ON a.car_id IS NOT DISTINCT FROM b.car_id
GROUP BY ALL
"""

CAR_PRICE_TREND_LINES = f"""
WITH {_CELLS}
SELECT name AS predictor, count(number + price) AS n,
    CASE WHEN count(DISTINCT number) FILTER (price IS NOT NULL) > 1 THEN regr_slope(price, number) END AS slope,
    regr_avgy(price, number) - slope * regr_avgx(price, number) AS intercept,
    pow({pearson_sql("number", "price")}, 2) AS r2
FROM names LEFT JOIN numbers USING (name) LEFT JOIN prices USING (car_id)
WHERE name IN ('engine_size', 'horsepower', 'bore', 'highway_mpg', 'city_mpg')
GROUP BY name
"""

CAR_CATEGORY_COUNTS = f"""
WITH {_CELLS}
SELECT name AS column_name, text AS value, count(*) AS car_count FROM attributes WHERE text IS NOT NULL GROUP BY ALL
"""

CAR_PROFILE_REPORT = f"""
WITH {_CELLS}
SELECT name AS column_name, if(is_text, 'text', 'number') AS kind, count(car_id) AS row_count,
    count(car_id) - count(number) - count(text) AS missing,
    count(DISTINCT number) + count(DISTINCT text) AS distinct_values,
    min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value,
    {pearson_sql("number", "price")} AS price_corr
FROM names LEFT JOIN attributes USING (name, is_text) LEFT JOIN prices USING (car_id)
GROUP BY name, is_text
"""

CAR_DESIGN_MATRIX = f"""
WITH complete AS (
    FROM (
        SELECT car_id, price, make, fuel_type, fuel_system, width, curb_weight, engine_size, highway_mpg
        FROM {clean_table_sql("cars", CAR_MISSING_TOKENS_SQL)})
    WHERE COLUMNS(*) IS NOT NULL),
levelled AS (
    SELECT *, (SELECT list(DISTINCT make ORDER BY make) FROM complete) AS makes,
        (SELECT list(DISTINCT fuel_type ORDER BY fuel_type) FROM complete) AS types,
        (SELECT list(DISTINCT fuel_system ORDER BY fuel_system) FROM complete) AS systems
    FROM complete)
SELECT car_id, price,
    [1::DOUBLE] || [(level = make)::DOUBLE FOR level IN makes[2:]]
        || [(level = fuel_type)::DOUBLE FOR level IN types[2:]]
        || [(level = fuel_system)::DOUBLE FOR level IN systems[2:]]
        || [width, curb_weight, engine_size, highway_mpg] AS design
FROM levelled
"""
