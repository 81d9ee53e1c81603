"""DuckDB reference queries used to test the saved-run jobs that do not fit a model."""

from foldstack.plans.sql import clean_table_sql

_RUNS = clean_table_sql("saved_predictions", tokens="(SELECT '' WHERE false)")
_OUT_OF_FOLD = f"(FROM {_RUNS} WHERE contains(file_name, 'train_5x'))"
_SUBMISSIONS = f"(FROM {_RUNS} WHERE contains(file_name, 'submission_5x'))"

_BY_FOLD = f"""(
    SELECT file_name, fold::VARCHAR AS fold, target, prediction FROM {_OUT_OF_FOLD} WHERE fold IS NOT NULL
    UNION ALL
    SELECT file_name, 'all', target, prediction FROM {_OUT_OF_FOLD})"""


def _average_rank_sql(score: str, group_by: str = "file_name") -> str:
    return f"""CASE WHEN {score} IS NOT NULL THEN rank() OVER (PARTITION BY {group_by} ORDER BY {score} NULLS LAST)
        + (count(*) OVER (PARTITION BY {group_by}, {score}) - 1) / 2 END"""


def _auc_sql(rows: str, group_by: str, score: str = "prediction") -> str:
    """Build a query that computes ROC AUC from the rank sum of the positive class."""
    return f"""
    SELECT {group_by}, count(*) FILTER (target = 1) AS positives, count(*) FILTER (target = 0) AS negatives,
        (sum(place) FILTER (target = 1) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
    FROM (
        SELECT *, {_average_rank_sql(score, group_by)} AS place FROM {rows} WHERE target IN (0, 1) AND {score} IS NOT NULL)
    GROUP BY {group_by}"""


SAVED_RUN_CATALOG = rf"""
WITH named AS (
    SELECT file_name, count(*) AS row_count,
        count(*) - count(if(starts_with(file_name, 'train_'), prediction, target)) AS unscored,
        regexp_extract(file_name,
            '(?s)^(?:train_(.+)-oof|submission_(.+))_(\d+)_(\d\d\d\d-\d\d-\d\d-\d\d-\d\d)\.csv\.gz$',
            ['trained', 'submitted', 'digits', 'stamp']) AS part
    FROM {_RUNS}
    GROUP BY file_name),
dated AS (
    SELECT *, CASE WHEN part.stamp >= '0001' THEN try_strptime(part.stamp, '%Y-%m-%d-%H-%M') END AS saved_at
    FROM named)
SELECT file_name,
    CASE WHEN contains(file_name, 'train_5x') THEN 'oof'
        WHEN contains(file_name, 'submission_5x') THEN 'submission' ELSE 'other' END AS kind,
    CASE WHEN saved_at IS NOT NULL THEN concat(part.trained, part.submitted) END AS run,
    CASE WHEN saved_at IS NOT NULL THEN (part.digits[1] || '.' || part.digits[2:] || '0')::DOUBLE END AS claimed_score,
    saved_at, row_count, unscored
FROM dated
"""

SAVE_PREDICTION_RUNS = rf"""
WITH scored AS (
    SELECT file_name, replace(regexp_replace(printf('%.6f', auc), '0{{1,5}}$', ''), '.', '') AS digits,
        regexp_extract(file_name, '(?s)^train_(.+)-oof_(\d+)(_[^_]+\.csv\.gz)$', ['run', 'digits', 'ending']) AS part
    FROM ({_auc_sql(_RUNS, "file_name")})
    WHERE auc IS NOT NULL),
saved AS (
    FROM scored WHERE part.run <> ''
    QUALIFY row_number() OVER (PARTITION BY part.run, digits, part.ending ORDER BY file_name) = 1),
names AS (
    SELECT file_name, 'train_' || part.run || '-oof_' || digits || part.ending AS saved_name FROM saved
    UNION ALL
    SELECT 'submission_' || part.run || '_' || part.digits || part.ending,
        'submission_' || part.run || '_' || digits || part.ending
    FROM saved)
SELECT file_name AS source_file, sk_id_curr, saved_name, target,
    CASE WHEN starts_with(file_name, 'train_') THEN prediction END AS prediction
FROM {_RUNS} JOIN names USING (file_name)
"""

ALIGN_SAVED_RUNS = f"""
SELECT sk_id_curr, max(target) FILTER (run = 0) AS label,
    max(prediction) FILTER (run = 0) AS target_0, max(prediction) FILTER (run = 1) AS target_1,
    max(prediction) FILTER (run = 2) AS target_2, max(prediction) FILTER (run = 3) AS target_3
FROM {_RUNS}
JOIN (VALUES
    (0, 'train_5x-amber-oof_0781406_2031-03-04-09-15.csv.gz'),
    (1, 'train_5x-birch-oof_080213_2031-03-11-22-40.csv.gz'),
    (2, 'train_5x-cedar-oof_0742957_2031-03-05-07-02.csv.gz'),
    (3, 'train_5x-dune-oof_0766381_2031-03-04-13-58.csv.gz')) chosen(run, file_name) USING (file_name)
GROUP BY sk_id_curr
"""

SAVED_RUNS_NORMALIZED_RANKS = f"""
WITH ranked AS (SELECT file_name, sk_id_curr, {_average_rank_sql("prediction")} AS place FROM {_OUT_OF_FOLD})
SELECT file_name, sk_id_curr, place / (SELECT count(DISTINCT sk_id_curr) FROM ranked) AS normalized_rank
FROM (
    SELECT sk_id_curr, unnest((SELECT list(DISTINCT file_name) FROM ranked)) AS file_name
    FROM (SELECT DISTINCT sk_id_curr FROM ranked))
LEFT JOIN ranked USING (file_name, sk_id_curr)
"""

SAVED_RUNS_MEAN_BLEND = f"""
SELECT sk_id_curr, count(target)::INT AS runs, avg(target) AS prediction FROM {_SUBMISSIONS} GROUP BY sk_id_curr
"""

SAVED_RUNS_RANK_BLEND = f"""
SELECT sk_id_curr, count(place)::INT AS runs, avg(place) / count(*) OVER () AS target
FROM (SELECT sk_id_curr, {_average_rank_sql("target")} AS place FROM {_SUBMISSIONS})
GROUP BY sk_id_curr
"""

ROC_AUC_BY_FOLD = _auc_sql(_BY_FOLD, "file_name, fold")

_LABELLED = f"(FROM {_BY_FOLD} WHERE target IN (0, 1) AND prediction IS NOT NULL)"

AVERAGE_PRECISION_BY_FOLD = f"""
SELECT file_name, fold, count(*) FILTER (target = 1) AS positives, avg(share) FILTER (target = 1) AS average_precision
FROM (SELECT *, avg(target) OVER (PARTITION BY file_name, fold ORDER BY prediction DESC) AS share FROM {_LABELLED})
GROUP BY file_name, fold
"""

RMSE_BY_FOLD = f"""
SELECT file_name, fold, count(*) AS n, sqrt(avg(pow(target - prediction, 2))) AS rmse
FROM {_BY_FOLD}
WHERE target IS NOT NULL AND prediction IS NOT NULL
GROUP BY file_name, fold
"""

_CURVES = f"""(
    SELECT file_name, fold, row_number() OVER falling - 1 AS point, threshold,
        sum(misses) OVER falling / nullif(sum(misses) OVER whole, 0) AS fpr,
        sum(hits) OVER falling / nullif(sum(hits) OVER whole, 0) AS tpr,
        coalesce(sum(hits) OVER falling / nullif(sum(hits + misses) OVER falling, 0), 1) AS "precision"
    FROM (
        SELECT file_name, fold, prediction AS threshold, sum(target) AS hits, sum(1 - target) AS misses
        FROM {_LABELLED}
        GROUP BY ALL
        UNION ALL
        SELECT DISTINCT file_name, fold, NULL, 0, 0 FROM {_LABELLED})
    WINDOW whole AS (PARTITION BY file_name, fold), falling AS (whole ORDER BY threshold DESC NULLS FIRST))"""

ROC_CURVE_POINTS = f"SELECT file_name, fold, point, threshold, fpr, tpr FROM {_CURVES}"

PRECISION_RECALL_POINTS = f'SELECT file_name, fold, point, threshold, "precision", tpr AS recall FROM {_CURVES}'

FOLD_SCORE_SUMMARY = f"""
SELECT file_name, metric, max(score) FILTER (fold = 'all') AS pooled,
    (count(score) FILTER (fold <> 'all'))::INT AS folds, stddev_pop(score) FILTER (fold <> 'all') AS fold_std
FROM (
    SELECT file_name, fold, 'roc_auc' AS metric, auc AS score FROM ({ROC_AUC_BY_FOLD})
    UNION ALL
    SELECT file_name, fold, 'average_precision', average_precision FROM ({AVERAGE_PRECISION_BY_FOLD}))
GROUP BY file_name, metric
"""

RANK_BLEND_GAIN = f"""
WITH blended AS (
    SELECT * EXCLUDE (place), sum(place) OVER client / count(*) OVER client AS blend
    FROM (SELECT *, {_average_rank_sql("prediction")} AS place FROM {_OUT_OF_FOLD} WHERE prediction IS NOT NULL)
    WINDOW client AS (PARTITION BY sk_id_curr))
SELECT file_name, alone.positives + alone.negatives AS n, alone.auc AS run_auc, together.auc AS blend_auc,
    together.auc > alone.auc AS blend_wins
FROM ({_auc_sql("blended", "file_name")}) alone JOIN ({_auc_sql("blended", "file_name", "blend")}) together USING (file_name)
"""
