"""Tests for robust MCD estimates against a reference implementation, and for filtering injected low-quality text."""

import numpy as np
import pyarrow as pa
import pytest

from foldstack.llm import corpus, quality
from foldstack.llm.mcd import Mcd, chi_square_cdf, chi_square_quantile
from tests.llm.texts import make_partitioned_df, generate_prose
from tests.support import physical_plan, query, to_pandas

SCHEMA = "doc_id bigint, text string, lang string, source string"


def test_chi_square_quantiles_match_known_values():
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.8415, abs=1e-4)
    assert chi_square_quantile(0.999, 6) == pytest.approx(22.4577, abs=1e-4)


def reference_mcd_estimate(points, support):
    """Estimate the MCD mean and covariance using C-steps on sorted distances from multiple random starts."""
    rng = np.random.default_rng(0)
    subset_size = round(support * len(points))
    candidates = []
    for _ in range(20):
        subset = points[rng.choice(len(points), 6, replace=False)]
        for _ in range(30):
            centered = points - subset.mean(axis=0)
            subset = points[
                np.argsort(
                    np.sum(
                        centered @ np.linalg.inv(np.cov(subset.T)) * centered, axis=1
                    )
                )[:subset_size]
            ]
        candidates.append(subset)
    best_subset = min(candidates, key=lambda subset: np.linalg.det(np.cov(subset.T)))
    consistency_factor = support / chi_square_cdf(chi_square_quantile(support, 2), 4)
    return best_subset.mean(axis=0), np.cov(best_subset.T, ddof=0) * consistency_factor


@pytest.mark.parametrize("broadcast_bytes", [corpus.BROADCAST_BYTES, -1])
def test_mcd_estimate_is_robust_to_outlier_cluster(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(corpus, "BROADCAST_BYTES", broadcast_bytes)
    rng = np.random.default_rng(1)
    inliers = rng.multivariate_normal([1, 2], [[1, 0.9], [0.9, 1]], 1_400)
    # The outliers look typical in each dimension separately and are only detectable through the correlation.
    points_by_group = {
        0: np.vstack([inliers, rng.normal([3, 0], 0.5, (400, 2))]),
        1: -3 * inliers,
        2: inliers[:29],
    }
    rows = [
        (group, point)
        for group, points in points_by_group.items()
        for point in points.tolist()
    ]
    estimator = Mcd(min_spreads=(0.001, 0.001), tolerance=0.005)
    estimates = estimator.fit(
        spark.createDataFrame(pa.table(list(zip(*rows)), ["group", "x"]))
    ).collect()
    assert sorted(row.group for row in estimates) == [0, 1]
    for group, center, (a, b, c) in estimates:
        mean, covariance = reference_mcd_estimate(
            points_by_group[group], estimator.support
        )
        cholesky_factor = np.array([[a, 0], [b, c]])
        np.testing.assert_allclose(center, mean, atol=0.15 * a)
        np.testing.assert_allclose(
            cholesky_factor @ cholesky_factor.T, covariance, rtol=0.25
        )
        assert (a * c) ** 2 == pytest.approx(np.linalg.det(covariance), rel=0.03)


def test_quality_is_evaluated_per_language_and_source(spark):
    def generate_uppercase_prose(seed):
        return generate_prose(200, seed).upper()

    low_quality_texts = [
        generate_uppercase_prose(1),
        generate_prose(200, 2).replace(" ", " | "),
        " ".join(map(str, range(1_000, 1_200))),
    ]
    groups = {
        ("aa", "blog"): [
            *(generate_prose(60 + 9 * seed, seed) for seed in range(80)),
            *low_quality_texts,
        ],
        ("aa", "telegrams"): [
            *map(generate_uppercase_prose, range(35)),
            generate_prose(200, 3),
        ],
        ("aa", None): [generate_prose(200, 4), low_quality_texts[1]],
        (None, "blog"): [low_quality_texts[1], "too short", None],
    }
    rows = [(text, *group) for group, texts in groups.items() for text in texts]
    docs = make_partitioned_df(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], SCHEMA
    )
    result = quality.evaluate_quality(docs)
    assert sorted(row.doc_id for row in result.where("NOT kept").collect()) == [
        80,
        81,
        82,
        118,
        120,
        122,
        123,
    ]
    assert not [
        operator
        for operator in ("Python", "Arrow", "Pandas")
        if operator in physical_plan(quality.text_statistics(docs))
    ]


def test_quality_filter_agrees_with_sample_labels(spark, small_dir):
    result = to_pandas(
        quality.evaluate_quality(corpus.read_documents(spark, small_dir)).where(
            "NOT base_failed"
        )
    )
    keep_rate = (
        result.merge(query(small_dir, "FROM labels")).groupby("quality")["kept"].mean()
    )
    assert keep_rate[1] > 0.99 and keep_rate[0] < 0.05
