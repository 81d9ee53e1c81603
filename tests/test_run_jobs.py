"""Tests for blending and stacking saved runs, including explicit run selection and ignoring unrelated files."""

import numpy as np
import pandas as pd
import pytest

from foldstack.plans.runs import blends, catalog, stacks
from foldstack.sources.storage import get_current_version_path
from tests.support import query, read_csv_parts, to_pandas


def write_runs(data_dir, *tables) -> str:
    data_dir.mkdir()
    pd.concat(tables).astype({"fold": "Int64"}).to_parquet(
        data_dir / "saved_predictions.parquet", index=False
    )
    return str(data_dir)


def to_sorted_pandas(df) -> pd.DataFrame:
    return to_pandas(df).sort_values(df.columns[:2], ignore_index=True)


@pytest.fixture(scope="module")
def saved(tiny_dir):
    return query(tiny_dir, "FROM saved_predictions")


@pytest.mark.parametrize(
    "job",
    [
        stacks.saved_runs_linear_stack,
        stacks.saved_runs_logistic_stack,
        stacks.chosen_runs_ensemble,
        catalog.save_prediction_runs,
    ],
)
def test_ignores_thousands_of_unrelated_files(spark, tiny_dir, tmp_path, saved, job):
    names = [
        f"{prefix}{i}.csv.gz"
        for prefix in ("notes", "train_5x-lonely")
        for i in range(2_001)
    ]
    extra_files_dir = write_runs(
        tmp_path / "runs",
        saved,
        pd.DataFrame({"file_name": names, "sk_id_curr": 1, "target": 1.0}),
    )
    pd.testing.assert_frame_equal(
        to_sorted_pandas(job(spark, extra_files_dir)),
        to_sorted_pandas(job(spark, tiny_dir)),
    )


def test_selecting_runs_matches_prefiltered_input(spark, tmp_path, saved):
    pairs = sorted(stacks.DEFAULT_RUN_PAIRS)[:2]
    filtered_dir = write_runs(
        tmp_path / "alone", saved[saved["file_name"].isin(np.ravel(pairs))]
    )
    # Paired files need not follow a naming pattern, and a listed file may be missing.
    renamed_dir = write_runs(
        tmp_path / "renamed", saved.replace({pairs[0][1]: "final.csv"})
    )
    selected_pairs = [(pairs[0][0], "final.csv"), pairs[1], ("lost.csv", "gone.csv")]
    ensemble = to_sorted_pandas(
        stacks.chosen_runs_ensemble(
            spark, renamed_dir, f"{tmp_path}/out", selected_pairs
        )
    )

    blend = to_sorted_pandas(blends.saved_runs_rank_blend(spark, filtered_dir))
    stack = to_sorted_pandas(stacks.saved_runs_logistic_stack(spark, filtered_dir))
    np.testing.assert_allclose(ensemble[["sk_id_curr", "runs", "blend"]], blend)
    np.testing.assert_allclose(ensemble[["sk_id_curr", "c", "stack"]], stack, rtol=1e-5)
    for name in ("rank_blend", "stack"):
        headers, records = read_csv_parts(
            get_current_version_path(spark, f"{tmp_path}/out/{name}")
        )
        assert (headers, len(records)) == ({"SK_ID_CURR,TARGET"}, len(ensemble))
    mean_blend_df = blends.saved_runs_mean_blend(
        spark, renamed_dir, files=["final.csv", pairs[1][1]]
    )
    pd.testing.assert_frame_equal(
        to_sorted_pandas(mean_blend_df),
        to_sorted_pandas(blends.saved_runs_mean_blend(spark, filtered_dir)),
    )


def test_selected_runs_without_labels_are_blended_but_not_stacked(
    spark, tiny_dir, empty_dir
):
    ensemble = to_pandas(
        stacks.chosen_runs_ensemble(
            spark, tiny_dir, pairs=[("lost.csv", stacks.DEFAULT_RUN_PAIRS[0][1])]
        )
    )
    assert ensemble["blend"].notna().any() and ensemble[["c", "stack"]].isna().all(
        axis=None
    )
    assert stacks.chosen_runs_ensemble(spark, empty_dir).isEmpty()
    assert stacks.chosen_runs_ensemble(spark, tiny_dir, pairs=[]).isEmpty()


def test_normalized_ranks_include_every_client_across_thousands_of_runs(
    spark, tmp_path
):
    names = [f"train_5x-{i}.csv.gz" for i in range(2_001)]
    runs = pd.DataFrame(
        {
            "file_name": names,
            "sk_id_curr": np.arange(2_001) % 2,
            "prediction": 0.5,
            "fold": 1,
        }
    )
    ranks = to_pandas(
        blends.saved_runs_normalized_ranks(spark, write_runs(tmp_path / "runs", runs))
    )
    assert (
        len(ranks.drop_duplicates(["file_name", "sk_id_curr"])) == len(ranks) == 4_002
    )
    assert ranks["normalized_rank"].value_counts().to_dict() == {0.5: 2_001}


def test_approximate_blend_stays_within_error_bound_for_100_runs(spark, tmp_path):
    rng = np.random.default_rng(3)
    base_scores = rng.normal(size=900)
    runs = [
        pd.DataFrame(
            {"file_name": f"submission_5x-{run}", "sk_id_curr": range(900), "fold": 1}
        )
        .assign(target=np.exp(run / 9 * base_scores).round(run % 5))
        .sample(frac=1 - run / 200, random_state=run)
        for run in range(100)
    ]
    blend = to_sorted_pandas(
        blends.rank_blend_approx(spark, write_runs(tmp_path / "runs", *runs))
    )
    exact_blend = (
        pd.concat(runs)
        .pivot(index="sk_id_curr", columns="file_name", values="target")
        .rank()
        .mean(axis=1)
        / 900
    )
    np.testing.assert_allclose(blend["target"], exact_blend, atol=0.005, rtol=0)
