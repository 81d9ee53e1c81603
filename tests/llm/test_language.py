"""Tests for language identification: held-out accuracy and backoff order."""

from foldstack.llm import jobs
from foldstack.llm.language import fit_language_model, predict_languages
from tests.llm.texts import make_partitioned_df, generate_prose
from tests.support import query, to_pandas

SCHEMA = "doc_id bigint, text string, lang string"


def predictions(spark, model, texts):
    predicted_df = predict_languages(
        make_partitioned_df(spark, enumerate(texts)), model
    )
    return [row.lang_pred for row in sorted(predicted_df.collect())]


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, small_dir, tmp_path
):
    docs = query(small_dir, "FROM documents")
    report = (
        to_pandas(jobs.language_report(spark, small_dir))
        .merge(docs)
        .sort_values("doc_id", ignore_index=True)
    )
    held_out = report[report["held_out"]]
    assert (held_out["lang_pred"] == held_out["lang"]).mean() > 0.98

    docs.loc[docs["doc_id"].isin(held_out["doc_id"]), ["lang", "source"]] = "zz"
    docs.to_parquet(tmp_path / "documents.parquet")
    relabelled_report = to_pandas(
        jobs.language_report(spark, str(tmp_path))
    ).sort_values("doc_id", ignore_index=True)
    assert relabelled_report["lang_pred"].equals(report["lang_pred"])


def test_known_words_take_precedence_and_unseen_words_back_off(spark):
    # Two synthetic languages. The second includes one word built from the first language's syllables.
    ka_text = generate_prose(3_000, 1, ["ka", "ki", "ro"])
    zu_text = generate_prose(3_000, 2, ["жу", "мы", "ле"])
    rows = [(1, ka_text, "ka"), (2, f"{zu_text} kakiroroka", "zu")]
    model = fit_language_model(
        make_partitioned_df(
            spark, [*rows, (3, "ignored", None), (4, None, "none")], SCHEMA
        )
    )
    texts = ["Kakiroroka!", "kakirorokaka", "ЖУМЫЛЕЖУМЫ", "xжx", "qqq", "123", None]
    assert model.languages == ["ka", "zu"]
    assert predictions(spark, model, texts) == [
        "zu",
        "ka",
        "zu",
        "zu",
        "ka",
        "und",
        "und",
    ]


def test_model_size_respects_max_entries(spark):
    rows = [
        (1, generate_prose(3_000, 1), "aa"),
        (2, generate_prose(3_000, 2, ["жу", "мы", "ле"]), "zu"),
    ]
    model = fit_language_model(
        make_partitioned_df(spark, rows, SCHEMA), max_entries=200
    )
    assert 100 < len(model.entry_gains) <= 200
    assert predictions(spark, model, [generate_prose(20, 3), "лемы"]) == ["aa", "zu"]


def test_predicts_undetermined_without_training_labels(spark):
    assert predictions(
        spark,
        fit_language_model(make_partitioned_df(spark, [(1, "text", None)], SCHEMA)),
        ["text"],
    ) == ["und"]
