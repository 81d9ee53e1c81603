"""Streaming enrichment and scoring of new applications.

All transformers and models are fitted on the training applications and saved before a query starts. The queries
are stateless and use the saved artifacts, so each row's result is independent of other rows and of arrival order.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from foldstack.concurrency import run_concurrently
from foldstack.models.boosting import BoostingConfig
from foldstack.models.cross_validation import FoldModels
from foldstack.models.inputs import FeatureLayout
from foldstack.operators.columns import numeric_columns, text_columns
from foldstack.operators.encoding import CategoryCodes, Vocabulary, one_hot
from foldstack.operators.joins import broadcast_if_small
from foldstack.operators.splits import assign_stratified_folds
from foldstack.plans.applications.categories import with_unknowns
from foldstack.plans.applications.cleaning import clean_application_table
from foldstack.plans.applications.features import PeerStatistics, with_derived_features
from foldstack.plans.credit_tables import CLIENT, LABEL, LABELLED
from foldstack.plans.default_risk.scoring import DEFAULT_BOOSTING
from foldstack.sources.storage import publishing, read_json, write_json
from foldstack.streaming.files import append_exactly_once


@dataclass(frozen=True)
class ApplicationEnricher:
    """Enriches applications with fitted peer statistics and category codes. Input must match ``schema``."""

    schema: StructType
    peers: PeerStatistics
    codes: CategoryCodes

    @classmethod
    def fit(cls, train_df: DataFrame) -> Self:
        """Fit the peer statistics and category codes on raw training applications."""
        cleaned_df = clean_application_table(train_df)
        peer_stats, category_codes = run_concurrently(
            train_df.sparkSession,
            lambda: PeerStatistics.fit(cleaned_df),
            lambda: CategoryCodes.fit(
                with_unknowns(cleaned_df), text_columns(cleaned_df)
            ),
        )
        return cls(train_df.drop(LABEL).schema, peer_stats, category_codes)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the enricher to a new directory."""
        with publishing(spark, path) as staging_path:
            self.peers.median_incomes.write.parquet(f"{staging_path}/median_incomes")
            self.codes.save(spark, f"{staging_path}/codes")
            write_json(
                spark,
                f"{staging_path}/enricher.json",
                {"schema": self.schema.jsonValue(), "fills": self.peers.fills},
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an enricher written by :meth:`save`."""
        metadata = read_json(spark, f"{path}/enricher.json")
        peer_stats = PeerStatistics(
            broadcast_if_small(spark.read.parquet(f"{path}/median_incomes")),
            metadata["fills"],
        )
        return cls(
            StructType.fromJson(metadata["schema"]),
            peer_stats,
            CategoryCodes.load(spark, f"{path}/codes"),
        )

    def enrich(self, applications: DataFrame) -> DataFrame:
        """Clean raw applications, then add derived features and a ``<column>_code`` for each categorical column."""
        return self.codes.with_codes(
            with_unknowns(
                with_derived_features(clean_application_table(applications), self.peers)
            )
        )


@dataclass(frozen=True)
class ApplicationScorer:
    """Predicts default risk with per-fold models that use only application features."""

    enricher: ApplicationEnricher
    vocabulary: Vocabulary
    models: FoldModels

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a scorer written by :func:`train_scorer`."""
        vocabulary = Vocabulary(read_json(spark, f"{path}/vocabulary.json"))
        return cls(
            ApplicationEnricher.load(spark, f"{path}/enricher"),
            vocabulary,
            FoldModels.load(spark, f"{path}/models"),
        )

    def score(self, applications: DataFrame) -> DataFrame:
        """Return each raw application's default probability per fold model, and their mean as ``prediction``."""
        scored_df = self.models.score(
            one_hot(
                self.enricher.enrich(applications), self.vocabulary, missing_level=False
            )
        )
        return scored_df.select(
            CLIENT, *(f"fold_{fold}" for fold in self.models.models), "prediction"
        )


def train_scorer(
    train_df: DataFrame, path: str, config: BoostingConfig = DEFAULT_BOOSTING
) -> None:
    """Fit the fold models on raw training applications and save them with the enricher and vocabulary."""
    spark = train_df.sparkSession
    cleaned_df = clean_application_table(train_df)
    categorical_columns = text_columns(cleaned_df)
    enricher, vocabulary = run_concurrently(
        spark,
        lambda: ApplicationEnricher.fit(train_df),
        lambda: Vocabulary.fit(with_unknowns(cleaned_df), categorical_columns),
    )
    encoded_df = one_hot(
        enricher.enrich(train_df.filter(LABELLED)), vocabulary, missing_level=False
    )
    feature_columns = numeric_columns(
        encoded_df, [CLIENT, LABEL, *(f"{name}_code" for name in categorical_columns)]
    )
    layout = FeatureLayout.fit(encoded_df, feature_columns)
    if not layout.rows:
        raise ValueError("There are no labelled applications to train on")
    folds_df = assign_stratified_folds(
        layout.with_vectors(encoded_df).select(CLIENT, LABEL, "features"), CLIENT, LABEL
    )
    training_table = layout.training_table(folds_df, CLIENT, LABEL, keep=["fold"])
    with publishing(spark, path) as staging_path:
        enricher.save(spark, f"{staging_path}/enricher")
        write_json(spark, f"{staging_path}/vocabulary.json", vocabulary.levels)
        FoldModels.fit(training_table, layout, config, store=f"{staging_path}/models")


def enrich_arrivals(
    applications: DataFrame,
    enricher: ApplicationEnricher,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Enrich a stream of applications and append the results to the ``applications`` table exactly once."""
    return append_exactly_once(
        enricher.enrich(applications), output_dir, "applications", interval
    )


def score_arrivals(
    applications: DataFrame,
    scorer: ApplicationScorer,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Score a stream of applications and append the results to the ``scores`` table exactly once."""
    return append_exactly_once(
        scorer.score(applications), output_dir, "scores", interval
    )
