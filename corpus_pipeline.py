"""Corpus pipeline: filter, deduplicate, decontaminate, redact and tokenize raw documents.

Each stage takes a session, the previous stage's output and the input directory. All stages except the last preserve
the document schema. Each output is written to Parquet before the next stage reads it, so losing an executor only
recomputes part of one stage, and rerunning with the same output directory resumes after the last completed stage.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldstack.llm.bpe import encode_documents
from foldstack.llm.corpus import read_documents
from foldstack.llm.decontamination import drop_contaminated
from foldstack.llm.jobs import WORD_TOKENIZER
from foldstack.llm.near_duplicates import drop_near_duplicates
from foldstack.llm.pieces import read_tokenizer
from foldstack.llm.pii import PiiTagger, redact_pii
from foldstack.llm.pii_examples import generate_example_table
from foldstack.llm.quality import drop_low_quality
from foldstack.sources import storage
from foldstack.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and outlier documents. Null and empty texts count as short."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, and drop duplicate rows.

    Rows with a null id or no words are never treated as near duplicates.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text overlaps the ``benchmark`` table by 5% or more. Documents with no words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type and update ``n_chars``. All rows are kept, and null text stays null."""
    redacted = redact_pii(docs, PiiTagger.fit(generate_example_table(spark)))
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``ids`` and ``n_tokens`` for each row. Null or empty text produces no token ids."""
    encoded = encode_documents(docs, read_tokenizer(WORD_TOKENIZER))
    return encoded.withColumn("n_tokens", F.size("ids").cast("bigint"))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("pii", redact),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents`` in ``sf_dir``, write each output under its stage name, and return the last."""
    base_dir = storage.resolve_output_dir(spark, output_dir, "corpus")
    storage.validate_resume_arguments(
        spark, f"{base_dir}/input.json", {"input": sf_dir}
    )
    docs = read_documents(spark, sf_dir)
    for name, stage_fn in STAGES:
        docs = storage.read_or_build_table(
            spark, f"{base_dir}/{name}", partial(stage_fn, spark, docs, sf_dir)
        )
    return docs
