"""Shared helpers for corpus operators: row keys, word extraction and intermediate tables.

A corpus is a table with an integer ``doc_id`` and a ``text`` column. Both are nullable, and rows may be duplicated.
Every operator first selects the columns it needs, so extra input columns can't collide with its internal names.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldstack.sources.storage import checkpoint, file_size, resolve_output_dir
from foldstack.sources.tables import read_table


def _build_word_pattern(separators: str) -> str:
    """Build a regex for runs of non-separators. Java uses a lookup table for listed characters, but not for ranges."""
    return "[^" + "".join(f"\\x{ord(char):02X}" for char in separators) + "]+"


# Words are delimited by ASCII whitespace (SPACED_WORD) or by any non-alphanumeric ASCII character (BARE_WORD).
SPACED_WORD = _build_word_pattern(string.whitespace)
BARE_WORD = _build_word_pattern(
    "".join(char for char in map(chr, range(128)) if not char.isalnum())
)

BROADCAST_BYTES = 32 * 2**20

_MIN_TASK_BYTES = 2**20
# Above roughly this size, a Parquet file has multiple row groups and is already read by multiple tasks.
_LARGE_FILE_BYTES = 256 * 2**20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table. Text processing is expensive per byte, so a single small file is repartitioned."""
    docs = read_table(spark, data_dir, "documents")
    cores = spark.sparkContext.defaultParallelism
    n_tasks = file_size(spark, f"{data_dir}/documents.parquet") // _MIN_TASK_BYTES
    return (
        docs.repartition(min(n_tasks, cores))
        if 1 < n_tasks < _LARGE_FILE_BYTES // _MIN_TASK_BYTES
        else docs
    )


def row_key() -> Column:
    """Build a composite key that distinguishes documents with null or duplicate ids. Only duplicate rows share it."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash")).alias("key")


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z. All-ASCII text uses ``lower``, which gives the same result and is much faster."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        translated
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def extract_words(text: Column, pattern: str) -> Column:
    """Extract all matches of the word pattern, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def normalized_words() -> Column:
    """Extract the words of ``text``, lowercasing ASCII letters and dropping ASCII punctuation."""
    return extract_words(ascii_lower(text_or_empty()), BARE_WORD)


def count_normalized_words() -> Column:
    """Count the :func:`normalized_words`, skipping lowercasing since it doesn't affect the count."""
    return F.regexp_count(text_or_empty(), F.lit(BARE_WORD)).cast("bigint")


def explode_word_positions(docs: DataFrame) -> DataFrame:
    """Return one row per normalized word, with the document's ``key`` and ``words`` and the 0-based position ``place``.

    Generated code references the array instead of copying it per word, as long as the array isn't shuffled.
    """
    words_df = docs.select(row_key(), normalized_words().alias("words"))
    # An inner explode would make the optimizer infer a non-empty filter, which splits each text a second time.
    return (
        words_df.select("*", F.posexplode_outer("words").alias("place", "word"))
        .filter("place >= 0")
        .drop("word")
    )


def ngram_hash(width: int, place: str = "place") -> Column:
    """Hash ``width`` elements of ``words`` starting at position ``place``, or fewer at the end of the array."""
    return F.xxhash64(
        *(F.get("words", F.col(place) + offset) for offset in range(width))
    )


def write_scratch_table(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` in shared storage. Unlike a checkpoint, Parquet is compressed and supports column pruning."""
    path = resolve_output_dir(df.sparkSession, None, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fits_broadcast(size: int) -> bool:
    """Return whether a table of about ``size`` bytes is small enough to broadcast."""
    return size <= BROADCAST_BYTES


def with_join_hint(df: DataFrame, size: int) -> DataFrame:
    """Hint a broadcast join if ``size`` bytes fit, or else a sort-merge join so Spark can split skewed partitions."""
    return F.broadcast(df) if fits_broadcast(size) else df.hint("merge")


def measured(df: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Checkpoint the lookup side of a join, and broadcast it only if its measured size is small enough."""
    checkpointed = checkpoint(df)
    return with_join_hint(
        checkpointed, checkpointed.select(F.sum(F.lit(row_bytes))).first()[0] or 0
    )


def drop_rows_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose :func:`row_key` is in the ``key`` column of ``keys``, preserving all columns."""
    keyed_df = docs.select(row_key(), F.struct("*").alias("row"))
    return keyed_df.join(
        measured(keys.select("key"), row_bytes=48), "key", "anti"
    ).select("row.*")
