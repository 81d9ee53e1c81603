"""A store of token ids in Parquet list columns, supporting selective reads of documents, token ranges or metadata.

``tokens/`` has one sorted file per range of document ids, with one row per document: ``doc_id``, ``part``, ``offset``
(the token offset within the file), ``n_tokens`` and ``ids``. Row groups have a fixed size and pages are small and
indexed, so a filter on ``doc_id`` or ``offset`` skips nearly all data, and metadata is read without scanning ``ids``.
``parts/`` has one row per file, with ``part_start``, the file's global token offset. This table lets each document be
encoded once and written immediately, with no coordination between tasks.
"""

from dataclasses import dataclass
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from foldstack.llm.batches import (
    Batches,
    to_list_array,
    map_batches,
    lengths_to_offsets,
)
from foldstack.llm.corpus import with_join_hint, text_or_empty
from foldstack.llm.pieces import (
    PieceEncoder,
    can_split_at_words,
    build_plain_word_normalizer,
    broadcast_encoder,
)
from foldstack.sources.storage import publishing

_SCHEMA = "doc_id bigint, part int, offset bigint, n_tokens bigint, ids array<int>"


@dataclass(frozen=True)
class StorageLayout:
    """Parquet layout settings. Dictionary encoding packs each id into the fewest bits needed for the ids in use."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 8 * 2**20
    page_bytes: int = 256 * 2**10
    compression: str = "zstd"

    def options(self) -> dict[str, str | int | bool]:
        """Return options for Spark's Parquet writer. Writer v2 delta-encodes integers that have no dictionary."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"encoding must be 'dictionary' or 'delta', not {self.encoding!r}"
            )
        return {
            "compression": self.compression,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.dictionary.page.size": 4 * 2**20,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            # Row sizes vary by orders of magnitude, so the writer must check its buffer sizes frequently.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
        }


def _build_piece_encoder(tokenizer_json: str) -> PieceEncoder:
    """Build a piece encoder backed by ``tokenizers``. Plain words go directly to the model, which is much faster."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    normalize = build_plain_word_normalizer(tokenizer)
    tokenize = tokenizer.model.tokenize

    def encode_piece(piece: str) -> list[int]:
        if word := normalize(piece):
            return [token.id for token in tokenize(word)]
        return tokenizer.encode(piece, add_special_tokens=False).ids

    return partial(map, encode_piece)


def _build_token_rows(docs: DataFrame, tokenizer_json: str, eos_id: int) -> DataFrame:
    """Build the ``tokens/`` rows, one part per partition. Sorts before encoding because texts are smaller than ids."""
    split_at_words = can_split_at_words(Tokenizer.from_str(tokenizer_json))
    get_encoder = broadcast_encoder(
        docs.sparkSession, _build_piece_encoder, (tokenizer_json,), split_at_words
    )

    def encode_batches(batches: Batches) -> Batches:
        encode_texts, tokens_written = get_encoder(), 0
        for batch in batches:
            encoded = encode_texts(batch["text"])
            ids = np.insert(
                encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:], eos_id
            )
            offsets = lengths_to_offsets(encoded.value_lengths().to_numpy() + 1)
            columns = {
                "offset": tokens_written + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_list_array(ids, offsets),
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "part": batch["part"]} | columns
            )
            tokens_written += len(ids)

    rows = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_rows = rows.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return map_batches(
        sorted_rows.withColumn("part", F.spark_partition_id()), encode_batches, _SCHEMA
    )


@dataclass(frozen=True)
class TokenStore:
    """A Parquet token store rooted at ``path``."""

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        tokenizer_json: str,
        eos_id: int = 0,
        layout: StorageLayout = StorageLayout(),
    ) -> "TokenStore":
        """Tokenize each text in full, append ``eos_id``, and write the token ids in ascending ``doc_id`` order.

        ``path`` must not exist; the store is published atomically. A null or empty text is stored as just ``eos_id``.
        Null document ids sort first. Rows with the same id are all stored, ordered by text hash. Empty input produces
        an empty store.
        """
        spark = docs.sparkSession
        with publishing(spark, path) as staging:
            _build_token_rows(docs, tokenizer_json, eos_id).write.options(
                **layout.options()
            ).parquet(f"{staging}/tokens")
            part_sizes = (
                cls(spark, staging)
                ._tokens()
                .groupBy("part")
                .agg(F.sum("n_tokens").alias("part_tokens"))
            )
            part_start = F.sum("part_tokens").over(Window.orderBy("part")) - F.col(
                "part_tokens"
            )
            part_sizes.withColumn("part_start", part_start).write.parquet(
                f"{staging}/parts"
            )
        return cls(spark, path)

    def _tokens(self) -> DataFrame:
        return self.spark.read.schema(_SCHEMA).parquet(f"{self.path}/tokens")

    def _parts(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/parts")

    def _placed(self, tokens: DataFrame) -> DataFrame:
        parts = self._parts()
        rows = tokens.join(with_join_hint(parts, 32 * parts.count()), "part")
        return rows.selectExpr(
            "doc_id", "part_start + offset AS start", "n_tokens", "ids"
        )

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``ids``.

        Filters on ``doc_id`` and column projections are pushed down to the Parquet scan.
        """
        return self._placed(self._tokens())

    def token_range(self, start: int, end: int) -> DataFrame:
        """Return the rows of :meth:`documents` that overlap token positions ``[start, end)``, sliced to that range."""
        overlapping_parts = self._parts().filter(
            f"part_start < {end} AND part_start + part_tokens > {start}"
        )
        first_part, last_part, last_start = (
            overlapping_parts.selectExpr("min(part)", "max(part)", "max(part_start)")
            .fillna(0)
            .first()
        )
        tokens = self._tokens().filter(F.col("part").between(first_part, last_part))
        tokens = tokens.filter(f"part < {last_part} OR offset < {end - last_start}")
        rows = self._placed(tokens).selectExpr(
            "*",
            f"greatest(start, {start}) AS low",
            f"least(start + n_tokens, {end}) AS high",
        )
        return rows.filter("low < high").selectExpr(
            "doc_id",
            "low AS start",
            "high - low AS n_tokens",
            "slice(ids, int(low - start + 1), int(high - low)) AS ids",
        )
