"""Tests for the token store's Parquet layout and selective reads."""

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from foldstack.llm.jobs import BYTE_TOKENIZER
from foldstack.llm.pieces import read_tokenizer
from foldstack.llm.token_store import StorageLayout, TokenStore
from tests.llm.test_bpe import make_fuzz_texts
from tests.llm.texts import make_partitioned_df, generate_prose
from tests.support import physical_plan

TEXTS = [*(generate_prose(300, seed) for seed in range(600)), *make_fuzz_texts(2_000)]


@pytest.mark.parametrize(
    ("encoding", "used"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_parquet_layout_supports_selective_reads(
    spark, tmp_path, configure, encoding, used
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    config = read_tokenizer(BYTE_TOKENIZER)
    layout = StorageLayout(encoding, row_group_bytes=64 * 2**10, page_bytes=8 * 2**10)
    store = TokenStore.write(
        make_partitioned_df(spark, enumerate(TEXTS)),
        f"{tmp_path}/store",
        config,
        50_256,
        layout,
    )

    footers = [
        pq.read_metadata(path)
        for path in sorted(tmp_path.glob("store/tokens/*.parquet"))
    ]
    row_groups = [
        footer.row_group(index)
        for footer in footers
        for index in range(footer.num_row_groups)
    ]
    assert len(row_groups) > len(footers) > 1
    bounds = [
        bound
        for row_group in row_groups
        for bound in (
            row_group.column(0).statistics.min,
            row_group.column(0).statistics.max,
        )
    ]
    assert bounds == sorted(bounds)
    assert used in row_groups[0].column(4).encodings
    for row_group in row_groups:
        assert (
            row_group.column(0).has_column_index
            and row_group.column(4).has_offset_index
        )
        assert row_group.column(4).total_compressed_size < 1.2 * layout.row_group_bytes

    encodings = Tokenizer.from_str(config).encode_batch(TEXTS, add_special_tokens=False)
    token_stream = [
        token_id for encoded in encodings for token_id in (*encoded.ids, 50_256)
    ]
    for start, end in [
        (0, len(token_stream) + 9),
        (1_234, 1_240),
        (len(token_stream) // 2, len(token_stream) - 7),
        (10**9, 10**10),
    ]:
        slices = store.token_range(start, end).orderBy("start").collect()
        assert [token_id for row in slices for token_id in row.ids] == token_stream[
            start:end
        ]

    plan = physical_plan(
        store.documents().filter("doc_id = 7").select("start", "n_tokens")
    )
    assert "EqualTo(doc_id,7)" in plan and "ids" not in plan
    with pytest.raises(FileExistsError):
        TokenStore.write(make_partitioned_df(spark, []), f"{tmp_path}/store", config)
