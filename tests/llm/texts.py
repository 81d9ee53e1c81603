"""Small test corpora. All text is synthetic, including the addresses, numbers and credentials."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from foldstack.sources.tables import create_small_dataframe
from tests.support import collect_sorted_rows

SYLLABLES = "ba ce di fo gu ha ki lo mu na pe ri so tu va an el in or us".split()
BENCHMARK_QUESTION = "Which of the seven rivers that cross the northern plain carries the most water in early spring, and why?"
BENCHMARK = [
    (1, BENCHMARK_QUESTION),
    (1, BENCHMARK_QUESTION),
    (10, f"Think first. {BENCHMARK_QUESTION}"),
    (2, "Quartz vexes"),
    (3, "Zyzzyva!"),
    (4, "name the five largest moons"),
    (None, "an item that nobody has numbered"),
    (5, None),
    (6, " ... "),
]


def words(count: int, seed: int, syllables=SYLLABLES) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_prose(num_words: int, seed: int, syllables=SYLLABLES) -> str:
    """Generate random text with ten words per sentence and three sentences per line."""
    sampled_words = words(num_words, seed, syllables)
    sentences = [
        " ".join(sampled_words[start : start + 10]).capitalize() + "."
        for start in range(0, num_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty and very long texts, unusual characters, duplicate texts/rows/ids, and null ids."""
    base_text = generate_prose(120, 1)
    passage = generate_prose(60, 2)
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r ",
        "one",
        "ONE",
        "two words",
        "12 345 !!",
        base_text,
        base_text,
        base_text.upper(),
        f"{base_text} And then some more.",
        f"{generate_prose(80, 3)}\n{passage}",
        f"{passage}\n{generate_prose(80, 4)}",
        generate_prose(30_000, 5).replace("\n", " "),
        "a" * 6_000,
        "spam and eggs " * 3_000,
        "Same line\nSame line\n\n \nSame line\r\n" * 9,
        "ÉCOLE école İß ΣΟΦΟΣ é   x y \u0085 漢字 👩‍🚀 \0nul ﻿  it's   <|endoftext|> A<|startoftext|>b "
        * 4,
        "Released UNDER the MIT License. cc-by-nc cc by nc; under the mit licensed. Apache License, Version 2.0",
        "under the mit license",
        f"{generate_prose(70, 6)} {BENCHMARK_QUESTION.upper()} {generate_prose(9, 7)}",
        f"{generate_prose(900, 8)} zyzzyva",
        "quartz, vexes quartz vexes; name the five largest moons. An item that nobody has numbered",
        "👩‍🚀 jo.5@mail.example.com a@b.c@d.e 10.0.0.255 1.2.3.256 4111 1111 1111 1111, +1 (555) 010-0199, +12 x",
    ]
    rows = list(enumerate(texts, start=-2))
    return [
        *rows,
        (50, passage),
        (50, passage),
        (51, "first text"),
        (51, "another text"),
        (None, base_text),
        (None, None),
    ]


def make_partitioned_df(spark, rows, schema="doc_id bigint, text string"):
    return create_small_dataframe(spark, rows, schema).repartition(3)


def write_corpus(data_dir: Path, rows, items=BENCHMARK) -> str:
    """Write the input tables and return their directory. Extra document columns collide with operator column names."""
    num_rows = len(rows)
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        "lang": pa.array(
            [(None, "aa", "bb")[(doc_id or 0) % 3] for doc_id, _ in rows], pa.string()
        ),
        "source": pa.array(
            [(None, "web")[(doc_id or 0) % 2] for doc_id, _ in rows], pa.string()
        ),
        "n_chars": pa.array(
            [text and len(text) or None for _, text in rows], pa.int64()
        ),
    }
    for name in (
        "key",
        "row",
        "words",
        "n_words",
        "kept",
        "spans",
        "shard",
        "record",
        "position",
        "ids",
        "a.b c",
    ):
        columns[name] = pa.array(["extra"] * num_rows, pa.string())
    pq.write_table(pa.table(columns), data_dir / "documents.parquet")
    benchmark_schema = pa.schema({"item_id": pa.int64(), "text": pa.string()})
    item_columns = [[item[index] for item in items] for index in (0, 1)]
    pq.write_table(
        pa.table(item_columns, benchmark_schema), data_dir / "benchmark.parquet"
    )
    return str(data_dir)


def read_rows(data_dir: str, table: str = "documents") -> list[tuple]:
    """Read the first two columns of a table as (id, text) tuples."""
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return list(zip(arrow_table[0].to_pylist(), arrow_table[1].to_pylist()))


def assert_rows(df, expected) -> None:
    assert collect_sorted_rows(df) == sorted(
        expected, key=lambda row: [(value is None, value) for value in row]
    )
