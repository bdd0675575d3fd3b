"""Builders for small test corpora with edge-case rows. All texts are synthetic."""

import random
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

hypothesis_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)

_SYLLABLES = "ka lo mi ren tus va el or pan dri su bé ño ül".split()
_FUNCTION_WORDS = "the of and to in is that with".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  padded   with\tall\x0bkinds\x0cof\r\nspace ",
    "no break em\u0085next line\x1cseparator\x00nul",
    "İstanbul ΟΔΟΣ Straße ǅ ﬁn é ́ 각 가 ①²½ ٣",
    "漢字と仮名 🙂🙂🙂 👩‍👩‍👧",
    "it's THEY'RE we'll!'s ''d 'x 3.14 a1b2",
    "before<|endoftext|>after <|startoftext|> <|ENDOFTEXT|> <|endoftext|",
    "a" * 3_001,
    "ha " * 500,
]
# Fragments that affect how adjacent text is normalised or split.
EDGE_CASE_FRAGMENTS = [
    *"aeT'sl19.!<|Σİ漢🙂\u0301\u00a0\u2003\x1c\n\t     ",
    "the",
    "ing",
    "'re",
    "<|endoftext|>",
    "\r\n",
]
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25
).map("".join)


def make_prose(seed: int, n_words: int) -> str:
    """Generate prose-like text from synthetic words. Texts with different seeds share no long passages."""
    rng, words = random.Random(seed), []
    for position in range(1, n_words + 1):
        synthetic_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(_FUNCTION_WORDS) if position % 3 == 0 else synthetic_word
        words.append(word + (".\n" if position % 23 == 0 else " "))
    return "".join(words).strip()


def make_low_quality_text(seed: int) -> str:
    """Generate text with one of four defects: excess symbols, all caps, a keyword list or a single repeated word."""
    words = make_prose(seed, 90).split()
    variants = [
        "### ".join(words),
        "!! ".join(words).upper(),
        " | ".join(words[::3]),
        " ".join(words[:1] * 90),
    ]
    return random.Random(seed).choice(variants)


def token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_gapless(packed: pa.Table, sequence_length: int) -> float:
    """Assert that each sequence is filled contiguously from offset 0 without overflow; return the padding ratio."""
    end_offsets = {}
    for chunk in (
        packed.sort_by("offset").select(["sequence_id", "offset", "length"]).to_pylist()
    ):
        assert chunk["offset"] == end_offsets.get(chunk["sequence_id"], 0)
        end_offsets[chunk["sequence_id"]] = chunk["offset"] + chunk["length"]
    assert (
        sorted(end_offsets) == list(range(len(end_offsets)))
        and max(end_offsets.values()) <= sequence_length
    )
    return 1 - sum(end_offsets.values()) / (len(end_offsets) * sequence_length)


def _table(rows: Iterable[tuple]) -> pa.Table:
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows."""
    return spark.createDataFrame(_table(rows)).repartition(num_partitions)


def write_corpus(
    data_dir: Path, rows: Iterable[tuple], labels: Mapping[int, int] | None = None
) -> str:
    """Write the `documents` and `labels` tables. `documents.kept` deliberately collides with an operator's output."""
    docs, labels = _table(rows), labels or {}
    docs = docs.append_column("n_chars", pc.utf8_length(docs["text"]).cast(pa.int64()))
    pq.write_table(
        docs.append_column("kept", pa.repeat("mine", len(docs))),
        data_dir / "documents.parquet",
    )
    label_cols = {
        "doc_id": pa.array(list(labels), pa.int64()),
        "quality": pa.array(list(labels.values()), pa.int32()),
    }
    pq.write_table(pa.table(label_cols), data_dir / "labels.parquet")
    return str(data_dir)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering unusual and long texts, a shared passage, duplicate texts, rows and ids, and null ids."""
    passage = make_prose(1, 90)
    texts = [
        *EDGE_CASE_TEXTS,
        make_prose(2, 40_000) + " " + passage,
        f"{make_prose(3, 70)} {passage} {make_prose(4, 70)}",
        f"{make_prose(5, 80)} {make_prose(6, 20)} {make_prose(5, 80)}",
        *[make_prose(7, 120)] * 5,
        make_prose(8, 200),
    ]
    duplicate_id_rows = [(900, make_prose(9, 100))] * 2 + [
        (901, make_prose(10, 100)),
        (901, make_prose(7, 120)),
    ]
    return [
        *enumerate(texts),
        *duplicate_id_rows,
        (None, make_prose(11, 100)),
        (None, passage),
        (-(2**62), make_prose(12, 60)),
    ]
