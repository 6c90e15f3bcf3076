"""Small test corpora. All texts, labels and credentials are synthetic."""

import random
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tierline.llm.tokenizing import default_tokenizer_file
from tierline.sources.inputs import create_literal_df

SYLLABLES = ("ka", "lo", "mi", "ten", "ru", "sha", "pé", "vo", "nu", "zü")

# Names the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """
    a b cell cells component component_id content copies digest features fingerprint first id label
    node offset old part path prompt rank rate row score side size spans start tags tile tokens
    turns value vector verdict _block _salt
""".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate seeded random text of synthetic words, with a few sentences per line."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 20 + [", ", ". ", ".\n"]) for word in words
    ).strip()


EDGE_CASE_ROWS = [
    (9, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (-4, "One"),
    (2**40, "Ünï 😀 中文\u00a0 x\u2003 y \x00 it's <|endoftext|>  two\n\n three.'s  "),
    (6, generate_text(6, 30_000)),
    (7, "x" * 20_000),
    *[(8, generate_text(8, 40))] * 2,
    (None, "A row without an id."),
]


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a multi-partition ``(doc_id, text)`` DataFrame with extra conflicting columns."""
    return with_conflicting_columns(
        create_literal_df(spark, rows, "doc_id bigint, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a placeholder column for each name in ``CONFLICTING_COLUMN_NAMES`` missing from ``df``."""
    missing_columns = [
        name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns
    ]
    return df.withColumns(dict.fromkeys(missing_columns, F.lit("?")))


def labels(spark: SparkSession, rows) -> DataFrame:
    """Create a ``(doc_id, label)`` DataFrame."""
    return create_literal_df(spark, rows, "doc_id bigint, label int")


@cache
def plain_tokenizer() -> Tokenizer:
    """Load the default tokenizer directly with the ``tokenizers`` library."""
    return Tokenizer.from_file(default_tokenizer_file())


@cache
def encoded(text: str | None) -> list[int]:
    """Return the token ids of the full text, encoded in a single call."""
    return plain_tokenizer().encode(text or "", add_special_tokens=False).ids
