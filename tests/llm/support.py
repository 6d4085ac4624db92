"""Sample texts and helpers for the corpus tests. All texts are synthetic, and some are deliberately malformed."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martwright.llm.queries import END_ID, TRAINING_TOKENIZER, tokenizer_path
from tests.support.frames import make_df

DOCS_SCHEMA = "doc_id bigint, text string"

_SYLLABLES = "ka lo mi ne su ta ri vo pel dan ur ish om é".split()
_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def prose(seed: int, words: int = 120) -> str:
    """Generate synthetic text with ten words per sentence and three sentences per line."""
    rng = random.Random(seed)
    random_words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    ]
    sentences = [
        " ".join(random_words[start : start + 10]).capitalize() + "."
        for start in range(0, words, 10)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def junk(seed: int) -> str:
    words = prose(seed).split()
    variants = (
        "### ".join(words),
        " | ".join(words),
        "!! ".join(words[:12] * 10).upper(),
        " ".join(word for word in words[:4] for _ in range(30)),
    )
    return variants[seed % len(variants)]


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "One",
    "two  Words ",
    "a a a",
    "a a a a",
    "x y z x y z\nx y z x y z\n\n \nx y z x y z\r\n",
    "no\u00a0break\u2003here\x85and\x1cthere\x00nul",
    "ÉCOLE İstanbul ΣΑΣ straße e\u0301 \u0301x J\u030c",
    "日本語のテキスト 🌿🌿 \U0001d11e",
    "<s> </s> <unk> <0x41> ▁mark ▁▁ <|endoftext|> <|ENDOFTEXT|> it's 1984, isn't it?'s",
    "#*$%&|<> a@b.c " + " " * 40 + "end",
]
LONG_TEXT = prose(999, 60_000)


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    return make_df(spark, DOCS_SCHEMA, list(enumerate(texts)))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's internal names, plus a dotted name and a duplicate name."""
    return df.select(
        "*",
        *(F.lit("mine").alias(name) for name in (*names, "a.b c", "twice", "twice")),
    )


def lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_MAP)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def library_ids(
    text: str | None, name: str = TRAINING_TOKENIZER, end_id: int = END_ID
) -> list[int]:
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, end_id]
