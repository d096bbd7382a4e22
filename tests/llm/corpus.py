"""Small test corpora. All texts are synthetic, and the edge cases are deliberately malformed."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.builders import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "en": "th er ing and sh ou wh ea ly ed".split(),
    "de": "sch ung ei ch keit ä ü ge ver tz".split(),
    "ru": "пр ов ени ст ко ра ть ый на ще".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "12 345 !!! ...",
    "  It's  DON'T we'll 'S\n\n\nthree   spaces   ",
    "x<|endoftext|>y  <|endoftext|> <|startoftext|><|ENDOFTEXT|> <|endoftext",
    "ΟΔΟΣ İstanbul ǅ ẞ e\u0301 =\u0338 a=\u0338b \u212a \u1100\u1161",
    "no\u00a0break \u00a0 thin\u2009 \u3000 wide\u0085 next\u180e \u2028 \x1c \x00 \ufeff",
    "😀👩\u200d👩\u200d👧 ½² ٣ Ⅷ 𝔘 \U00031350 a.b,c;d:e/f+g=h 3.14",
    "语言模型需要数据，数据需要清洗。" * 60,
    "a" * 3001,
    "ab" * 700 + " " + "!" * 999 + "</w>",
]


def random_text(rng: random.Random, num_words: int, language: str = "en") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def documents(texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return make_df(
        (
            (doc_id, text, "en", "web", len(text or ""))
            for doc_id, text in enumerate(texts)
        ),
        DOCUMENTS_SCHEMA,
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with internal temporary columns, plus columns with the given ``names``."""
    return df.withColumns(
        {name: lit("mine") for name in ("row", "key", "count", "block", "a.b", *names)}
    )


def collect_column_by_id(df: DataFrame, column: str) -> list:
    return [
        row[column]
        for row in sorted(
            df.select("doc_id", column).collect(), key=lambda row: row.doc_id
        )
    ]


def shingles(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }
