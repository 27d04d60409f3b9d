"""Small synthetic corpora, including the edge cases that every operator must handle."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from roadlens.operators.frames import local_table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "bad blob block copies count fingerprint grade group host ids kept key length offset order path"
    " piece rank row row_key rule score size spans stream target turn verdict weight _piece _turn"
).split()
_SYLLABLES = {
    "aa": "the an ing er on sh wh ea ly st nd ou".split(),
    "bb": "sch ung keit ver ü ach pf ein zu lich ö ge".split(),
    "cc": "ción ñ os rr ue ado mi ja ez bo í ll".split(),
}


def prose(seed: int, words: int = 60, lang: str = "aa") -> str:
    """Generate seeded random text in one of three synthetic languages."""
    rng = random.Random(f"{lang}{seed}")
    tokens = (
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(words)
    )
    return " ".join(tokens)


def table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Build a DataFrame, padding short rows with nulls and adding ``CONFLICTING_COLUMNS``."""
    df = local_table(spark, rows, schema)
    return df.withColumns(
        {name: lit("x") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def make_edge_case_documents() -> list[tuple]:
    """Return rows covering nulls, empty, blank and very long texts, duplicates and a reused ID."""
    duplicate_row = (905, prose(905), "aa", "web", 1)
    return [
        (900, None, "aa", "web", None),
        (901, "", None, None, 0),
        (902, " \t\r\n\x0b\x0c", "bb", "Web", 6),
        (903, prose(903, 60_000), "aa", "books", None),
        (
            904,
            "Ünï\xa0cödé \U0001f697 İ ẞ\x00\x1c\x85 J\u030c \ufeffit's 12 \x01 a\x01",
            None,
            "é",
            None,
        ),
        duplicate_row,
        duplicate_row,
        (905, prose(906, lang="bb"), "bb", "web", 1),
        (None, prose(907), "aa", None, None),
        (None, None, None, None, None),
    ]
