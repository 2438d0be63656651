"""Test helpers for generating synthetic text and building document DataFrames."""

import random
import re

from pyspark.sql import functions as F

from helioframe.sources.tables import create_small_dataframe

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé ri so tü va wi xo yu zä".split()
_FUNCTION_WORDS = "the of and to in a is it".split()


def generate_words(rng: random.Random, num_words: int) -> list[str]:
    return [
        (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(num_words)
    ]


def generate_prose(rng: random.Random, num_words: int) -> str:
    words = generate_words(rng, num_words)
    return " ".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, num_words, 12)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, texts, ids=None):
    """Create a DataFrame of ``doc_id`` and ``text``, coalesced to two partitions."""
    rows = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    return create_small_dataframe(spark, rows, "doc_id long, text string").coalesce(2)


def with_clashing_columns(df, *names):
    """Add columns that collide with an operator's own column names, plus one with a dot in its name."""
    return df.withColumns({name: F.lit("theirs") for name in (*names, "odd.name")})


def uses_python_workers(df):
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
