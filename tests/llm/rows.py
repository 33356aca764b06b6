"""Small tables that the tests of this folder build."""

from __future__ import annotations

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, lang=None, first=0):
    """Documents with ids from ``first`` on."""
    rows = [(first + i, t, lang, "made", None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


def with_odd_columns(df, *names):
    """Extra columns whose names clash with those that an operator makes, all null."""
    from pyspark.sql import functions as F

    for name in names:
        df = df.withColumn(name, F.lit(None).cast("string"))
    return df


# Texts made up for the tests: empty, blank, very long, several scripts, control and joined characters.
ODD_TEXTS = [
    None,
    "",
    " ",
    "\n\t    x",
    "a",
    "don't we'll I'M 'S it's",
    "Ünïcödé Straße ΟΔΟΣ İstanbul ﬁ",
    "éä ́x",
    "日本語 テスト 漢字かな",
    "👩‍👩‍👧 emoji 🎉🎉",
    "<|endoftext|> in a text <|endoftext|><|endoftext|>",
    "<|startoftext|>x<|endoftext|>",
    "a\x1cb\x1fc\x85d\x00e\x7ff",
    "x" * 30_000,
    "word " * 9_000,
    "   leading and trailing   ",
    "1234567890 12.5e7 ½ ² Ⅷ",
    "مرحبا بالعالم नमस्ते",
]
