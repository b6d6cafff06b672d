"""Small synthetic corpora for the tests."""

from random import Random

import pyarrow as pa
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "a",
    "A",
    "123 456 !!!",
    "It's  TWO\n\nlines,\r\n\tisn't it?  ",
    "İstanbul ΟΔΥΣΣΕΥΣ ǅ ẞ Café Café ́x",
    "no break    em　wide \x1c\x1f \x85 ​ \x00 end",
    "日本語のテキスト 中文 한국어 👩‍👩‍👧 🎉🎉 ٣٤ ½",
    "x<|endoftext|>y <|startoftext|> <|ENDOFTEXT|> </s> </w> ▁",
    "a" * 3001 + " " + "ab" * 500 + "!" * 77,
]
# Column names that the operators also use, added to inputs to expose name collisions.
CONFLICTING_COLUMNS = (
    "score lang_pred digest keep_id kept count ids row item offset sequence_id length start doc "
    "hash removed weight sketch bucket component_id fingerprint held_out word rows document tie"
).split()


def prose(rng: Random, num_words: int, alphabet: str = "etaoinshrdlu") -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return edge-case texts, a very long text, a duplicate row, and duplicate, null and boundary IDs."""
    long_text = prose(Random(0), 40_000)
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (100, long_text),
        (101, "the same row twice"),
        (101, "the same row twice"),
        (102, "one id"),
        (102, "two texts"),
        (None, "a row without an id"),
        (None, None),
        (-(2**63), "the lowest id"),
        (2**63 - 1, "the highest id"),
    ]


def make_docs_df(spark, rows, text_column="text", id_column="doc_id"):
    """Build a three-partition DataFrame from (id, text[, lang]) rows, plus CONFLICTING_COLUMNS."""
    columns = [[(*row, None)[i] for row in rows] for i in range(3)]
    fields = [
        (id_column, pa.int64()),
        (text_column, pa.string()),
        ("lang", pa.string()),
    ]
    docs_df = spark.createDataFrame(
        pa.table(columns, schema=pa.schema(fields))
    ).repartition(3)
    return docs_df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def sort_rows(rows):
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
