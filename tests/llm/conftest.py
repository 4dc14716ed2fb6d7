import pytest
from pyspark.sql import functions as F

DOCS = "doc_id long, text string, source string, lang string"


@pytest.fixture()
def docs(spark):
    """Documents from (doc_id, text[, source]) with extra columns whose names the operators also use."""
    def make(rows):
        full = [(row[0], row[1], row[2] if len(row) > 2 else "a", "en") for row in rows]
        frame = spark.createDataFrame(full, DOCS).repartition(3)
        return frame.withColumns({name: F.lit(7) for name in ("print", "size", "row", "words", "position", "before", "count", "part")})

    return make


#: Texts made up for the tests: empty, without words, long, repeated and beyond ASCII.
ODD_TEXTS = [
    None, "", " ", "\n\n", "one", "Two words", "a b c d e", "ÄÖ ß Ünï\u3000x\u212a", "x" * 5000, "word " * 3000,
    "All rights reserved. all RIGHTS reserved", "tab\tand  spaces ", "<|endoftext|> <s> </s>", "▁▁ a", "\x00\x01", "😀 ok",
]


@pytest.fixture()
def odd_docs(docs):
    """Odd texts under repeated and missing ids and sources."""
    rows = [(k, text, None if k % 5 == 0 else f"s{k % 3}") for k, text in enumerate(ODD_TEXTS)]
    return docs(rows + rows[:4] + [(None, "Two words"), (None, None, None), (3, "other text")])
