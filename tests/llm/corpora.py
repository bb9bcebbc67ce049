"""Small synthetic text corpora for tests."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\v\f",
    "one",
    "Two WORDS",
    "no\N{NO-BREAK SPACE}break\N{EM SPACE}space\u0085here and \x1c there",
    "ÄÖÜ İstanbul 日本語 🙂🙂 \x00 zero\x00bytes",
    "a\n\nb\n\n\n c  d   \n\N{NO-BREAK SPACE}\n\n\N{IDEOGRAPHIC SPACE}e\n\n",
    "it's <|endoftext|> over\n\n<|endoftext|>  <|endoftext|>",
    "line\nline\n \n \nline\r\n#*$%&|<> line",
    "x " * 400,
    "y" * 3000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "_range _stretch attention block bucket bytes carried copies count draw fingerprint group kept key label number "
    "original part place plan position rank row salt score shard size start target taken vector"
).split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of random pseudo-words, twelve words per line."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne su ta ri po de fu an el".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` tuples, optionally followed by language and source."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in full_rows], DOCUMENT_SCHEMA
    )
    return spark.createDataFrame(table).coalesce(3)


def build_edge_case_rows() -> list[tuple]:
    """Build rows with edge-case texts, a very long text, a duplicate row, duplicate and extreme ids, and nulls in every column."""
    return [
        *((doc_id, text, "en", "web") for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
        (100, generate_text(100, 60_000), "en", None),
        (101, generate_text(101, 40), None, "web"),
        (101, generate_text(101, 40), None, "web"),
        (101, generate_text(102, 40), None, None),
        (None, generate_text(101, 40), "en", "web"),
        (None, None, None, None),
        (-(2**62), generate_text(103, 30), "de", ""),
        (2**62, generate_text(103, 30), "de", "Äther"),
    ]


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(F.lit("extra").alias(name) for name in [*CONFLICTING_COLUMNS, "with.dot"]),
    )


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(arrow_table[name].to_pylist() for name in columns)))


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(marker in plan for marker in ("Python", "InArrow", "InPandas"))
