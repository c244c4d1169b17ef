"""Small corpora for tests. All texts are synthetic."""

import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import get_physical_plan

# Covers null and empty values, whitespace variants, non-Latin scripts and long repeated sequences.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "one",
    "Two  words ",
    "Two  words ",
    "it's 'S they'll've ''t 12.5% a.b,c",
    "no break     wide　 x\u0085 y\x1c z\x00 w\x0b\x0c v",
    "ÀÉÎ İstanbul STRASSE straße ǅ 日本語のテキスト 🙂👩‍👩‍👧 é",
    "<|endoftext|> is only text here",
    "line\r\nline\r\nline\n\nline\n \n ",
    "x" * 20_000,
    "ab " * 30_000,
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(rng: random.Random, n_words: int) -> str:
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def table(spark: SparkSession, schema: str, rows) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def documents(spark: SparkSession, texts) -> DataFrame:
    """Create a documents DataFrame from the texts, with sequential ids starting at 0."""
    return table(spark, "doc_id bigint, text string", enumerate(texts))


def collect_sorted_records(df: DataFrame, key: str = "doc_id") -> list[dict]:
    return df.toArrow().sort_by(key).to_pylist()


def stored(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def uses_python_udf(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|MapInArrow", get_physical_plan(df)))
