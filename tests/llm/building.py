"""Synthetic text and DataFrame builders for the corpus tests."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    "Twice the same text.",
    "Twice the same text.",
    "it's they'RE we've  I'll   x\n\n\ny  z \x1c\x85",
    "naïve Größe İstanbul ǅ 日本語のテキスト سلام دنیا 🙂👩‍👩‍👧 é",
    "nul\x00in the\x00 middle\x00",
    "12345 678.9 ½ ٣ !!!???",
    "before<|endoftext|> after <|endoftext|><|endoftext|",
    "a" * 1001 + " " + "ab" * 500 + "=" * 777 + " " * 300,
]

# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMN_NAMES = (
    *(
        "row",
        "_row",
        "id",
        "bytes",
        "owner",
        "digest",
        "ranges",
        "position",
        "total",
        "arc",
    ),
    *(
        "stack",
        "place",
        "range",
        "step",
        "domain",
        "found",
        "tokens",
        "seed",
        "parent",
        "odd.name",
    ),
)


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def make_documents_df(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    return make_df(spark, rows, "doc_id bigint, text string")


def random_text(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzéß"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def with_colliding_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns that an operator must pass through, and output columns it must overwrite."""
    return df.select(
        "*",
        *(lit(name).alias(name) for name in (*COLLIDING_COLUMN_NAMES, *output_columns))
    )


def assert_ignores_extra_columns(operator, df: DataFrame) -> None:
    """Assert that extra columns, even those named like outputs, do not change the results."""
    baseline_df = operator(df)
    output_columns = [name for name in baseline_df.columns if name not in df.columns]
    result_df = operator(with_colliding_columns(df, *output_columns))
    assert sorted(result_df.columns) == sorted(
        [*baseline_df.columns, *COLLIDING_COLUMN_NAMES]
    )
    extra_values = {name: name for name in COLLIDING_COLUMN_NAMES}
    expected = [
        sorted((row.asDict() | extra_values).items()) for row in baseline_df.collect()
    ]
    actual = [sorted(row.asDict().items()) for row in result_df.collect()]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
