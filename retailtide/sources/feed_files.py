"""Parse the text of landed snapshot files, regardless of field case, order or count.

Spark's built-in readers apply one schema to a whole directory, matching CSV by position and JSON
by case-sensitive name. Each feed file declares its own fields, so lines are split and matched by
name with column expressions. An unparseable line becomes a row flagged ``malformed``, with its raw
text in ``unparsed``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    btrim,
    coalesce,
    col,
    get,
    isnotnull,
    isnull,
    lit,
    map_keys,
    map_values,
    octet_length,
    posexplode,
    split,
    substring_index,
    transform,
    when,
)

from retailtide.functions.numbers import parse_number
from retailtide.functions.reuse import evaluate_once
from retailtide.functions.text import (
    column_names,
    parse_csv_fields,
    parse_json_fields,
    trim_to_null,
)
from retailtide.schemas import FEED_COLUMNS, FEED_TEXT_COLUMNS, MEASURE_COLUMNS

# Lines of files above this size are repartitioned; smaller files are parsed without a shuffle.
LARGE_FILE_BYTES = 1 << 20

_LINE_END = r"\r?\n|\r\z"


def parse_feed_files(files: DataFrame) -> DataFrame:
    """Parse the CSV and JSON bodies of ``(file_id, format, body)`` into one row per data line."""
    files = files.filter(col("format").isin("csv", "json"))
    is_large = octet_length("body") > LARGE_FILE_BYTES
    large_file_lines = _explode_numbered_lines(files.filter(is_large)).repartition(
        "file_id", "line_no"
    )
    return parse_lines(
        _explode_numbered_lines(files.filter(~is_large)).unionByName(large_file_lines)
    )


def with_header_layout(files: DataFrame, first_line: Column) -> DataFrame:
    """Add the CSV header's field count (``width``) and feed column positions (``places``)."""
    header = column_names(
        parse_csv_fields(btrim(first_line, lit("\N{BYTE ORDER MARK}\r")))
    )
    return files.select("*", evaluate_once(header=header)).withColumns(
        {"width": array_size("header"), "places": _get_column_positions(col("header"))}
    )


def lines_to_snapshots(lines: DataFrame) -> DataFrame:
    """Drop malformed lines and project the rest to the raw feed schema."""
    valid_lines = lines.filter(~col("malformed"))
    return valid_lines.select(*FEED_COLUMNS, lit(None).cast("string").alias("name"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into the feed columns, skipping blank lines and headers.

    The input must also have ``file_id``, ``line_no``, ``is_csv`` and the ``width`` and ``places``
    columns added by ``with_header_layout``.
    """
    is_csv, line = col("is_csv"), col("line")
    lines = lines.filter(
        trim_to_null(line).isNotNull() & ~(is_csv & (col("line_no") == 1))
    )
    csv = when(is_csv, parse_csv_fields(line))
    json = when(~is_csv, parse_json_fields(line))
    parsed = lines.select("*", evaluate_once(csv=csv, json=json))
    with_json_fields = parsed.withColumns(
        {"names": column_names(map_keys("json")), "values": map_values("json")}
    )
    csv_values = when(
        array_size("csv") == col("width"),
        _select_by_position(col("csv"), col("places")),
    )
    json_values = when(
        isnotnull("json"),
        _select_by_position(col("values"), _get_column_positions(col("names"))),
    )
    raw_values = coalesce(csv_values, json_values)
    return _extract_feed_columns(
        with_json_fields.select(
            "file_id", "line_no", "line", evaluate_once(texts=raw_values)
        )
    )


def _explode_numbered_lines(files: DataFrame) -> DataFrame:
    files = files.select("file_id", (col("format") == "csv").alias("is_csv"), "body")
    return (
        with_header_layout(files, when(col("is_csv"), substring_index("body", "\n", 1)))
        .select("*", posexplode(split("body", _LINE_END)).alias("index", "line"))
        .withColumn("line_no", col("index") + 1)
        .select("file_id", "line_no", "line", "is_csv", "width", "places")
    )


def _get_column_positions(field_names: Column) -> Column:
    """Return the 1-based position of each feed column in ``field_names``, or 0 if missing."""
    return array(*(array_position(field_names, column) for column in FEED_COLUMNS))


def _select_by_position(values: Column, positions: Column) -> Column:
    return transform(positions, lambda position: get(values, position.cast("int") - 1))


def _extract_feed_columns(lines: DataFrame) -> DataFrame:
    is_malformed = isnull("texts")
    text_values = transform(
        F.slice("texts", 1, len(FEED_TEXT_COLUMNS)), lambda text: when(text != "", text)
    )
    numeric_values = transform(
        F.slice("texts", len(FEED_TEXT_COLUMNS) + 1, len(MEASURE_COLUMNS)), parse_number
    )
    return lines.select(
        "*", evaluate_once(words=text_values, numbers=numeric_values)
    ).select(
        "file_id",
        "line_no",
        is_malformed.alias("malformed"),
        *(
            get("words", index).alias(name)
            for index, name in enumerate(FEED_TEXT_COLUMNS)
        ),
        *(
            get("numbers", index).alias(name)
            for index, name in enumerate(MEASURE_COLUMNS)
        ),
        when(is_malformed, col("line")).alias("unparsed"),
    )
