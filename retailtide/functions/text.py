"""Feed text parsing: whitespace trimming, column name normalization, CSV and JSON."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    concat,
    flatten,
    from_json,
    get,
    length,
    lit,
    lower,
    md5,
    nullif,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# Code points with the Unicode White_Space property, which excludes the zero-width non-joiner.
_WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITESPACE = "".join(map(chr, _WHITESPACE_CODE_POINTS))

# Replacements that normalize lowercased feed field names into column names.
_COLUMN_NAME_REPLACEMENTS = {"(%)": "_percent", " ": "_"}

# Possessive quantifiers prevent a regex stack overflow on long fields.
_CSV_FIELD_PATTERN = r'\G((?:"[^"]*+"|[^,"]++)*+),'


def trim_to_null(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace, returning null if the result is empty."""
    return nullif(btrim(text, lit(WHITESPACE)), lit(""))


def column_name(field: str) -> str:
    """Normalize a feed field name to a column name, e.g. ``Close(%)`` to ``close_percent``."""
    name = field.lower()
    for substring, replacement in _COLUMN_NAME_REPLACEMENTS.items():
        name = name.replace(substring, replacement)
    return name


def column_names(fields: Column) -> Column:
    """Apply ``column_name`` normalization to an array of field names known only at runtime."""

    def normalize(field: Column) -> Column:
        name = lower(field)
        for substring, replacement in _COLUMN_NAME_REPLACEMENTS.items():
            name = replace(name, lit(substring), lit(replacement))
        return name

    return transform(fields, normalize)


def parse_csv_fields(line: Column) -> Column:
    """Split a CSV line into any number of unquoted fields, or null if a quote is unclosed."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            field.substr(lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(
            field
        )

    quote_count = octet_length(line) - octet_length(replace(line, lit('"')))
    fields = regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD_PATTERN))
    return when(~line.contains('"'), split(line, ",")).when(
        quote_count % 2 == 0, transform(fields, unquote)
    )


def parse_json_fields(line: Column) -> Column:
    """Parse a JSON line into a map of strings, or null unless it is exactly one object."""
    # Spark stops after the first JSON value and ignores trailing content. To detect that, wrap the
    # line in an array followed by a sentinel, which is parsed only if the whole line was consumed.
    # The sentinel is the line's own hash, so the input cannot spoof it.
    sentinel = md5(line)
    objects = from_json(
        concat(lit("["), line, lit(', {"sentinel": "'), sentinel, lit('"}]')),
        "array<map<string, string>>",
        {"allowSingleQuotes": "false"},
    )
    validated = F.filter(
        array(objects), lambda parsed: get(parsed, 1)["sentinel"] == sentinel
    )
    return get(flatten(validated), 0)
