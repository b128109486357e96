"""Parse and validate the point-of-sale feed: `|`-delimited lines of the sales fact's columns, excluding its key.

Fields are trimmed of spaces, and empty fields become null. The last field, the discount, may be omitted, in which
case it gets the fact table's default. Every message is either accepted or rejected, never both.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    get,
    lit,
    nullif,
    split,
    struct,
    trim,
    when,
)

from tillhouse.model import AMOUNT_TYPE, FACT_SALES, FRACTION_TYPE

FIELDS = {
    column: data_type
    for column, data_type in FACT_SALES.columns.items()
    if column != FACT_SALES.key
}

# Regex for a non-empty field of each type. Only values that fit without rounding or overflow match.
_TYPE_PATTERNS = {
    "bigint": r"[0-9]{1,18}",
    AMOUNT_TYPE: r"-?[0-9]{1,8}(?:\.[0-9]{1,2})?",
    FRACTION_TYPE: r"-?[0-9]{1,3}(?:\.[0-9]{1,2})?",
    "string": r"[^|]++",
}


def parse_valid_sales(messages_df: DataFrame) -> DataFrame:
    """Return the valid messages, with `line` replaced by its typed fields."""
    parsed_columns = {}
    for position, (column, data_type) in enumerate(FIELDS.items()):
        raw_value = _field(position)
        if column in FACT_SALES.defaults:
            raw_value = coalesce(raw_value, lit(str(FACT_SALES.defaults[column])))
        parsed_columns[column] = nullif(raw_value, lit("")).try_cast(data_type)
    return (
        _split(messages_df.filter(_is_valid()))
        .withColumns(parsed_columns)
        .drop("line", "fields")
    )


def get_rejected_messages(messages_df: DataFrame) -> DataFrame:
    """Return the invalid messages, with the rejection `reason` and the first invalid column, `col`.

    The reason is `field_count` (with a null `col`), `missing` for an empty required field, or `malformed`.
    """
    field_count = array_size("fields")
    error = when(
        field_count.isNull() | ~field_count.isin(len(FIELDS) - 1, len(FIELDS)),
        _validation_error("field_count", None),
    )
    for position, (column, data_type) in enumerate(FIELDS.items()):
        raw_value = _field(position)
        if column in FACT_SALES.required:
            error = error.when(raw_value == "", _validation_error("missing", column))
        error = error.when(
            ~raw_value.rlike(rf"\A(?:{_TYPE_PATTERNS[data_type]})?\z"),
            _validation_error("malformed", column),
        )
    return (
        _split(messages_df.filter(~_is_valid()))
        .withColumn("fault", error)
        .select(*messages_df.columns, "fault.*")
    )


def _is_valid() -> Column:
    """Validate the whole line with one regex, so only the few invalid lines need per-field checks."""
    *leading_patterns, last_pattern = (
        f" *+(?:{_TYPE_PATTERNS[data_type]}){'' if column in FACT_SALES.required else '?'} *+"
        for column, data_type in FIELDS.items()
    )
    line = col("line")
    return line.isNotNull() & line.rlike(
        r"\A" + r"\|".join(leading_patterns) + rf"(?:\|{last_pattern})?\z"
    )


def _split(messages_df: DataFrame) -> DataFrame:
    return messages_df.withColumn("fields", split("line", r"\|"))


def _field(position: int) -> Column:
    return trim(get("fields", position))


def _validation_error(reason: str, column: str | None) -> Column:
    return struct(lit(reason).alias("reason"), lit(column).alias("col"))
