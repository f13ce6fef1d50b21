"""Strict parsers for JSON strings and the value formats used in CRM exports.

Every parser returns null for malformed input instead of failing the job.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    get,
    lit,
    make_dt_interval,
    regexp_replace,
    substring,
    when,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_UP_TO_NEXT_NUMBER = rf'\G((?:{_STRING}|[^"\d-]++)*+)({_NUMBER})(?=\s*[,}}\]])'
# Parsing preserves unsigned integers, but may reformat numbers with a minus sign, decimal point or exponent.
_LOSSY_NUMBER = r":\s*+(?:-|\d++[.eE])"

# Patterns for valid export values.
_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME = rf"{_DATE}T\d{{2}}:\d{{2}}:\d{{2}}(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)"
_AMOUNT = r"-?\d{1,12}(?:\.\d{1,2})?"


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one JSON value of any type. Return null for null input."""
    sentinel = _checksum(text)
    values = from_json(
        concat(lit("["), text, lit(","), sentinel, lit("]")),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return when(text.isNotNull(), get(values, 1).eqNullSafe(sentinel))


def with_json_fields(df: DataFrame, text_column: str) -> DataFrame:
    """Add ``fields``, a map from each top-level key of a JSON object to its value as a string.

    ``fields`` is null unless the text is exactly one complete object. By default, Spark's parser
    ignores anything after the first value and reformats numbers (12345678.90 becomes 1.23456789E7).
    To prevent this, such numbers are quoted first, and the text is parsed as the first element of an
    array whose second element must match a checksum sentinel that the input cannot have supplied.
    """
    text = col(text_column)
    numbers_quoted = regexp_replace(text, _UP_TO_NEXT_NUMBER, '$1"$2"')
    lossless_json = when(text.rlike(_LOSSY_NUMBER), numbers_quoted).otherwise(text)
    with_sentinel = concat(
        lit("["), lossless_json, lit(',{"seal":'), _checksum(text), lit("}]")
    )
    # A generator blocks predicate pushdown, so each string is parsed only once regardless of downstream use.
    parsed = explode(
        array(
            from_json(with_sentinel, "array<map<string,string>>", _STRICT_JSON_OPTIONS)
        )
    )
    is_valid = get("_items", 1)["seal"] == _checksum(text)
    return (
        df.withColumn("_items", parsed)
        .withColumn("fields", when(is_valid, get("_items", 0)))
        .drop("_items")
    )


def parse_digits(text: Column, most: int = 18) -> Column:
    """Parse an integer consisting only of 1 to ``most`` ASCII digits."""
    return _null_unless_matches(text, rf"\d{{1,{most}}}").try_cast("bigint")


def parse_amount(text: Column) -> Column:
    """Parse an amount with an optional minus sign, up to 12 integer digits and up to 2 decimal places."""
    return _null_unless_matches(text, _AMOUNT).try_cast("decimal(14,2)")


def parse_midnight(text: Column) -> Column:
    """Parse a valid YYYY-MM-DD date as a timestamp at midnight."""
    return _null_unless_matches(text, _DATE).try_cast("timestamp_ntz")


def parse_utc_time(text: Column) -> Column:
    """Parse a valid YYYY-MM-DDTHH:MM:SS timestamp followed by Z or an offset, and convert it to UTC."""
    local_time = substring(_null_unless_matches(text, _TIME), 1, 19).try_cast(
        "timestamp_ntz"
    )
    zone = substring(text, 20, 6)
    minutes = substring(zone, 2, 2).try_cast("int") * 60 + substring(
        zone, 5, 2
    ).try_cast("int")
    offset_minutes = (
        when(zone == "Z", 0).when(zone.startswith("-"), -minutes).otherwise(minutes)
    )
    return local_time - make_dt_interval(mins=offset_minutes)


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return when(text.rlike(rf"\A(?:{pattern})\z"), text)


def _checksum(text: Column) -> Column:
    return xxhash64(text).cast("string")
