"""String helpers for parsing and formatting numbers and for building surrogate keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Stricter than Spark's cast, which also accepts strings such as "NaN", "1d" and "0x1p3".
_NUMBER_PATTERNS = {
    "bigint": r"\A *[+-]?[0-9]+ *\z",
    "double": r"\A *[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z",
}

# Placeholder for nulls in a surrogate key, matching the one used by dbt_utils.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"

# Enough optional digits to format the smallest double without scientific notation.
_PLAIN_DECIMAL_FORMAT = "0.0" + "#" * 339


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def is_number(text: ColumnOrName, data_type: str) -> Column:
    """Check whether the string has the format of `data_type` ("bigint" or "double"), ignoring surrounding spaces."""
    return as_column(text).rlike(_NUMBER_PATTERNS[data_type])


def safe_cast(text: ColumnOrName, data_type: str) -> Column:
    """Cast the string to `data_type` ("bigint" or "double"), returning null for invalid input."""
    return F.when(is_number(text, data_type), as_column(text).try_cast(data_type))


def sql_literal(text: str) -> str:
    """Escape and quote the text as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def safe_cast_sql(column: str, data_type: str) -> str:
    """Return the Spark SQL equivalent of `safe_cast`, for use in views."""
    return f"CASE WHEN {column} RLIKE {sql_literal(_NUMBER_PATTERNS[data_type])} THEN try_cast({column} AS {data_type}) END"


def to_plain_decimal(number_text: Column) -> Column:
    """Reformat a numeric string without scientific notation: "-5.0E-4" becomes "-0.0005"."""
    expanded = F.call_function(
        "format_number", number_text.try_cast("double"), F.lit(_PLAIN_DECIMAL_FORMAT)
    )
    return F.when(number_text.contains("E"), expanded).otherwise(number_text)


def concat_key_parts(*parts: ColumnOrName) -> Column:
    """Cast the key parts to strings and join them with hyphens, replacing nulls with `NULL_KEY_PART`."""
    return F.concat_ws(
        "-",
        *[
            F.coalesce(as_column(part).cast("string"), F.lit(NULL_KEY_PART))
            for part in parts
        ],
    )


def surrogate_key(*parts: ColumnOrName) -> Column:
    """Build a surrogate key as the lowercase hex MD5 of `concat_key_parts(*parts)`."""
    return F.md5(concat_key_parts(*parts))
