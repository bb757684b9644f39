"""Decode JSON payload bytes into the twelve typed fields of a transfer.

Streaming jobs re-plan this step for every micro-batch, so the per-field expressions are SQL strings,
which take one JVM call instead of one per operator.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from moneytrail.schemas import INT, STRING, TRANSFER

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# A cast alone would also accept "1d", "0x1p3" and "inf".
_NUMBER_PATTERN = (
    r"\A\s*(?:[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN|-?Infinity)\s*\z"
)
# Match from the end of the previous match through the next member whose value is an unquoted number
# with a fraction or exponent. The parser would round that value to a double, so it is quoted first.
_FLOAT_PATTERN = r"-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][+-]?\d++)?(?=\s*+[,}])"
_NEXT_FLOAT_PATTERN = rf"""\G((?:[^":]++|"(?:[^"\\]++|\\.)*+"|:(?!\s*+{_FLOAT_PATTERN}))*+:\s*+)({_FLOAT_PATTERN})"""


def payload_text(payload: Column) -> Column:
    """Decode payload bytes as UTF-8, replacing invalid bytes with U+FFFD."""
    return F.make_valid_utf8(payload.cast("string"))


def decode(deliveries: DataFrame) -> DataFrame:
    """Parse each row's ``payload``, adding the transfer fields and a rejection ``reason``.

    Numbers may be quoted. Missing, null or empty numbers default to 0, and integer fields are truncated.
    Duplicate keys use the last value, and text after the JSON object is ignored. A rejected payload has
    null fields and the first reason that applies: ``malformed_json``, ``unknown_field`` or
    ``bad_value``. Supports streaming and batch DataFrames, and parses each payload once.
    """
    input_cols = [f"`{name}`" for name in deliveries.columns]
    json_text = F.regexp_replace(
        payload_text(F.col("payload")), _NEXT_FLOAT_PATTERN, '$1"$2"'
    )
    members = F.from_json(json_text, "map<string,string>", _STRICT_JSON)
    valid_fields = ", ".join(
        f"if(reason IS NULL, {name}, NULL) AS {name}" for name in TRANSFER.names
    )
    return (
        deliveries.withColumn("_members", members)
        .selectExpr(
            *input_cols,
            "reverse(map_keys(_members)) AS _keys",
            "reverse(map_values(_members)) AS _values",
        )
        .selectExpr(*input_cols, "_keys", *map(_last_token_sql, TRANSFER.names))
        .selectExpr(*input_cols, "_keys", *map(_cast_field_sql, TRANSFER))
        .selectExpr("*", _reject_reason_sql())
        # The generator blocks predicate pushdown, which would otherwise parse the payload once per field.
        .selectExpr(*input_cols, f"inline(array(struct(reason, {valid_fields})))")
    )


def _last_token_sql(name: str) -> str:
    return f"get(_values, int(array_position(_keys, '{name}')) - 1) AS {name}"


def _cast_field_sql(field: StructField) -> str:
    """Build SQL that casts a raw token to the field's type, or to null if it is not a valid number of that type."""
    token = field.name
    if field.dataType == STRING:
        return token
    # Truncate integer fields as strings, since casting to double first could round them up.
    truncated = f"if({token} RLIKE r'\\d\\.\\d*\\s*\\z', substring_index({token}, '.', 1), {token})"
    number_sql = f"""CASE
        WHEN {token} IS NULL OR {token} = '' THEN 0D
        WHEN {token} RLIKE r'{_NUMBER_PATTERN}' THEN try_cast({truncated if field.dataType == INT else token} AS DOUBLE)
    END"""
    return f"try_cast({number_sql} AS {field.dataType.simpleString()}) AS {field.name}"


def _reject_reason_sql() -> str:
    known_keys = ", ".join(f"'{name}'" for name in TRANSFER.names)
    has_bad_value = " OR ".join(
        f"{field.name} IS NULL" for field in TRANSFER if field.dataType != STRING
    )
    return f"""CASE
        WHEN _keys IS NULL THEN 'malformed_json'
        WHEN size(array_except(_keys, array({known_keys}))) > 0 THEN 'unknown_field'
        WHEN {has_bad_value} THEN 'bad_value'
    END AS reason"""
