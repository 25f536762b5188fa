"""JSON encoding and strict decoding of tick messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeloom.functions.columns import evaluate_once
from tapeloom.functions.times import format_iso_timestamp
from tapeloom.market.watchlist import MAX_FIELD_LENGTHS
from tapeloom.sources.schemas import MONEY, to_ddl

REQUIRED_FIELDS = ("symbol", "price", "event_time")
TICK_FIELDS = {
    "symbol": "string",
    **dict.fromkeys(["price", "open", "high", "low"], MONEY),
    "volume": "bigint",
    "market_cap": "bigint",
    "event_time": "timestamp",
}
PUBLISHED_FIELDS = {**TICK_FIELDS, "last_market_time": "timestamp"}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# The first pattern matches the common format, which Spark casts directly. The second matches all ISO 8601 calendar
# formats: basic or extended, with hour, minute or second precision, and a period or comma before fractional seconds.
_COMMON_TIMESTAMP_PATTERN = (
    r'^"(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?))"$'
)
_ISO_TIMESTAMP_PATTERN = r'^"(\d{4})(-?)(\d\d)\2(\d\d)T(\d\d)(?:(:?)(\d\d)(?:\6(\d\d)(?:[.,](\d+))?)?)?(Z|[+-]\d\d(?::?\d\d)?)"$'


def encode_ticks(ticks: DataFrame) -> DataFrame:
    """Serialize each tick as a JSON message keyed by symbol, keeping ``event_time`` for ordering in the topic."""
    fields = [
        format_iso_timestamp(name).alias(name) if data_type == "timestamp" else name
        for name, data_type in PUBLISHED_FIELDS.items()
    ]
    return ticks.select(
        F.col("symbol").alias("msg_key"),
        F.to_json(F.struct(*fields)).alias("msg_value"),
        "event_time",
    )


def with_message_fields(messages: DataFrame) -> DataFrame:
    """Parse messages written by :func:`encode_ticks` and add their fields as columns."""
    tick = F.from_json("msg_value", to_ddl(PUBLISHED_FIELDS))
    return messages.withColumn("tick", evaluate_once(tick)).select(
        "msg_key", "msg_value", "tick.*"
    )


def decode_ticks(messages: DataFrame) -> DataFrame:
    """Decode batch or streaming messages without failing on invalid input.

    Null messages are skipped. All other rows keep their message columns and get the tick fields and a ``reason``: null
    for an accepted tick, otherwise the first failed check among ``malformed``, ``symbol``, ``price``, ``event_time``
    and ``other_field``.
    """
    parsed = messages.filter("msg_value IS NOT NULL").withColumn(
        "_values", evaluate_once(_parse_json_strict())
    )
    is_well_formed = "(size(_values) = 2 AND to_json(get(_values, 1).seal) = string(xxhash64(msg_value))) IS TRUE"
    payloads = parsed.selectExpr(
        "*", f"{is_well_formed} AS _whole", "get(_values, 0) AS _json"
    )

    typed_fields = ", ".join(
        f"{_cast_json_sql(f'_json.{name}', data_type)} AS {name}"
        for name, data_type in TICK_FIELDS.items()
    )
    # Values that a variant cannot represent, such as objects with duplicate keys, look like missing fields.
    # Re-parse them as strings to tell the two apart.
    has_invalid_optional_field = " OR ".join(
        f"({name} IS NULL AND from_json(msg_value, '{name} string').{name} IS NOT NULL)"
        for name in TICK_FIELDS
        if name not in REQUIRED_FIELDS
    )
    reason_expr = f"""CASE WHEN NOT _whole THEN 'malformed'
                      WHEN symbol IS NULL OR length(symbol) > {MAX_FIELD_LENGTHS["symbol"]} THEN 'symbol'
                      WHEN price IS NULL THEN 'price'
                      WHEN event_time IS NULL THEN 'event_time'
                      WHEN {has_invalid_optional_field} THEN 'other_field' END AS reason"""
    return (
        payloads.filter("NOT _whole OR _json IS NOT NULL")
        .selectExpr("*", f"inline(array(struct({typed_fields})))")
        .selectExpr(*messages.columns, *TICK_FIELDS, reason_expr)
    )


def get_accepted_ticks(decoded: DataFrame) -> DataFrame:
    """Return the ticks that passed validation, with their message offsets."""
    return decoded.filter("reason IS NULL").select("msg_offset", *TICK_FIELDS)


def rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return the rejected messages unchanged, with their rejection reasons."""
    return decoded.filter("reason IS NOT NULL").select(
        "msg_offset", "msg_key", "msg_value", "reason"
    )


def _cast_json_sql(variant_expr: str, data_type: str) -> str:
    """Build SQL that casts a JSON value to ``data_type``, yielding null on a type mismatch or out-of-range value.

    Numbers and timestamps are parsed from the JSON text. Strings keep their quotes there, so never parse as numbers.
    """
    json_text = f"to_json({variant_expr})"
    extended_format = f"regexp_replace({json_text}, r'{_ISO_TIMESTAMP_PATTERN}', '$1-$3-$4T$5:$7:$8.$90$10')"
    normalized_timestamp = f"IF({json_text} RLIKE r'{_ISO_TIMESTAMP_PATTERN}', replace(replace({extended_format}, '::', ':00:'), ':.', ':00.'), NULL)"
    return {
        "string": f"IF(schema_of_variant({variant_expr}) = 'STRING', string({variant_expr}), NULL)",
        "bigint": f"IF(schema_of_variant({variant_expr}) = 'BIGINT', try_cast({json_text} AS bigint), NULL)",
        MONEY: f"try_cast({json_text} AS {MONEY})",
        "timestamp": f"""coalesce(try_cast(regexp_extract({json_text}, r'{_COMMON_TIMESTAMP_PATTERN}') AS timestamp),
                                  try_cast({normalized_timestamp} AS timestamp))""",
    }[data_type]


def _parse_json_strict() -> Column:
    """Parse ``[message, {"seal": hash of the message}]``, preserving each field's JSON type.

    Spark stops parsing after the first complete JSON value, so it would accept trailing text. The ``seal`` object is a
    sentinel: it is parsed as the second of two elements only if the message is exactly one JSON value.
    """
    wrapped_json = F.expr(
        """concat('[', msg_value, ',{"seal":', xxhash64(msg_value), '}]')"""
    )
    fields_ddl = to_ddl(dict.fromkeys([*TICK_FIELDS, "seal"], "variant"))
    return F.from_json(
        wrapped_json, f"array<struct<{fields_ddl}>>", _STRICT_JSON_OPTIONS
    )
