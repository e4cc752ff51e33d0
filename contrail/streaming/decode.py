"""Message decoding shared by the batch and streaming paths.

A message value is UTF-8 JSON holding an array of flight objects (a single
object counts as a one-element array). ``from_json`` with a fixed schema
matches keys exactly and case-sensitively. A value that is not one complete
JSON array or object gives NULL, a field of the wrong JSON type gives NULL for
that field only, and an element that is no object gives a flight without values.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions import nan_to_null
from contrail.schemas import FLIGHT_FIELDS, FLIGHT_NUMERIC_FIELDS, FLIGHT_SCHEMA

FLIGHTS_TYPE = T.ArrayType(FLIGHT_SCHEMA, True)


_BLANKS = " \t\r\n"
_STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}


def _without_misfits(value: Column, schema: T.StructType) -> Column:
    """Rename keys whose value has the wrong JSON type, which the parser would convert, so that they match no field."""
    text = "|".join(f.name for f in schema if f.dataType == T.StringType())
    other = "|".join(f.name for f in schema if f.dataType != T.StringType())
    return F.regexp_replace(value, rf'"(?:{text})"(?=\s*+:\s*+[^"\s])|"(?:{other})"(?=\s*+:\s*+")', '"-"')


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def parsed_elements(value: Column, kind: str) -> Column:
    """The elements of a JSON array, or a single JSON object, each read as ``kind``; NULL for any other text.

    An element that is no object is NULL. The parser ignores what follows a
    complete value. So the value is parsed as the first of two elements of an
    outer array, which fails, or has other elements, if anything follows it.
    """

    def parsed(text: Column, element: str) -> Column:
        single = text.startswith("{")
        framed = F.concat(F.when(single, "[[").otherwise("["), text, F.when(single, "],[]]").otherwise(",[]]"))

        def only(outer: Column) -> Column:
            whole = (F.size(outer) == 2) & (F.size(F.get(outer, F.lit(1))) == 0) & (~single | (F.size(F.get(outer, F.lit(0))) == 1))
            return F.when(whole, F.get(outer, F.lit(0)))

        return _bound(F.from_json(framed, f"array<array<{element}>>", _STRICT), only)

    def elements(text: Column) -> Column:
        # An element that is no object fails the whole array; only then is each element parsed by itself.
        each = F.transform(parsed(text, "string"), lambda e: F.when(e.startswith("{"), F.from_json(e, kind, _STRICT)))
        return F.when(text.startswith("{") | text.startswith("["), F.coalesce(parsed(text, kind), each))

    return _bound(F.btrim(value, F.lit(_BLANKS)), elements)


def parsed_flights(value: Column | None = None, schema: T.StructType = FLIGHT_SCHEMA) -> Column:
    """The array of flight structs in a message value; NULL when the value is not JSON of that shape."""
    text = (F.col("value") if value is None else value).cast("string")
    return parsed_elements(_without_misfits(text, schema), schema.simpleString())


def decode_messages(messages: DataFrame, schema: T.StructType = FLIGHT_SCHEMA) -> DataFrame:
    """Add ``flights`` (array of flight structs) and ``flight_count`` to each message.

    The parsed value is exploded from an array of one, as filters on it would
    otherwise move below the parser and repeat its work.
    """
    parsed = messages.select("*", F.explode(F.array(parsed_flights(F.col("value"), schema))).alias("flights"))
    return parsed.withColumn("flight_count", F.coalesce(F.size("flights"), F.lit(0)).cast("long"))


def rejection_reason() -> Column:
    """Why a decoded message yields no flights: NULL_VALUE, EMPTY or MALFORMED; NULL if it yields some."""
    return (
        F.when(F.col("value").isNull(), "NULL_VALUE")
        .when(F.col("flights").isNull(), "MALFORMED")
        .when(F.size("flights") == 0, "EMPTY")
    )


def clean_flight_columns(prefix: str = "") -> list[Column]:
    """The 32 flight columns with NaN numbers turned into NULL."""
    return [
        (nan_to_null(F.col(f"{prefix}{c}")) if c in FLIGHT_NUMERIC_FIELDS else F.col(f"{prefix}{c}")).alias(c)
        for c in FLIGHT_FIELDS
    ]


def flatten_messages(decoded: DataFrame, keep: tuple[str, ...] = (), with_position: bool = False) -> DataFrame:
    """One row per flight element; a NULL or empty array gives no rows.

    ``keep`` names message columns to carry next to each flight, and
    ``with_position`` adds the element's index in its array as ``position``.
    """
    if with_position:
        exploded = decoded.select(*keep, F.posexplode("flights").alias("position", "_f"))
        return exploded.select(*keep, "position", *clean_flight_columns("_f."))
    exploded = decoded.select(*keep, F.explode("flights").alias("_f"))
    return exploded.select(*keep, *clean_flight_columns("_f."))


def decoded_flights(messages: DataFrame) -> DataFrame:
    """The flight rows a set of messages lands: decode then flatten."""
    return flatten_messages(decode_messages(messages))


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Messages that yield no flights, with the reason."""
    decoded = decode_messages(messages).withColumn("reason", rejection_reason())
    return decoded.where(F.col("reason").isNotNull()).select("partition", "offset", "timestamp", "reason")


def ingest_totals(messages: DataFrame) -> DataFrame:
    """Messages read, rejected, non-empty and flights landed, from message-level counts only."""
    decoded = decode_messages(messages)
    agg = decoded.agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(rejection_reason().isNotNull()).alias("rejected_messages"),
        F.coalesce(F.sum("flight_count"), F.lit(0)).cast("long").alias("flights"),
    )
    return agg.select(
        "messages", "rejected_messages",
        (F.col("messages") - F.col("rejected_messages")).alias("nonempty_messages"), "flights",
    )
