"""Which fields streamed flights lack, leave null or fill with the wrong JSON type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.schemas import FLIGHT_FIELDS, FLIGHT_TEXT_FIELDS
from contrail.session import checkpoint_dir
from contrail.streaming.decode import parsed_elements

# Text values are marked by this sign, as a map of text no longer tells "5" from 5. A quote inside
# a JSON text is escaped, so the pattern matches only between a key and its value.
_TEXT_MARK = "="
_KEY_THEN_TEXT = r'"\s*+:\s*+"'
_NUMBER = r'^"?-?(?:[0-9]|NaN|INF|Infinity)'


def field_audit(messages: DataFrame) -> DataFrame:
    """Per field: objects that hold it, lack it, hold null, or hold another type than the landing format's.

    Lists the 32 landing fields and every other key found. Counts are summed
    per field before the shuffle. A key repeated in an object counts once, by
    its last value; NaN counts as null in a number field.
    """
    spark = messages.sparkSession
    checkpoint_dir(spark)
    marked = F.regexp_replace(F.col("value").cast("string"), _KEY_THEN_TEXT, f'":"{_TEXT_MARK}')
    objects = messages.select(F.explode(parsed_elements(marked, "map<string,string>")).alias("_o")).where("_o IS NOT NULL")
    entries = F.map_entries("_o")
    keys = F.map_keys("_o")
    last = F.filter(entries, lambda e, i: ~F.array_contains(F.slice(keys, i + 2, F.size(keys)), e["key"]))
    once = F.when(F.size(F.array_distinct(keys)) < F.size(keys), last).otherwise(entries)
    # The entry without a key counts the object itself.
    itself = F.array(F.struct(F.lit(None).cast("string").alias("key"), F.lit(None).cast("string").alias("value")))
    found = objects.select(F.inline(F.concat(once, itself)))

    value, text, expected = F.col("value"), F.col("key").isin(*FLIGHT_TEXT_FIELDS), F.col("key").isin(*FLIGHT_FIELDS)
    is_text = value.startswith(_TEXT_MARK)
    lost = value.isNull() | (expected & ~text & value.isin("NaN", '"NaN"'))
    wrong = expected & ~lost & F.when(text, ~is_text).otherwise(~value.rlike(_NUMBER))
    counts = found.groupBy("key").agg(
        F.count(F.lit(1)).alias("present"), F.count_if(lost).alias("null_values"), F.count_if(wrong).alias("wrong_type"))
    landing = spark.createDataFrame([(f, 0, 0, 0) for f in FLIGHT_FIELDS], "key string, present long, null_values long, wrong_type long")
    fields = counts.union(landing).groupBy("key").agg(
        *[F.sum(c).alias(c) for c in ("present", "null_values", "wrong_type")]).checkpoint()
    objects_read = fields.agg(F.coalesce(F.max(F.when(F.col("key").isNull(), F.col("present"))), F.lit(0)).alias("_all"))
    return fields.where(F.col("key").isNotNull()).crossJoin(F.broadcast(objects_read)).select(
        F.col("key").alias("field"), expected.alias("expected"), "present",
        (F.col("_all") - F.col("present")).alias("missing"), "null_values", "wrong_type",
    )
