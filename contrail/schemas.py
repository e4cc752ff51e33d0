"""Fixed schemas of the flight record, the message topic and the yearly extract."""

from pyspark.sql import types as T

# The flight record as the stream carries it and the landing table stores it:
# 32 nullable columns in this order; nine text fields, every other field a double.
FLIGHT_TEXT_FIELDS = (
    "FL_DATE", "AIRLINE", "AIRLINE_DOT", "AIRLINE_CODE",
    "ORIGIN", "ORIGIN_CITY", "DEST", "DEST_CITY", "CANCELLATION_CODE",
)
FLIGHT_FIELDS = (
    "FL_DATE", "AIRLINE", "AIRLINE_DOT", "AIRLINE_CODE",
    "DOT_CODE", "FL_NUMBER",
    "ORIGIN", "ORIGIN_CITY", "DEST", "DEST_CITY",
    "CRS_DEP_TIME", "DEP_TIME", "DEP_DELAY", "TAXI_OUT",
    "WHEELS_OFF", "WHEELS_ON", "TAXI_IN",
    "CRS_ARR_TIME", "ARR_TIME", "ARR_DELAY",
    "CANCELLED", "CANCELLATION_CODE", "DIVERTED",
    "CRS_ELAPSED_TIME", "ELAPSED_TIME", "AIR_TIME", "DISTANCE",
    "DELAY_DUE_CARRIER", "DELAY_DUE_WEATHER", "DELAY_DUE_NAS",
    "DELAY_DUE_SECURITY", "DELAY_DUE_LATE_AIRCRAFT",
)
FLIGHT_NUMERIC_FIELDS = tuple(f for f in FLIGHT_FIELDS if f not in FLIGHT_TEXT_FIELDS)

FLIGHT_SCHEMA = T.StructType(
    [
        T.StructField(f, T.StringType() if f in FLIGHT_TEXT_FIELDS else T.DoubleType(), True)
        for f in FLIGHT_FIELDS
    ]
)

# The five delay causes, in the order used for tie-breaks and reports.
DELAY_CAUSES = ("CARRIER", "WEATHER", "NAS", "SECURITY", "LATE_AIRCRAFT")
CAUSE_FIELDS = tuple(f"DELAY_DUE_{c}" for c in DELAY_CAUSES)

# A message as a topic reader returns it.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
    ]
)

PRODUCER_SEND_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("rows_sent", T.LongType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("sent_at", T.TimestampType(), True),
    ]
)

# The yearly CSV extract: header names as written, every column text.
YEARLY_FIELDS = (
    "FL_DATE", "OP_CARRIER", "OP_CARRIER_FL_NUM", "ORIGIN", "DEST",
    "CRS_DEP_TIME", "DEP_TIME", "DEP_DELAY", "TAXI_OUT", "WHEELS_OFF",
    "WHEELS_ON", "TAXI_IN", "CRS_ARR_TIME", "ARR_TIME", "ARR_DELAY",
    "CANCELLED", "CANCELLATION_CODE", "DIVERTED", "CRS_ELAPSED_TIME",
    "ACTUAL_ELAPSED_TIME", "AIR_TIME", "DISTANCE", "CARRIER_DELAY",
    "WEATHER_DELAY", "NAS_DELAY", "SECURITY_DELAY", "LATE_AIRCRAFT_DELAY",
    "UNNAMED_27",
)
YEARLY_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in YEARLY_FIELDS])
# The empty trailing column a spreadsheet export leaves behind, under both spellings.
YEARLY_JUNK_COLUMNS = ("UNNAMED_27", "Unnamed: 27")
# Measures typed as numbers; the yearly extract names causes *_DELAY.
YEARLY_MEASURES = (
    "DEP_DELAY", "ARR_DELAY", "DISTANCE",
    "CARRIER_DELAY", "WEATHER_DELAY", "NAS_DELAY", "SECURITY_DELAY", "LATE_AIRCRAFT_DELAY",
)
