"""contrail: flight-operations analytics on Spark.

Ingests flight records from a message topic or files, models them as a star
schema with bronze, silver and gold layers, measures delay and its propagation,
reports airline, airport and route performance, estimates aircraft rotations,
crew duty and fatigue, and validates and exports every layer.

Every operator is a function from DataFrames to a DataFrame (or from Columns to
a Column) so that Catalyst plans the whole chain; the only Python on the data
path is the sequential aircraft-assignment kernel, one pass per partition of
airline days through ``mapInPandas``.
"""

__version__ = "0.1.0"
