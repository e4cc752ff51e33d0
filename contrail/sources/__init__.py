"""Readers and writers: landed Parquet, the yearly CSV, the message topic and layer tables."""

from contrail.sources.files import (
    read_flight_csv,
    read_landing,
    read_messages,
    read_producer_sends,
    read_yearly,
    table_path,
)
from contrail.sources.catalog import prepare_layer, publish_table, read_layer_table

__all__ = [
    "prepare_layer", "publish_table", "read_flight_csv", "read_landing", "read_layer_table",
    "read_messages", "read_producer_sends", "read_yearly", "table_path",
]
