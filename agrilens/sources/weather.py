"""Stored weather service responses, decoded into display fields."""

from __future__ import annotations

from pyspark.sql import DataFrame

from agrilens.functions import decode_payload

DECODED_COLUMNS = ["reading_id", "available", "temperature_c", "wind_kmh", "condition", "icon"]


def decode_weather(readings: DataFrame) -> DataFrame:
    """One decoded row per reading; a row-wise projection, so it streams too."""
    return readings.select("reading_id", decode_payload("payload").alias("w")).select(
        "reading_id", "w.available", "w.temperature_c", "w.wind_kmh", "w.condition", "w.icon")
