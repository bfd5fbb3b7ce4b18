"""Decoding of stored weather service responses into display fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weather service condition codes and their labels, in code order.
WEATHER_LABELS = {
    0: "Clear sky", 1: "Mainly clear", 2: "Partly cloudy", 3: "Overcast",
    45: "Fog", 48: "Fog",
    51: "Light drizzle", 53: "Drizzle", 55: "Dense drizzle", 56: "Freezing drizzle", 57: "Freezing drizzle",
    61: "Light rain", 63: "Rain", 65: "Heavy rain", 66: "Freezing rain", 67: "Freezing rain",
    71: "Light snow", 73: "Snow", 75: "Heavy snow", 77: "Snow grains",
    80: "Rain showers", 81: "Rain showers", 82: "Violent showers",
    85: "Snow showers", 86: "Snow showers",
    95: "Thunderstorm", 96: "Thunderstorm, hail", 99: "Thunderstorm, hail",
}
UNKNOWN_LABEL = "—"

# Display symbol by condition family: the first keyword found in the label decides.
ICON_RULES = [("thunder", "⛈"), ("snow", "❄"), ("shower", "☔"), ("rain", "☔"), ("drizzle", "☂"),
              ("fog", "≋"), ("overcast", "☁"), ("cloud", "⛅"), ("clear", "☀")]
UNKNOWN_ICON = "?"


def icon_for(label: str) -> str:
    low = label.lower()
    return next((icon for word, icon in ICON_RULES if word in low), UNKNOWN_ICON)


WEATHER_CODES = {code: (label, icon_for(label)) for code, label in WEATHER_LABELS.items()}
UNKNOWN_CONDITION = (UNKNOWN_LABEL, UNKNOWN_ICON)

# Every field is read as text so that numbers and numeric strings both survive.
PAYLOAD_SCHEMA = "current_weather STRUCT<temperature: STRING, windspeed: STRING, weathercode: STRING>"

_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _number(text: Column) -> Column:
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def _code_map(index: int) -> Column:
    pairs = []
    for code, values in WEATHER_CODES.items():
        pairs += [F.lit(code), F.lit(values[index])]
    return F.create_map(*pairs)


def decode_payload(payload: Column | str) -> Column:
    """A struct of (available, temperature_c, wind_kmh, condition, icon).

    ``available`` is true only when the text is a JSON object holding an
    object ``current_weather``; otherwise every other field is null.
    """
    payload = F.col(payload) if isinstance(payload, str) else payload
    current = F.from_json(payload, PAYLOAD_SCHEMA, {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})["current_weather"]
    # The parser stops after the first value; in brackets, anything behind it shows.
    alone = F.json_array_length(F.concat(F.lit("["), payload, F.lit("]"))) == 1
    available = current.isNotNull() & alone
    code_num = current["weathercode"].try_cast("double")
    code = F.when(code_num == F.floor(code_num), code_num.try_cast("int"))
    label = F.coalesce(F.try_element_at(_code_map(0), code), F.lit(UNKNOWN_CONDITION[0]))
    icon = F.coalesce(F.try_element_at(_code_map(1), code), F.lit(UNKNOWN_CONDITION[1]))
    return F.struct(
        F.coalesce(available, F.lit(False)).alias("available"),
        F.when(available, _number(current["temperature"])).alias("temperature_c"),
        F.when(available, _number(current["windspeed"])).alias("wind_kmh"),
        F.when(available, label).alias("condition"),
        F.when(available, icon).alias("icon"),
    )
