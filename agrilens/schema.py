"""Column names and types of the stored crop table and its side inputs."""

from __future__ import annotations

from pyspark.sql import types as T

# Stored crop table columns, in stored order (the surrogate key first).
CROP_COLUMNS = [
    "id", "dist_code", "year", "state_code", "state_name", "dist_name", "crop",
    "area_ha", "yield_kg_per_ha",
    "n_req_kg_per_ha", "p_req_kg_per_ha", "k_req_kg_per_ha",
    "total_n_kg", "total_p_kg", "total_k_kg",
    "temperature_c", "humidity_pct", "ph", "rainfall_mm", "wind_speed_m_s", "solar_radiation",
]

CROP_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("dist_code", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("state_code", T.LongType()),
    T.StructField("state_name", T.StringType()),
    T.StructField("dist_name", T.StringType()),
    T.StructField("crop", T.StringType()),
] + [T.StructField(c, T.DoubleType()) for c in CROP_COLUMNS[7:]])

# The cleaned record without its key: what a load produces.
CLEAN_COLUMNS = CROP_COLUMNS[1:]

# Recommender features, in model order.
FEATURES = [
    "n_req_kg_per_ha", "p_req_kg_per_ha", "k_req_kg_per_ha",
    "temperature_c", "humidity_pct", "ph", "rainfall_mm",
]

# Form fields of a recommendation request, in the same order as FEATURES.
FORM_FIELDS = ["nitrogen", "phosphorus", "potassium", "temperature", "humidity", "ph", "rainfall"]

# Dimensions a dashboard selection can filter on, and their stored columns.
DIMENSIONS = {"year": "year", "crop": "crop", "state": "state_name", "district": "dist_name"}
