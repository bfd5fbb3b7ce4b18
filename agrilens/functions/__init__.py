"""Column expressions used across the operators."""

from agrilens.functions.numeric import (
    celsius_to_fahrenheit,
    decimal_text_to_double,
    finite_or_null,
    is_finite,
    kg_per_ha_to_q_per_ha,
    kg_per_ha_to_t_per_ha,
    minmax_scale,
    round_half_away,
)
from agrilens.functions.text import (
    capitalize_first,
    compact_number,
    district_label,
    ph_band,
    strip_space,
)
from agrilens.functions.weather import WEATHER_CODES, decode_payload

__all__ = [
    "WEATHER_CODES", "capitalize_first", "celsius_to_fahrenheit", "compact_number",
    "decimal_text_to_double", "decode_payload", "district_label", "finite_or_null",
    "is_finite", "kg_per_ha_to_q_per_ha", "kg_per_ha_to_t_per_ha", "minmax_scale",
    "ph_band", "round_half_away", "strip_space",
]
