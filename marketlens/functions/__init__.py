"""Column expressions shared by the jobs."""

from marketlens.functions.sequential import look_boundaries
from marketlens.functions.stats import (
    chi2_sf,
    normal_sf,
    normal_two_sided,
    t_sf,
    t_two_sided,
    z_quantile,
)
from marketlens.functions.text import normalize_text, parse_number

__all__ = [
    "look_boundaries",
    "chi2_sf", "normal_sf", "normal_two_sided", "t_sf", "t_two_sided", "z_quantile",
    "normalize_text", "parse_number",
]
