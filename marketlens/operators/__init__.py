"""Reusable DataFrame operators."""

from marketlens.operators.cleaning import (
    band,
    clean_columns,
    filter_iqr,
    impute_by_group,
    iqr_bounds,
    snake_case,
)
from marketlens.operators.comparables import nearest_before
from marketlens.operators.dedupe import distinct_rows, keep_best, keep_first, one_per_key
from marketlens.operators.geography import around
from marketlens.operators.hypothesis import (
    contingency_chi2,
    holm_adjust,
    mann_whitney,
    proportion_ztest_columns,
    sample_size_two_proportions,
    welch_columns,
    welch_ttest,
)
from marketlens.operators.ordering import (
    add_quantiles,
    attach_by,
    exact_quantiles,
    grouped_quantiles,
    ordered_offsets,
    row_positions,
    top_k,
    top_k_per_group,
    value_rank,
)
from marketlens.operators.regression import fitted_values, penalised_odds
from marketlens.operators.segments import segmented
from marketlens.operators.sequences import frequent_sequences
from marketlens.operators.series import weekly_forecast

__all__ = [
    "band", "clean_columns", "filter_iqr", "impute_by_group", "iqr_bounds", "snake_case",
    "distinct_rows", "keep_best", "keep_first", "one_per_key",
    
    "contingency_chi2", "holm_adjust", "mann_whitney", "proportion_ztest_columns",
    "sample_size_two_proportions", "welch_columns", "welch_ttest",
    "add_quantiles", "attach_by", "exact_quantiles", "grouped_quantiles", "ordered_offsets", "row_positions", "top_k", "top_k_per_group", "value_rank",
    "around", "fitted_values", "frequent_sequences", "nearest_before", "segmented", "weekly_forecast", "penalised_odds",
]
