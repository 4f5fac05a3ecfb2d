"""Column expressions: period labels, value and unit cleaning, small recodes.

All are native Spark expressions, evaluated inside whole-stage code
generation; none is a Python UDF.
"""

from indexlab.functions.periods import (normalize_period, period_frequency,
                                        period_parts, period_start, period_year)
from indexlab.functions.values import (clean_unit, clean_value, label_ordinal,
                                       recode, rounded_gap, unit_label)

__all__ = [
    "normalize_period", "period_frequency", "period_parts", "period_start",
    "period_year", "clean_unit", "clean_value", "label_ordinal", "recode",
    "rounded_gap", "unit_label",
]
