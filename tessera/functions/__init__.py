"""Column helpers used by the jobs. All are JVM-side expressions."""

from tessera.functions.calendar import (
    elapsed_days,
    elapsed_hours,
    months_since,
    quarter_since,
    year_month,
    year_month_sort,
)
from tessera.functions.masking import pseudonymize_email, scale_money
from tessera.functions.params import param_value
from tessera.functions.personality import PROFILE_COLUMNS, type_profile
from tessera.functions.text import (
    contains_any,
    currency_code,
    is_blank,
    joined_pair,
    normalize_email,
    strip_ws,
    type_code_in,
    url_number,
)

__all__ = [
    "PROFILE_COLUMNS",
    "contains_any",
    "currency_code",
    "elapsed_days",
    "elapsed_hours",
    "is_blank",
    "joined_pair",
    "months_since",
    "normalize_email",
    "param_value",
    "pseudonymize_email",
    "quarter_since",
    "scale_money",
    "strip_ws",
    "type_code_in",
    "type_profile",
    "url_number",
    "year_month",
    "year_month_sort",
]
