"""Column expressions shared by every job (all JVM-side, codegen friendly)."""

from agora.functions.columns import (
    UNICODE_SPACES,
    day_diff,
    delay_pct,
    fold_text,
    lenient_date,
    lenient_timestamp,
    money_sum,
    r2,
    rounded_int,
    safe_ratio,
    strict_int,
    trim_spaces,
)
