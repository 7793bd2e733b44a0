"""Column expressions used by the operators and jobs (all JVM-side built-ins)."""

from martkit.functions.columns import (
    append_path,
    key_text,
    month_key,
    period_key,
    rescale,
    round_half_up,
    safe_div,
    truncate_chars,
)
