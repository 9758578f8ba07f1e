"""Column-level helpers shared by every operator."""

from shopledger.functions.dates import month_start, quarter_start, utc_date, utc_hour, utc_instant
from shopledger.functions.money import (
    MONEY, PCT, RATE, RATE4, count_rows_pct, mean_rounded, money, pct, rate, ratio,
    round_money, sum_money,
)

__all__ = [
    "MONEY", "PCT", "RATE", "RATE4", "count_rows_pct", "mean_rounded", "money", "pct",
    "rate", "ratio", "round_money", "sum_money", "month_start", "quarter_start", "utc_date",
    "utc_hour", "utc_instant",
]
