"""Category labels: direction, ignition, day type, day period and classes.

Label values are part of the tables' public interface and stay in Portuguese,
as the feed and its consumers use them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Direction codes and their labels; anything else is unknown.
DIRECTION_LABELS = {"I": "IDA", "V": "VOLTA", "C": "CIRCULAR"}
# Ignition codes and their labels; anything else is unknown.
IGNITION_LABELS = {"L": "LIGADO", "D": "DESLIGADO"}
UNKNOWN = "DESCONHECIDO"

WEEKEND, WORKDAY = "FIM_DE_SEMANA", "DIA_UTIL"

# Day periods by hour, inclusive ranges; other hours are MADRUGADA.
DAY_PERIODS = [(6, 9, "PICO_MANHA"), (10, 16, "FORA_PICO"), (17, 20, "PICO_TARDE"), (21, 23, "NOITE")]
NIGHT = "MADRUGADA"

# Trip duration classes by whole minutes, inclusive upper bounds.
DURATION_CLASSES = [(4, "MUITO_CURTA"), (15, "CURTA"), (30, "MEDIA"), (60, "LONGA")]
VERY_LONG = "MUITO_LONGA"

DEMAND_LABELS = ("ALTA_DEMANDA", "MEDIA_DEMANDA", "BAIXA_DEMANDA")
ACTIVITY_LABELS = ("ALTA_ATIVIDADE", "MEDIA_ATIVIDADE", "BAIXA_ATIVIDADE")
USAGE_LABELS = ("ALTO_USO", "MEDIO_USO", "BAIXO_USO")


def normalized_code(col: Column) -> Column:
    return F.upper(F.btrim(col, F.lit(" ")))


def decode(col: Column, labels: dict[str, str]) -> Column:
    code = normalized_code(col)
    expr = None
    for key, label in labels.items():
        expr = (F.when(code == key, label) if expr is None else expr.when(code == key, label))
    return expr.otherwise(UNKNOWN)


def direction_label(col: Column) -> Column:
    return decode(col, DIRECTION_LABELS)


def ignition_label(col: Column) -> Column:
    return decode(col, IGNITION_LABELS)


def day_type(weekday: Column) -> Column:
    """Weekday 1 (Sunday) or 7 (Saturday) is a weekend day."""
    return F.when(weekday.isin(1, 7), WEEKEND).otherwise(WORKDAY)


def day_period(hour: Column) -> Column:
    expr = None
    for lo, hi, label in DAY_PERIODS:
        cond = hour.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(NIGHT)


def duration_class(minutes: Column) -> Column:
    expr = None
    for hi, label in DURATION_CLASSES:
        expr = F.when(minutes <= hi, label) if expr is None else expr.when(minutes <= hi, label)
    return expr.otherwise(VERY_LONG)


def three_level(value: Column, high: float, medium: float, labels: tuple[str, str, str]) -> Column:
    """``labels[0]`` at or above ``high``, ``labels[1]`` at or above ``medium``, else ``labels[2]``.

    NULL falls in the lowest class.
    """
    return F.when(value >= high, labels[0]).when(value >= medium, labels[1]).otherwise(labels[2])


def demand_class(vehicles: Column) -> Column:
    return three_level(vehicles, 50, 20, DEMAND_LABELS)


def activity_class(active_days: Column, high: int = 20, medium: int = 10) -> Column:
    return three_level(active_days, high, medium, ACTIVITY_LABELS)


def usage_class(km: Column) -> Column:
    """500 km or more is high use; 100 to 499 (inclusive) medium; anything
    else, including 499 < km < 500 and NULL, low use."""
    return (F.when(km >= 500, USAGE_LABELS[0])
            .when((km >= 100) & (km <= 499), USAGE_LABELS[1])
            .otherwise(USAGE_LABELS[2]))
