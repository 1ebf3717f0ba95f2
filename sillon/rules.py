"""Agronomic and economic parameters. Pass a custom ``Rules`` to an operator to adapt it to a region."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Rules:
    """Thresholds and unit costs used to compute weather flags, indicators and alerts."""

    # A day is flagged for thermal stress above this maximum or below this minimum temperature (°C).
    hot_day: float = 35.0
    cold_day: float = 15.0
    # Readings outside this temperature range (°C) are treated as sensor faults.
    highest_temperature: float = 50.0
    lowest_temperature: float = 0.0
    # A cycle triggers an alert below this water balance (mm) or above this number of stress days.
    water_deficit: float = -100.0
    stress_days: int = 10
    # Water surplus or deficit (mm) at which the water component, half of the climate risk score, saturates.
    extreme_balance: float = 300.0
    # Unit costs in francs: per kilogram of fertiliser, cubic metre of irrigation and litre of pesticide.
    fertiliser_price: float = 350.0
    irrigation_price: float = 50.0
    pesticide_price: float = 2500.0
    # Minimum yields (t/ha) for the average and high performance levels.
    average_yield: float = 5.0
    high_yield: float = 20.0


DEFAULT_RULES = Rules()
