"""The ten telemetry channels, their units and minimum healthy values."""

from __future__ import annotations

# Telemetry channels in feature order; wide tables and windows use this column order.
CHANNELS: tuple[str, ...] = (
    "cht", "fuel_flow", "rpm", "manifold_press", "bus_voltage",
    "alternator_current", "hyd_press", "brake_press", "oil_press", "oil_temp",
)

# Engineering unit of each channel. Any other parameter name reads as psi.
CHANNEL_UNITS: dict[str, str] = {
    "cht": "°C",
    "fuel_flow": "gph",
    "rpm": "rpm",
    "manifold_press": "psi",
    "bus_voltage": "volts",
    "alternator_current": "amps",
    "hyd_press": "psi",
    "brake_press": "psi",
    "oil_press": "psi",
    "oil_temp": "°C",
}
DEFAULT_UNIT = "psi"

# Minimum healthy value per channel: a reading at or above it is healthy. Channels not
# listed here (fuel_flow among them) and unknown names use the default of 20.
HEALTHY_MINIMUM: dict[str, float] = {
    "cht": 100.0,
    "rpm": 1000.0,
    "manifold_press": 25.0,
    "bus_voltage": 11.0,
    "alternator_current": 15.0,
    "hyd_press": 40.0,
    "brake_press": 50.0,
    "oil_press": 30.0,
    "oil_temp": 90.0,
}
DEFAULT_HEALTHY_MINIMUM = 20.0
