"""Structured Streaming jobs over the settings history."""

from profilekit.streaming.settings import (
    current_settings,
    current_vehicle_thresholds,
    run_settings_stream,
    streaming_latest_settings,
    streaming_vehicle_thresholds,
)

__all__ = [
    "current_settings",
    "current_vehicle_thresholds",
    "run_settings_stream",
    "streaming_latest_settings",
    "streaming_vehicle_thresholds",
]
