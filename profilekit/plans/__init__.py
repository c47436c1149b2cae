"""The vehicle-profile jobs composed from the operators."""
