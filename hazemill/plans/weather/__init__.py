"""Jobs that combine pollution and weather data."""
