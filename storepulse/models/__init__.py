"""Models for poll and weather data, trained and scored with Spark."""
