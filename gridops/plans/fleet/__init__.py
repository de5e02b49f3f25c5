"""Service truck analytics: location tracking, performance and route adherence."""
