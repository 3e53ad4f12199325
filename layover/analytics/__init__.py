"""Analytics layer: scheduled service, actual operations, delays and weather impact."""
