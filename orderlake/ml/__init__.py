"""The order-line sales model, sales forecasts and customer tiers."""
