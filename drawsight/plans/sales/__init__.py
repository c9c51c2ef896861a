"""Sales forecasting by city and game, and forecast accuracy evaluation."""
