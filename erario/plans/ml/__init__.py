"""Budget forecasting and clustering of agencies by spending pattern."""
