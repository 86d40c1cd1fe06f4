"""Daily sales per department: features, diagnostics, forecasts and error metrics."""
