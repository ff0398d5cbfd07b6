"""DataFrame operators: series, models, forecasts, plans, evaluation and data quality."""
