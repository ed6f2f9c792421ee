"""Retail demand forecasting: daily unit sales per store and item over an eight-day horizon."""
