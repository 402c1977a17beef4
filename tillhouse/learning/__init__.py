"""Models trained on sales data: segmentation, churn, forecasting, recommendations and order anomaly detection.

Every predictive model takes a ``cutoff`` date and trains only on sales before it. Where later actuals are
available, they are returned alongside the predictions, so every run also serves as a backtest.
"""
