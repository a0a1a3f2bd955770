"""scorecast: feature preparation and regression over student-habit tables and message streams.

The library turns survey tables into one-hot encoded, z-scored feature arrays, packs and
unpacks them as batched JSON messages, fits ridge, lasso and elastic-net models on a whole
table, on each producer run or on each 10-second arrival window, scores new rows with saved
models and tracks RMSE, MSE, MAE and R-squared over time.

Every job is a Spark DataFrame plan. Only bounded results (category levels, feature
statistics, coefficients and metrics) ever reach the Spark driver.
"""

from scorecast.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
