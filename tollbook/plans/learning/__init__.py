"""Statistical estimation and machine learning: sketches, forecasts, classifiers and clustering."""
