"""Machine learning and statistical models for prediction, forecasting, segmentation and effect estimation."""
