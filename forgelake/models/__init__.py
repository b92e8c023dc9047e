"""Models built on the silver layer: classification, segmentation, recommendation, forecasting and scoring."""
