"""Models trained on purchase data: forecasting, segmentation, recommendation and scoring."""
