"""Models built on warehouse data for late deliveries, fraud, revenue forecasting and customer segmentation."""
