"""Machine learning jobs: imputation, anomaly scoring, rule discovery and record recovery."""
