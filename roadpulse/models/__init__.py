"""Models trained on traffic readings: forecasting, imputation, incident detection and daily profile clustering."""
