"""House price forecasting: outlier removal, imputation, derived features and log-price boosting."""
