"""Models trained on readings: sensor bias and fault detection, climate clustering, forecasting and imputation."""
