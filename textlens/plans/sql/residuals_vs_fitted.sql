SELECT fit_id, model_name, fitted, label - fitted AS residual FROM regression_fits
