"""DataFrame-to-DataFrame operators: cleaning, sampling, scaling, arrays,
boosting, metrics and diagnostics."""
