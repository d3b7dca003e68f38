"""DataFrame -> DataFrame building blocks of the estimator."""
