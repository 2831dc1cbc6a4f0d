SELECT * FROM metric_samples
