"""DataFrame-to-DataFrame operators: repair, registry versioning, statistics, profiling,
time-series features, encodings, sampling and forecast evaluation."""
