"""DataFrame operators for keyed time series. None requires an entire series to fit in a single task."""
