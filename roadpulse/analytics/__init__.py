"""Traffic analytics based only on readings: speed profiles, time series, congestion and sketches."""
