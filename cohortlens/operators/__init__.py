"""DataFrame operators: current-record reduction, skew-safe ordered pairing,
data-quality profiles, group summaries, exploration and upload checks."""
