"""Column expressions: derived features, risk flags, encodings, labels and
grade bands."""
