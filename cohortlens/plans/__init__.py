"""End-to-end jobs built from the operators: ingest, clean-table upsert,
the baseline analysis, model training, scoring and report export."""
