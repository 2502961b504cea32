"""The tip regression: feature table, split, training, scoring, explanation
and tuning, on Spark MLlib."""
