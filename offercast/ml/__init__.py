"""Feature encoding and binary classifier training, tuning, persistence and scoring."""
