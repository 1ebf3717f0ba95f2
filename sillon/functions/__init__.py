"""Column expressions shared by batch jobs, streaming jobs and model scoring, so each formula is defined once."""
