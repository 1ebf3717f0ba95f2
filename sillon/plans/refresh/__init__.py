"""Jobs that keep stored data up to date: merges, the incremental refresh and the daily run."""
