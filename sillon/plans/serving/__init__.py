"""Jobs that load and read the serving tables queried by applications."""
