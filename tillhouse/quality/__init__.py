"""Pre- and post-load checks for constraint violations, missing revenue and anomalous rows."""
