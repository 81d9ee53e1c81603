"""Jobs that aggregate each credit history table into one row of features per client."""
