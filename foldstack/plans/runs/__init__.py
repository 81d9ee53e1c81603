"""Jobs that catalog, evaluate, blend and stack saved model runs."""
