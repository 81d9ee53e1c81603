"""Feature selection jobs that identify and drop uninformative or redundant credit features."""
