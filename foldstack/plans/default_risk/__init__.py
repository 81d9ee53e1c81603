"""Default-risk model jobs: the per-client feature matrix, cross-validation runs and reports."""
