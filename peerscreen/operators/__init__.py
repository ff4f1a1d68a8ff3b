"""DataFrame operators: metrics, industry statistics, ranking and report shapes."""
