"""DataFrame-to-DataFrame operators: cleaning, quality checks, sentiment,
features and the Isolation Forest."""
