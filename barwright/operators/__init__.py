"""DataFrame-to-DataFrame operators: resolution, features, labels, contracts,
audits and statistics."""
