"""DataFrame -> DataFrame operators: staging, features, marts, analytics, checks."""
