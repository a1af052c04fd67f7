"""DataFrame -> DataFrame operators: staging, warehouse checks, analytics, features, profiling, monitor."""
