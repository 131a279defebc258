"""DataFrame -> DataFrame building blocks of the filtering and alerting jobs."""
