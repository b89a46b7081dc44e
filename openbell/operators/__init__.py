"""DataFrame -> DataFrame building blocks of the signal engine."""
