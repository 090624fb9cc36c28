"""DataFrame -> DataFrame operators of the storage accounting jobs."""
