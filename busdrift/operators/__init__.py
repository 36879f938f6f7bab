"""DataFrame -> DataFrame operators of the arrival analytics."""
