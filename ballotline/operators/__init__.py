"""DataFrame -> DataFrame steps.  Each works the same on a batch or a stream."""
