"""Analysis steps of the loss estimation, each a ``DataFrame -> DataFrame`` function."""
