"""DataFrame -> DataFrame operators over the access log."""
