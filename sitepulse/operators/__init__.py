"""DataFrame operators shared by stored tables and streams."""
