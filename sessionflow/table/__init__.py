"""Session table storage: load, replace, repair and register daily partitions."""
