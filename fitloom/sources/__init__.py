"""Input readers and persistence of tables and models on shared storage."""
