"""Readers and writers. Paths may be any URI that Spark can access; writers never overwrite."""
