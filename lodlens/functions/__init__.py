"""Column-level functions over RDF terms (all JVM-side, no Python UDFs)."""
