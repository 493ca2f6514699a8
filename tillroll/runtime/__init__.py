"""Domain-independent Spark runtime utilities: session, actions, shared storage and scratch space."""
