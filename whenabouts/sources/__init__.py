"""Input readers and result storage: schemas, text files, stores and scratch space."""
