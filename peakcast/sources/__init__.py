"""Table I/O: schemas, file formats, scratch storage and the versioned table store."""
