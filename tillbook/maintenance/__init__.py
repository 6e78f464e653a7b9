"""Table maintenance: small-file compaction and retention enforcement."""
