"""Change tracking for silver: change feeds, late-arriving loads, history compaction and corrections."""
