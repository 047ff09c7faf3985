"""Bronze, silver and gold tables for retail-banking feeds on stock Apache Spark."""
