"""Audits of the data and pipeline layers for rejected, missing, duplicate or exposed records."""
