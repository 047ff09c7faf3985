"""Risk and compliance reports: payment anomalies, KYC checks and point-in-time account ownership."""
