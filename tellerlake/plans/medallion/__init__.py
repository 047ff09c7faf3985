"""Orchestration of the bronze, silver and gold layers: scheduled loads, continuous loads and catalog publishing."""
