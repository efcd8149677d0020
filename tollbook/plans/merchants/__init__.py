"""Merchant statements, recommendations, risk monitoring, retention, tariff transitions and samples."""
