"""Serialize metric rows as JSON records, batch them into request bodies and send them."""
