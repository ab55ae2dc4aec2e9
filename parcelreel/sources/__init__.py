"""Readers with declared schemas, strict dump parsing and order-record validation."""
