"""The data model: table schemas and constraints."""
