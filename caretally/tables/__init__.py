"""Derived tables shared by all statistics: spells, contacts, the census and episodes."""
